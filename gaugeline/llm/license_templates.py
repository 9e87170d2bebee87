"""Text templates for license detection.

Square brackets mark the key phrases, which must match word for word. The surrounding words may
differ slightly. Case and punctuation are always ignored.
"""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    wording: str


# Unversioned names of four license families.
FAMILY_NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Names of specific licenses and excerpts from their standard notices.
NOTICES = (
    Template("agpl", "[GNU Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived "
        "from this software without specific [prior written permission]",
    ),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0-1.0", "[CC0 1.0]"),
    Template("gpl-2.0", "[GNU General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template("gpl-3.0", "[GNU General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
