"""Validation and lookup for job parameters with a fixed set of choices."""

from collections.abc import Mapping
from typing import TypeVar

Choice = TypeVar("Choice")


def resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"Expected one of {', '.join(choices)}, not {name!r}")
    return choices[name]
