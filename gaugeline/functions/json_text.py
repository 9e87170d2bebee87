"""Strict decoding and explicit encoding of JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def encode_object(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return expr(
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
    )


def parse_with_sentinel(json_col: str, fields_ddl: str) -> Column:
    """Parse ``json_col`` with a sentinel appended. Pass the result to ``validated_object``.

    ``from_json`` stops after the first value and ignores what follows. Here the text is parsed as
    the first element of an array whose second element holds the text's hash, so trailing
    characters either break the syntax or displace the sentinel. ``fields_ddl`` is a DDL field list.
    """
    wrapped_json = f"""concat('[', {json_col}, ',{{"_seal":', string(xxhash64({json_col})), '}}]')"""
    schema = f"array<struct<{fields_ddl}, _seal bigint>>"
    return expr(f"from_json({wrapped_json}, '{schema}', {_STANDARD_JSON})")


def validated_object(parsed_col: str, json_col: str) -> Column:
    """Unwrap ``parse_with_sentinel`` output; null unless ``json_col`` is exactly one object."""
    is_valid = (
        f"size({parsed_col}) = 2 AND get({parsed_col}, 1)._seal = xxhash64({json_col})"
    )
    return expr(f"if({is_valid}, get({parsed_col}, 0), NULL)")


def string_member(field: str) -> Column:
    """Return the string value of a ``variant`` field, or null if it is not a JSON string."""
    return expr(
        f"if(schema_of_variant({field}) = 'STRING', try_cast({field} AS string), NULL)"
    )
