"""Encode traffic telemetry CSV rows as JSON messages, and decode messages into traffic counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from gaugeline.functions import cells, json_text
from gaugeline.operators.columns import with_columns_evaluated_once

# Message payload schema. The field names match the columns of the CSV export.
PAYLOAD_FIELDS = {
    "record_id": "string",
    "atd_device_id": "string",
    "read_date": "string",
    "intersection_name": "string",
    "direction": "string",
    "movement": "string",
    "heavy_vehicle": "boolean",
    "volume": "int",
    "speed_average": "double",
    "bin_duration": "int",
}
COUNT_FIELDS = ("atd_device_id", "read_date", "volume")

_CONVERTERS = {"boolean": cells.is_true, "int": cells.integer, "double": cells.decimal}


def _typed_fields() -> dict[str, Column]:
    return {
        f"_{name}": _CONVERTERS[dtype](name)
        for name, dtype in PAYLOAD_FIELDS.items()
        if dtype != "string"
    }


def validate_payloads(rows: DataFrame) -> DataFrame:
    """Add typed columns, and a ``reject_reason`` for rows with an invalid numeric value."""
    reject_conditions = {
        "bad volume": "_volume IS NULL",
        "bad speed_average": "_speed_average IS NULL AND speed_average != ''",
        "bad bin_duration": "_bin_duration IS NULL",
    }
    typed = with_columns_evaluated_once(rows, **_typed_fields())
    return typed.withColumn(
        "reject_reason", cells.first_failed_check(reject_conditions)
    )


def select_valid_payloads(validated: DataFrame) -> DataFrame:
    """Select ``row_id`` and the typed payload fields from rows that passed validation.

    String fields are not validated, and their nulls become empty strings.
    """
    field_exprs = [
        f"coalesce({name}, '') AS {name}" if dtype == "string" else f"_{name} AS {name}"
        for name, dtype in PAYLOAD_FIELDS.items()
    ]
    return validated.filter("reject_reason IS NULL").selectExpr("row_id", *field_exprs)


def encode_payload() -> Column:
    """Encode a row from ``select_valid_payloads`` as a JSON message."""
    return json_text.encode_object(list(PAYLOAD_FIELDS))


def with_payload(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` with all ten payload fields. Messages must be well formed."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in PAYLOAD_FIELDS.items())
    decoded = messages.withColumn("_payload", from_json("msg_value", schema))
    return decoded.select("*", "_payload.*").drop("msg_value", "_payload")


def decode(messages: DataFrame, with_record_id: bool = False) -> DataFrame:
    """Add the sensor, time and volume of each message, and a ``reject_reason`` for invalid ones.

    A valid message is a single JSON object with a non-empty string ``atd_device_id``, a valid
    ``read_date`` and a 32-bit integer ``volume``. Other fields are skipped without being decoded.
    """
    id_fields = ["atd_device_id", "record_id"] if with_record_id else ["atd_device_id"]
    schema = ", ".join(
        [*(f"{name} variant" for name in id_fields), "read_date string, volume int"]
    )
    parsed = messages.withColumn(
        "_parsed", json_text.parse_with_sentinel("msg_value", schema)
    )
    decoded = with_columns_evaluated_once(
        parsed.withColumn(
            "_json", json_text.validated_object("_parsed", "msg_value")
        ).drop("_parsed"),
        **{name: json_text.string_member(f"_json.{name}") for name in id_fields},
        read_date=cells.iso_time("_json.read_date"),
        volume=expr("_json.volume"),
        _json=expr("_json IS NOT NULL"),
    )
    reject_conditions = {"not one JSON object": "NOT _json"}
    reject_conditions |= {f"bad {name}": f"{name} IS NULL" for name in COUNT_FIELDS}
    normalized = decoded.withColumns(
        {name: cells.null_if_empty(name) for name in id_fields}
    )
    return normalized.withColumn(
        "reject_reason", cells.first_failed_check(reject_conditions)
    ).drop("_json")


def decode_valid_messages(
    messages: DataFrame, with_record_id: bool = False
) -> DataFrame:
    """Decode messages and return the valid ones without their raw key and value."""
    valid_messages = decode(messages, with_record_id).filter("reject_reason IS NULL")
    return valid_messages.drop("msg_key", "msg_value", "reject_reason")
