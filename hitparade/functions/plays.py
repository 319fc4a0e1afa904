"""Turning topic payloads into typed plays.

A payload is a play when it is one JSON object (surrounding white space
allowed) holding all of ``song_id``, ``user_id``, ``timestamp``, ``song_name``
and ``artist``; other keys are ignored and a repeated key keeps its last value.

Values are coerced, never rejected:

* text fields keep the decoded JSON string unchanged; JSON null becomes the text
  ``null``; numbers, objects and arrays become their compact JSON text;
* ``timestamp`` accepts an integer, a decimal (truncated toward zero) or a
  string holding either; anything else, null included, gives 0.

Everything runs as built-in JSON expressions inside whole-stage code
generation: the payload is parsed once into a struct of strings, and its key
list is read once to tell a missing key from a JSON null.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.schemas import PLAY_FIELDS

# Reasons attached to records that are not plays.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

ERROR_MODES = ("fail", "drop", "quarantine")

_PAYLOAD_SCHEMA = "array<struct<" + ", ".join(f"{f}: string" for f in PLAY_FIELDS) + ">>"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}
# One JSON object, nothing but JSON white space around it.
_OBJECT_SHAPE = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"
# Largest |epoch ms| that still fits a microsecond timestamp.
_MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def _required_keys() -> Column:
    return F.array(*[F.lit(f) for f in PLAY_FIELDS])


def classify(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_payload`` (the parsed struct) and ``reason`` (null for a play).

    ``reason`` is ``malformed`` when the value is null, empty, not JSON or not a
    single JSON object, and ``missing_field`` when it is an object lacking any
    of the five keys.
    """
    value = F.col(value_col)
    # As the only element of an array: a second object or stray text after the first breaks the array.
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), _PAYLOAD_SCHEMA, _JSON_OPTIONS)
    # Filters are not moved below a generator, where they would parse the payload again for every condition.
    parsed = records.withColumn("_parsed", F.explode_outer(F.array(elements)))
    parsed = parsed.withColumn("_payload", F.get("_parsed", F.lit(0)))
    # A field with a value has its key, so only payloads with a null field are read again for their keys.
    filled = reduce(and_, [F.col(f"_payload.{f}").isNotNull() for f in PLAY_FIELDS])
    keys = F.when(~filled, F.json_object_keys(value)).otherwise(_required_keys())
    malformed = (
        value.isNull()
        | ~value.rlike(_OBJECT_SHAPE)
        | F.col("_parsed").isNull()
        | (F.size("_parsed") != 1)
        | F.col("_payload").isNull()
        | (~filled & keys.isNull())
    )
    missing = ~filled & (F.size(F.array_except(_required_keys(), keys)) > 0)
    reason = F.when(malformed, F.lit(MALFORMED)).when(missing, F.lit(MISSING_FIELD))
    return parsed.withColumn("reason", reason).drop("_parsed")


def coerce_millis(text: Column) -> Column:
    """Epoch milliseconds from a JSON value's text: integer, or decimal truncated toward zero; else 0."""
    # A plain decimal loses its fraction as text, since a cast to fewer places would round.
    whole = F.regexp_replace(text, r"^(\s*[+-]?[0-9]+)\.[0-9]*(\s*)$", "$1$2")
    as_decimal = whole.try_cast("decimal(38,9)")
    # Nearly all are plain digits, which need no decimal.
    digits = F.when(text.rlike("^[0-9]{1,18}$"), text.try_cast("bigint"))
    return F.coalesce(digits, as_decimal.try_cast("bigint"), F.lit(0).cast("bigint"))


def event_time(millis: Column) -> Column:
    """The UTC instant of epoch milliseconds, null where it overflows a timestamp."""
    return F.when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), F.timestamp_millis(millis))


def play_columns() -> list[Column]:
    """The typed play fields taken from a classified record's ``_payload``."""
    millis = coerce_millis(F.col("_payload.timestamp"))
    cols = [
        millis.alias(f) if f == "timestamp" else F.coalesce(F.col(f"_payload.{f}"), F.lit("null")).alias(f)
        for f in PLAY_FIELDS
    ]
    return cols + [event_time(millis).alias("event_time")]


def record_event_time(records: DataFrame, fallback: Column | None = None) -> DataFrame:
    """Event time of every record, plays or not: ``*records, event_time``.

    A play's event time comes from its payload ``timestamp``. A record whose
    timestamp cannot be read at all (not a JSON object, or no ``timestamp``
    key) gets ``fallback``, for example ``F.current_timestamp()``, or null when
    no fallback is given. Such records are never plays, so the fallback never
    moves a play; it only places invalid records in time for monitoring.
    """
    classified = classify(records)
    readable = F.col("reason").isNull() | (
        (F.col("reason") == F.lit(MISSING_FIELD)) & F.array_contains(F.json_object_keys(F.col("value")), "timestamp")
    )
    from_payload = event_time(coerce_millis(F.col("_payload.timestamp")))
    stamped = F.when(readable, from_payload)
    if fallback is not None:
        stamped = F.coalesce(stamped, fallback)
    return classified.withColumn("event_time", stamped).drop("_payload", "reason")


def parse_plays(records: DataFrame, keep: tuple[str, ...] = ("topic_partition", "record_offset")) -> DataFrame:
    """Typed plays from records: ``*keep`` plus the five fields and ``event_time``.

    Records that are not plays give no row; use :func:`invalid_records` or
    :func:`apply_error_mode` to see or act on them.
    """
    classified = classify(records)
    return classified.where(F.col("reason").isNull()).select(*keep, *play_columns())


def invalid_records(records: DataFrame) -> DataFrame:
    """Records that are not plays, with their stored columns and a ``reason``."""
    classified = classify(records)
    return classified.where(F.col("reason").isNotNull()).drop("_payload")


def fail_on_invalid(records: DataFrame) -> DataFrame:
    """Stop the job at the first record that is not a play (the default error mode).

    The check sits in a filter, so column pruning cannot drop it even when no
    later step reads the reason.
    """
    classified = classify(records)
    message = F.concat(
        F.lit("invalid play message ("),
        F.col("reason"),
        F.lit(") at "),
        F.coalesce(F.col("topic_partition").cast("string"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("record_offset").cast("string"), F.lit("?")),
    )
    checked = classified.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.drop("reason")


def apply_error_mode(
    records: DataFrame,
    mode: str = "fail",
    keep: tuple[str, ...] = ("topic_partition", "record_offset"),
    quarantine_path: str | None = None,
) -> DataFrame:
    """Typed plays under an error mode: ``fail`` (default), ``drop`` or ``quarantine``.

    ``quarantine`` first appends the invalid records, with their reason, to
    ``quarantine_path`` as Parquet, then returns the valid plays unchanged.
    """
    if mode not in ERROR_MODES:
        raise ValueError(f"error mode must be one of {ERROR_MODES}, not {mode!r}")
    if mode == "fail":
        return fail_on_invalid(records).select(*keep, *play_columns())
    if mode == "quarantine":
        if not quarantine_path:
            raise ValueError("quarantine mode needs a quarantine_path")
        invalid_records(records).write.mode("append").parquet(quarantine_path)
    return parse_plays(records, keep)
