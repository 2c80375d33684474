"""Column expressions that turn raw topic payloads into event fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.contract import EVENT_SCHEMA

_CORRUPT = "_corrupt_record"

# Parser schema: the event fields plus the column Spark fills with the raw
# text when a field cannot be converted or the text is not one JSON object.
_PARSE_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# A field with a number that has a fraction or an exponent.  Whole strings are passed over from where the
# last match ended, so a quote never counts as the start of a name when it ends a text.
JSON_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_COLON = r"[ \t\n\r]*+:[ \t\n\r]*+"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)(?=[ \t\n\r]*+[,}])"
_DECIMAL_FIELD = rf'(?s)\G((?:[^"]*+{JSON_TEXT}(?!{JSON_COLON}{_DECIMAL}))*+[^"]*+{JSON_TEXT}{JSON_COLON})({_DECIMAL})'
_MAY_HOLD_DECIMAL = r":[ \t\n\r]*+-?[0-9]++[.eE]"

# JSON's whitespace characters (space, tab, line feed, carriage return).
_JSON_SPACE = " \t\n\r"

# Largest |epoch milliseconds| that still fits a Spark timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes read as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def is_nonempty(value: Column | str = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.isNotNull() & (F.length(col) > 0)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, whatever its fields hold.

    The JSON parser stops at the end of the first value and ignores the rest.
    As the first of two elements of an array, the text must be one whole value.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<_probe:string>>", _JSON_OPTIONS)
    bare = F.btrim(text, F.lit(_JSON_SPACE))
    return F.coalesce(bare.startswith("{") & bare.endswith("}") & (F.size(elements) == 2), F.lit(False))


def with_literal_numbers(text: Column) -> Column:
    """Quote numbers such as ``1.50`` or ``1e3``, which the parser would otherwise rewrite when read as text."""
    return F.when(text.rlike(_MAY_HOLD_DECIMAL), F.regexp_replace(text, _DECIMAL_FIELD, '$1"$2"')).otherwise(text)


def event_time_from_millis(millis: Column | str = "timestamp") -> Column:
    """Epoch milliseconds as a UTC timestamp, exactly; NULL when out of range."""
    col = F.col(millis) if isinstance(millis, str) else millis
    return F.when(F.abs(col) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(col))


def parse_payloads(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                   object_flag: str | None = None) -> DataFrame:
    """Parse topic ``value`` payloads into the five event fields plus ``event_time``.

    A value that is not one JSON object (truncated text, an array, Avro bytes,
    empty or NULL) yields NULL in all five fields.  ``malformed`` marks a
    non-empty value that is not one JSON object, a ``timestamp`` that is not a
    JSON integer, or ``metadata`` that is not an object.  Unknown fields are
    ignored; numbers in text fields keep their text.  Columns named in
    ``keep`` are carried through; ``object_flag`` names an optional column
    telling whether the value is one JSON object.

    """
    text = payload_text("value")
    staged = records.select(
        *keep,
        F.from_json(with_literal_numbers(text), _PARSE_SCHEMA, _JSON_OPTIONS).alias("_p"),
        is_nonempty("value").alias("_nonempty"),
        is_json_object(text).alias("_object"),
    )
    flagged = F.col(f"_p.{_CORRUPT}").isNotNull()
    fields = [
        F.when(F.col("_object"), F.col(f"_p.{name}")).alias(name) for name in EVENT_SCHEMA.fieldNames()
    ]
    parsed = staged.select(
        *keep,
        *fields,
        (F.col("_nonempty") & (flagged | ~F.col("_object"))).alias("malformed"),
        F.col("_object"),
    ).withColumn("event_time", event_time_from_millis(F.col("timestamp")))
    ordered = [*keep, *EVENT_SCHEMA.fieldNames(), "event_time", "malformed"]
    if object_flag:
        return parsed.select(*ordered, F.col("_object").alias(object_flag))
    return parsed.select(*ordered)


def with_event_time(df: DataFrame, millis: str = "timestamp", name: str = "event_time") -> DataFrame:
    return df.withColumn(name, event_time_from_millis(millis))


def with_ingestion_time(df: DataFrame, clock: Column | None = None, name: str = "ingestion_timestamp") -> DataFrame:
    """Stamp processing time; tests may pass a fixed ``clock`` column."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())
