"""What producers really send: the names and value types inside topic payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.parse import JSON_COLON, JSON_TEXT, is_json_object, payload_text

EXPECTED_TYPES = {"event_id": "string", "user_id": "string", "event_type": "string", "timestamp": "integer",
                  "metadata": "object"}

# A field whose value is a string.  Whole strings are passed over from where the last match ended, so a
# quote never counts as the start of a name when it ends a text.
_STRING_FIELD = rf'(?s)\G((?:[^"]*+{JSON_TEXT}(?!{JSON_COLON}"))*+[^"]*+{JSON_TEXT}{JSON_COLON}")([^"\\]*+(?:\\.[^"\\]*+)*+")'
_MARK = "s"  # no other JSON value begins with it


def _marked(text: Column) -> Column:
    """Put a mark before every string value, which read as text would look like a number or an object."""
    return F.regexp_replace(text, _STRING_FIELD, f"$1{_MARK}$2")


def _fields(marked: Column) -> Column:
    """The fields of an object as ``(key, value)`` entries in its order, values as text; names may repeat."""
    return F.map_entries(F.from_json(marked, "map<string,string>"))


def _json_type(value: Column) -> Column:
    """The JSON type; a number is an integer when it is written without fraction and exponent."""
    return (F.when(value.isNull(), "null").when(value.startswith(_MARK), "string").when(value.startswith("{"), "object")
            .when(value.startswith("["), "array").when(value.isin("true", "false"), "boolean")
            .when(value.rlike("^-?[0-9]+$"), "integer").otherwise("number"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Per place, field name and JSON type: the records that hold it, and when it was first and last seen.

    Covers the fields of every ``value`` that is one JSON object, and those of its ``metadata`` object.
    A name that one object repeats with the same type counts once.  ``expected`` tells whether the event
    contract foresees that type there.
    """
    text = payload_text("value")
    own = records.where(is_json_object(text)).select(F.col("timestamp").alias("seen"), _fields(_marked(text)).alias("fields"))
    metadata = F.filter("fields", lambda f: (f["key"] == "metadata") & f["value"].startswith("{"))
    places = F.array(F.struct(F.lit(False).alias("in_metadata"), F.col("fields").alias("fields")),
                     F.struct(F.lit(True).alias("in_metadata"), _fields(F.get(metadata, F.lit(0))["value"]).alias("fields")))
    each = own.select("seen", F.explode(places).alias("p")).select(
        "seen", "p.in_metadata",
        F.explode(F.array_distinct(F.transform("p.fields", lambda f: F.struct(
            f["key"].alias("field"), _json_type(f["value"]).alias("json_type"))))).alias("f"))
    expected = F.when(F.col("in_metadata"), F.col("json_type") == "string").otherwise(
        F.coalesce(F.create_map(*[F.lit(x) for pair in EXPECTED_TYPES.items() for x in pair])[F.col("field")] == F.col("json_type"),
                   F.lit(False)))
    return each.groupBy("in_metadata", "f.field", "f.json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
    ).withColumn("expected", expected)
