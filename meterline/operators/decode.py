"""Decode message values into the nine typed trip fields, and parse times.

Decoding is permissive: a field that is absent, null, NaN, of the wrong JSON
type or beyond a double's range becomes null, other keys are ignored, and a
value that is not one JSON object gives nine nulls.  ``passenger_count`` must
be an integer literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.parsing import no_nan, parse_trip_time
from meterline.functions.staging import evaluate_once, settle
from meterline.schemas import NUMERIC_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

_TEXT_FIELDS = ("pickup_datetime", "dropoff_datetime")

_END_MARK = "end_of_message"


def _parse_schema(text_type: T.DataType, numbers_as_text: bool) -> T.StructType:
    """The record, its text fields of the given type, and the end mark after it."""
    fields = [T.StructField(f.name, text_type if f.name in _TEXT_FIELDS
                            else T.StringType() if numbers_as_text else f.dataType)
              for f in RECORD_SCHEMA.fields]
    return T.StructType([T.StructField("parts", T.ArrayType(
        T.StructType([*fields, T.StructField(_END_MARK, T.BooleanType())])))])


def _text_only(value: Column) -> Column:
    """The text of a variant that holds a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _finite(value: Column) -> Column:
    """Null for NaN and infinities, which JSON has no numbers for."""
    return F.when(F.abs(no_nan(value)) < float("inf"), value)


def decode_messages(log: DataFrame, keep: tuple[str, ...] = ("partition_id", "msg_offset"),
                    with_object_flag: bool = False, only_text: bool = True,
                    numbers_as_text: bool = False) -> DataFrame:
    """One row per message: the ``keep`` columns and the nine decoded fields.

    With ``only_text``, text fields are parsed as variants, which remember
    their JSON type, and one that held a number or an object is null.  Without
    it they hold the JSON as text, which costs less.  With ``numbers_as_text``
    the other fields do so too, whatever their JSON type.

    The value is parsed once against the fixed schema, as the first of two
    array elements.  Text after the record breaks the array or keeps the second
    element, an end mark, from its place, so only a value that is one JSON
    object and nothing else decodes.
    The parse sits in a one-element ``inline`` generator: Catalyst pushes
    filters on the decoded fields down through plain projections by copying
    the parse into every predicate, but never below a generator, so each
    message is parsed exactly once however many rules later test its fields.
    """
    text = F.concat(F.lit('{"parts":['), F.col("msg_value").cast("string"), F.lit(f',{{"{_END_MARK}":true}}]}}'))
    parsed = evaluate_once(log, [*keep, "msg_value"], j=F.from_json(text, _parse_schema(
        T.VariantType() if only_text else T.StringType(), numbers_as_text)))
    parts = F.col("j")["parts"]
    record = F.get(parts, F.lit(0))
    is_object = F.coalesce((F.size(parts) == 2) & record.isNotNull() & F.get(parts, F.lit(1))[_END_MARK], F.lit(False))
    fields = []
    for name in RECORD_FIELDS:
        c = record[name]
        if name in _TEXT_FIELDS and only_text:
            c = _text_only(c)
        elif name in NUMERIC_FIELDS and not numbers_as_text:
            c = _finite(c)
        fields.append(F.when(is_object, c).alias(name))
    extra = [is_object.alias("is_object")] if with_object_flag else []
    return parsed.select(*keep, *fields, *extra)


def parse_times(decoded: DataFrame) -> DataFrame:
    """Add ``pickup_dt`` and ``dropoff_dt`` parsed from the decoded text.

    The parse runs in a code-generated projection and the result is settled
    behind a generator boundary, so the cleaning filters that test both
    times read them instead of re-running the parse.
    """
    return settle(decoded.select(
        "*", parse_trip_time(F.col("pickup_datetime")).alias("pickup_dt"),
        parse_trip_time(F.col("dropoff_datetime")).alias("dropoff_dt")))


def decode_trips(log: DataFrame, keep: tuple[str, ...] = ("partition_id", "msg_offset"),
                 with_object_flag: bool = False, numbers_as_text: bool = False) -> DataFrame:
    """Decoded messages with their times parsed.

    No number or object reads as a time, so the JSON type of times is not needed.
    """
    return parse_times(decode_messages(log, keep, with_object_flag, False, numbers_as_text))
