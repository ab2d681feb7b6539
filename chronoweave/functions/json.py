"""Column expressions for JSON records.

Log payloads are dirty: values can be missing, of the wrong JSON type, not
JSON at all or not valid UTF-8.  Each payload is parsed once into a VARIANT
(``try_parse_json``), and fields are then read from it by JSON type, so that
for example a span id given as a number is not taken for a string id, and a
time given as text is not taken for epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON scalar kinds as schema_of_variant reports them.
_INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")

# ISO local date-time with "T" or a space and 0 to 3 fraction digits.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"
# Log time "yyyy-MM-dd HH:mm:ss" with 0 to 3 fraction digits.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"
# ISO calendar date.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A string, a mark or a plain word (number, true, false, null) of JSON text.
JSON_PART_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^\s"{}\[\]:,]++'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_c(col).cast("string"))


def json_variant(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not JSON.

    Of a key that an object repeats, the last value counts.  Spark takes this
    choice from the session, where it is set here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_c(text))


def is_json_object(text: Column | str, variant: Column) -> Column:
    """True when ``text`` parsed into ``variant`` is a JSON object."""
    return variant.isNotNull() & F.regexp_like(
        _c(text), F.lit(r"^[ \t\r\n]*\{")
    )


def _path(key: str) -> str:
    escaped = key.replace("'", "\\'")
    return f"$['{escaped}']"


def json_kind(variant: Column, key: str) -> Column:
    """JSON type name of one top-level field (STRING, BIGINT, DECIMAL(..), ...)."""
    return F.schema_of_variant(F.try_variant_get(variant, _path(key), "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def json_string(variant: Column, key: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    return F.when(
        json_kind(variant, key) == "STRING",
        F.try_variant_get(variant, _path(key), "string"),
    )


def json_number(variant: Column, key: str) -> Column:
    """The field as a double when it is a JSON number, else NULL."""
    return F.when(
        _is_number(json_kind(variant, key)),
        F.try_variant_get(variant, _path(key), "double"),
    )


def json_integer(variant: Column, key: str) -> Column:
    """The field as a bigint when it is a whole JSON number, else NULL."""
    return F.when(
        json_kind(variant, key).isin(*_INTEGRAL_KINDS),
        F.try_variant_get(variant, _path(key), "bigint"),
    )


def json_text(variant: Column, key: str) -> Column:
    """The field as text: strings as they are, numbers by their digits."""
    return F.try_variant_get(variant, _path(key), "string")


def number_digits(text: Column | str, key: str) -> Column:
    """The digits of a top-level JSON number just as the text has them; NULL if its key is written with escapes.

    A parsed number would come back in another form: ``10.50`` as ``10.5``.
    The text is cut into strings, marks and plain words, which are walked once.
    """
    parts = F.regexp_extract_all(_c(text), F.lit(JSON_PART_PATTERN), 0)

    def step(seen: Column, part: Column) -> Column:
        depth = seen["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        is_value = (seen["depth"] == 1) & (seen["last"] == ":") & (seen["name"] == F.lit(f'"{key}"'))
        return F.struct(depth.alias("depth"), seen["last"].alias("name"), part.alias("last"), F.when(is_value, part).otherwise(seen["found"]).alias("found"))

    nothing = F.lit(None).cast("string")
    start = F.struct(F.lit(0).alias("depth"), nothing.alias("name"), nothing.alias("last"), nothing.alias("found"))
    return F.aggregate(parts, start, step, lambda seen: seen["found"])


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def _utc_local_time(text: Column, pattern: str) -> Column:
    normalised = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(
        F.regexp_like(text, F.lit(pattern)), normalised.try_cast("timestamp")
    )


def iso_time_utc(text: Column | str) -> Column:
    """ISO local time (T or space, 0 to 3 fraction digits) read as UTC."""
    return _utc_local_time(_c(text), ISO_TIME_PATTERN)


def log_time_utc(text: Column | str) -> Column:
    """Log time 'yyyy-MM-dd HH:mm:ss[.f{1,3}]' read as UTC; NULL otherwise."""
    return _utc_local_time(_c(text), LOG_TIME_PATTERN)


def iso_date(text: Column | str) -> Column:
    """ISO date text to a date; NULL when it is not a valid date."""
    text = _c(text)
    return F.when(F.regexp_like(text, F.lit(ISO_DATE_PATTERN)), text.try_cast("date"))


def json_time(variant: Column, key: str) -> Column:
    """A payload time: a JSON number of epoch seconds, or ISO text as UTC."""
    kind = json_kind(variant, key)
    return (
        F.when(_is_number(kind), epoch_seconds_to_timestamp(json_number(variant, key)))
        .when(kind == "STRING", iso_time_utc(json_string(variant, key)))
    )


def json_field(variant: Column, key: str, data_type: T.DataType, strict: bool = True) -> Column:
    """Read one field of a declared schema from a parsed record.

    ``strict`` keeps only values whose JSON type fits the declared type:
    strings for string fields, numbers for numeric ones.  Otherwise values are
    converted where possible (a number read into a string field gives its
    digits).
    """
    if isinstance(data_type, T.StringType):
        return json_string(variant, key) if strict else json_text(variant, key)
    if isinstance(data_type, T.DoubleType):
        return json_number(variant, key)
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return json_integer(variant, key).try_cast(data_type)
    if isinstance(data_type, T.TimestampType):
        return json_time(variant, key)
    if isinstance(data_type, T.DateType):
        return iso_date(json_string(variant, key))
    if isinstance(data_type, T.BooleanType):
        return F.when(
            json_kind(variant, key) == "BOOLEAN",
            F.try_variant_get(variant, _path(key), "boolean"),
        )
    return F.try_variant_get(variant, _path(key), data_type.simpleString())


def apply_json_schema(
    text: Column | str, schema: T.StructType, strict: bool = True, renames: dict | None = None
) -> list[Column]:
    """Columns for every field of ``schema`` read from JSON ``text``.

    Also returns a boolean column ``_is_object`` telling whether the text is a
    JSON object at all, so callers can set unreadable records aside.
    ``renames`` maps output names to JSON keys (for dotted keys).
    """
    renames = renames or {}
    v = json_variant(text)
    cols = [is_json_object(text, v).alias("_is_object")]
    for field in schema.fields:
        key = renames.get(field.name, field.name)
        value = json_field(v, key, field.dataType, strict)
        if isinstance(field.dataType, T.StringType) and not strict:
            value = F.when(_is_number(json_kind(v, key)), F.coalesce(number_digits(text, key), value)).otherwise(value)
        cols.append(value.alias(field.name))
    return cols


def with_parsed(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """``keep`` columns of ``df`` and the parsed ``fields``.

    The fields are built in one step and unpacked in the next, which later
    filters on them do not cross: each record is parsed once, not again in
    the filter.
    """
    return df.select(*keep, F.struct(*fields).alias("_fields")).select(*keep, F.inline(F.array("_fields")))


def parse_json(col: Column | str, schema: T.StructType | str) -> Column:
    """Permissive parse of JSON text into a struct (bad input gives NULLs)."""
    return F.from_json(_c(col), schema)


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object and encode it as UTF-8 bytes."""
    return F.encode(F.to_json(F.struct(*[_c(c) for c in cols])), "UTF-8")
