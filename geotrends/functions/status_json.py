"""Parsing of raw JSON status lines into typed columns.

A line is a status when it parses as one JSON object whose top-level ``id`` is an
integer. Parsing is strict JSON: single quotes and NaN literals are refused, and a
line that is cut off mid-object or goes on after the object yields no fields at all.
A field of another type than the declared one is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.functions.text import full_text

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Creation times on the line stream: ISO 8601 in UTC, to the second.
_ISO_SECOND = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# The field that marks the end of a line while it is parsed.
_LINE_END = "end_of_line"


def _loose(kind: T.DataType) -> T.DataType:
    """The type to parse with: strings as variants, which keep what the JSON type was."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _strict(value: Column, kind: T.DataType) -> Column:
    """A loosely parsed value in its declared type; strings only where the JSON had a string."""
    if isinstance(kind, T.StructType):
        fields = [_strict(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def parsed_object(value: str, schema: T.StructType) -> Column:
    """An array of one struct: the line parsed as a JSON object, null when it is not exactly one.

    The line is parsed as the first element of an array that ends with a digest of the line.
    The parser stops at the bracket that closes the array, so a line that closes it early
    hides whatever follows; then the digest is missing, and the line is refused. Exploding the
    result (``explode_outer``) lets several columns and filters share one parse.
    """
    end = F.md5(F.col(value).cast("binary"))
    wrapped = F.concat(F.lit("["), F.col(value), F.lit(f',{{"{_LINE_END}":"'), end, F.lit('"}]'))
    elements = T.StructType([*_loose(schema).fields, T.StructField(_LINE_END, T.StringType())])
    parsed = F.from_json(wrapped, T.ArrayType(elements), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (found[1][_LINE_END] == end), _strict(found[0], schema)))


def iso_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; null when missing or in another form."""
    return F.when(text.rlike(_ISO_SECOND), F.try_to_timestamp(text, F.lit(_ISO_FORMAT)))


def status_columns(parsed: Column) -> list[Column]:
    """The typed status columns of a parsed line."""
    return [
        parsed["id"].alias("id"),
        iso_timestamp(parsed["created_at"]).alias("created_at"),
        parsed["lang"].alias("lang"),
        parsed["retweeted"].alias("retweeted"),
        parsed["truncated"].alias("truncated"),
        full_text(parsed["truncated"], parsed["text"], parsed["extended_tweet"]["full_text"]).alias("full_text"),
        parsed["user"]["id"].alias("user_id"),
        parsed["user"]["name"].alias("user_name"),
    ]
