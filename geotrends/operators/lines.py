"""The raw line stream: typed statuses, rejected lines, English lines, late lines.

All of these are stateless per line, so the same transforms run in batch and stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrends.functions import status_json, text
from geotrends.operators.layout import explode_items
from geotrends.sources.schemas import PARSED_STATUS, STATUS_JSON

PARSED_COLUMNS = [f.name for f in PARSED_STATUS.fields]


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``_s``, the line parsed as a status object."""
    return lines.select("*", F.explode_outer(status_json.parsed_object("value", STATUS_JSON)).alias("_s"))


def with_field(lines: DataFrame, field: str) -> DataFrame:
    """Add ``_field``, a top-level string field of the line; null for anything else."""
    schema = T.StructType([T.StructField(field, T.StringType())])
    parsed = lines.select("*", F.explode_outer(status_json.parsed_object("value", schema)).alias("_object"))
    return parsed.withColumn("_field", F.col("_object")[field]).drop("_object")


def is_status() -> F.Column:
    return F.coalesce(F.col("_s.id").isNotNull(), F.lit(False))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed status rows of the lines that are statuses (an object with an integer id)."""
    parsed = with_parsed(lines).where(is_status())
    return parsed.select("line_id", *status_json.status_columns(F.col("_s")), *keep)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(statuses, rejected)``: every line lands in exactly one of the two."""
    parsed = with_parsed(lines)
    good = parsed.where(is_status()).select("line_id", *status_json.status_columns(F.col("_s")))
    bad = parsed.where(~is_status()).select("line_id", "value")
    return good, bad


def english_lines(lines: DataFrame, lang: str = "en") -> DataFrame:
    """Lines that are JSON objects whose top-level ``lang`` is exactly ``lang``, unchanged."""
    return with_field(lines, "lang").where(F.col("_field") == lang).select(*lines.columns)


def late_lines(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Status lines that arrived more than ``threshold_seconds`` after creation."""
    parsed = parse_lines(lines, keep=("arrived_at",)).where(F.col("created_at").isNotNull())
    diff = F.unix_micros("arrived_at") - F.unix_micros("created_at")
    return (parsed.where(diff > threshold_seconds * 1_000_000)
            .select("line_id", "id", "created_at", "arrived_at",
                    F.floor(diff / 1_000_000).cast("bigint").alias("delay_seconds")))


def line_text_tokens(lines: DataFrame) -> DataFrame:
    """``term`` rows: the tokens of the ``text`` of JSON lines, split at line breaks and
    single spaces, empty tokens and case kept. Lines without a string text are skipped."""
    term, keep = explode_items(text.line_tokens("text"), "term")
    return with_field(lines, "text").select(F.col("_field").alias("text")).where(F.col("text").isNotNull()).select(term).where(keep)


def line_hashtags(parsed: DataFrame) -> DataFrame:
    """Add ``tags``: the hashtags of each parsed status's cleaned full text."""
    return parsed.withColumn("tags", text.hashtags(text.clean_text("full_text")))
