"""Data rules, redeliveries and deduplication of raw statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.operators.ingest import with_full_text, with_location


def row_rules() -> list[tuple[str, F.Column]]:
    """Row-level rules: name and the condition under which a row breaks it."""
    return [
        ("created_at_null", F.col("created_at").isNull()),
        ("lang_null", F.col("lang").isNull()),
        ("lang_not_lower", F.col("lang") != F.lower("lang")),
        ("text_null", F.col("text").isNull()),
        ("text_over_140", F.length("text") > 140),
        ("truncated_without_extended", F.col("truncated") & F.col("extended_tweet.full_text").isNull()),
        ("no_location", F.col("lon").isNull() | F.col("lat").isNull()),
        ("outside_usa", F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.col("in_usa")),
        ("user_name_null", F.col("user").isNull() | F.col("user.name").isNull()),
    ]


ROW_RULE_NAMES = ["created_at_null", "lang_null", "lang_not_lower", "text_null", "text_over_140",
                  "truncated_without_extended", "no_location", "outside_usa", "user_name_null"]
# The table-level rule: rows beyond the first of each id.
REDELIVERED = "redelivered"
RULE_NAMES = ROW_RULE_NAMES + [REDELIVERED]


def broken_rules(statuses: DataFrame) -> DataFrame:
    """Each row with ``broken_rules``, the names of the row-level rules it breaks."""
    df = with_location(statuses)
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in row_rules()]))
    return df.withColumn("broken_rules", names)


def rule_report(statuses: DataFrame) -> DataFrame:
    """One row per rule: failing rows and their share of all rows (one pass)."""
    df = broken_rules(statuses)
    aggs = [F.count(F.when(F.array_contains("broken_rules", name), F.lit(1))).alias(name)
            for name in ROW_RULE_NAMES]
    totals = df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("id").alias("distinct_ids"), *aggs)
    totals = totals.withColumn(REDELIVERED, F.col("total") - F.col("distinct_ids"))
    pairs = ", ".join(f"'{name}', `{name}`" for name in RULE_NAMES)
    return (totals.selectExpr(f"stack({len(RULE_NAMES)}, {pairs}) as (rule, failing)", "total")
            .select("rule", F.col("failing").cast("bigint").alias("failing"),
                    F.try_divide(F.col("failing").cast("double"), F.col("total")).alias("share")))


def rule_report_from_quarantine(quarantine: DataFrame, statuses: DataFrame) -> DataFrame:
    """The rule report counted from a stored quarantine, which holds every row breaking
    a row-level rule with the rules it breaks. Only ``id`` is read from ``statuses``
    (for the totals), so the rules are not evaluated a second time."""
    spark = statuses.sparkSession
    rules = spark.createDataFrame([(name,) for name in ROW_RULE_NAMES], "rule string")
    failing = (quarantine.select(F.explode("broken_rules").alias("rule"))
               .groupBy("rule").agg(F.count(F.lit(1)).alias("failing")))
    totals = statuses.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("id").alias("distinct_ids")).first()
    redelivered = spark.createDataFrame([(REDELIVERED, totals.total - totals.distinct_ids)], "rule string, failing bigint")
    per_rule = (rules.join(failing, "rule", "left").select("rule", F.coalesce("failing", F.lit(0)).alias("failing"))
                .unionByName(redelivered))
    share = F.try_divide(F.col("failing").cast("double"), F.lit(totals.total).cast("double"))
    return per_rule.select("rule", F.col("failing").cast("bigint").alias("failing"), share.alias("share"))


def rule_quarantine(statuses: DataFrame) -> DataFrame:
    """Rows that break at least one row-level rule, with the names of those rules."""
    cols = [c for c in statuses.columns] + ["broken_rules"]
    return broken_rules(statuses).where(F.size("broken_rules") > 0).select(*cols)


def dedupe_statuses(statuses: DataFrame) -> DataFrame:
    """One row per id with the number of copies; differing copies resolve to the latest
    creation time (nulls last), then to the greatest remaining values.

    ``max`` over a struct is an ordinary partial aggregate, so an id with many copies
    is reduced inside each task before the shuffle.
    """
    df = with_full_text(statuses)
    pick = F.max(F.struct(
        F.col("created_at").isNotNull().alias("has_time"), "created_at", "lang",
        F.col("user.id").alias("user_id"), "full_text"))
    return (df.groupBy("id").agg(pick.alias("k"), F.count(F.lit(1)).alias("copies"))
            .select("id", "k.created_at", "k.lang", "k.user_id", "k.full_text", "copies"))


def with_digest(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``digest_high`` and ``digest_low``: 120 bits of the SHA-256 of the row's ``columns``.

    Nulls are written out and times keep their microseconds, so rows have equal digests
    when all their fields are equal, with nulls equal to nulls.
    """
    written = F.to_json(F.struct(*columns), {"ignoreNullFields": "false",
                                             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    hashed = df.withColumn("digest", F.sha2(written, 256))
    for name, start in (("digest_high", 1), ("digest_low", 16)):
        hashed = hashed.withColumn(name, F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint"))
    return hashed.drop("digest")


def all_equal() -> F.Column:
    """All rows of a group have the same digest. Only numbers are shuffled, not the rows."""
    return (F.min("digest_high") == F.max("digest_high")) & (F.min("digest_low") == F.max("digest_low"))


def duplicate_deliveries(statuses: DataFrame) -> DataFrame:
    """Ids delivered more than once, and whether all their copies are identical."""
    return (with_digest(statuses, statuses.columns).groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), all_equal().alias("identical"))
            .where(F.col("copies") >= 2))
