"""Formatting preferred and rejected conversations for preference training.

The two sides of a pair share their first turns. These are rendered once, as the prompt; the
turns after them are rendered for each side. In a completion only the assistant's words are
trained on, so every rendered turn says which of its characters count.

The result has a row for each turn instead of one string for each pair: conversations can be
of any length, and sorting by turn gives the text back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.llm.totals import with_totals_before

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"
# Positions are summed within this many turns first, so that a conversation of any length is no single task.
TURNS_AT_ONCE = 1000


def turn_places(turns: DataFrame) -> DataFrame:
    """(pair_id, turn, shared, prompt, chosen, rejected): whether the sides still agree at a turn, and where it starts.

    ``turns`` also has ``chars``, the length of each rendered turn. Sides agree on a turn when they
    hold the same rows with it, in any order; after the first difference nothing is shared. The
    last three columns are positions in the three parts. Only numbers are summed and moved here.
    """
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).cast("decimal(20,0)")
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    chars = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("chars"))), F.lit(0))
    sums = turns.groupBy("pair_id", "turn").agg(
        ((F.sum(sign) != 0) | (F.sum(content * sign) != 0)).alias("differs"), chars("chosen").alias("left"), chars("rejected").alias("right"))
    split = sums.groupBy("pair_id").agg(F.min(F.when(F.col("differs"), F.col("turn"))).alias("split"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    sizes = {"prompt": F.when(shared, F.col("left")).otherwise(0), "chosen": F.when(shared, 0).otherwise(F.col("left")),
             "rejected": F.when(shared, 0).otherwise(F.col("right"))}
    return (with_totals_before(sums.join(split, "pair_id"), "pair_id", F.floor(F.col("turn") / TURNS_AT_ONCE), ["turn"], sizes)
            .select("pair_id", "turn", shared.alias("shared"), *sizes))


def format_preferences(turns: DataFrame, start: str = TURN_START, end: str = TURN_END) -> DataFrame:
    """Rendered turns: (pair_id, part, turn, role, rendered, trained_from, trained_to, starts_at).

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text; further
    columns are ignored. ``part`` is ``prompt``, ``chosen`` or ``rejected``. Characters
    ``trained_from`` up to, not including, ``trained_to`` of ``rendered`` are trained on, which
    includes the end mark; the bounds are equal where nothing is. ``starts_at`` is the turn's position in the whole text of its
    part, so adding it to the bounds gives the mask of a completion. Equal sides give only a
    prompt. A pair with one side has no shared turns. Null roles and texts count as empty,
    repeated rows are rendered each, and rows without a pair or turn are left out.
    """
    prefix, suffix = start.split("{role}")
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(prefix), role, F.lit(suffix))
    rendered = F.concat(header, F.coalesce("text", F.lit("")), F.lit(end))
    known = turns.filter(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin("chosen", "rejected")).select(
        "pair_id", "side", "turn", "role", "text", F.length(rendered).cast("long").alias("chars"))
    part = F.when(F.col("shared"), "prompt").otherwise(F.col("side"))
    trained = ~F.col("shared") & (role == TRAINED_ROLE)
    # Rows with the same turn follow each other.
    same_turn = Window.partitionBy("pair_id", "turn", "side").orderBy("role", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = F.when(F.col("shared"), F.col("prompt")).when(F.col("side") == "chosen", F.col("chosen")).otherwise(F.col("rejected"))
    return (known.join(turn_places(known), ["pair_id", "turn"])
            .filter(~F.col("shared") | (F.col("side") == "chosen"))
            .withColumn("within", F.coalesce(F.sum("chars").over(same_turn), F.lit(0)))
            .select("pair_id", part.alias("part"), "turn", role.alias("role"), rendered.alias("rendered"),
                    F.when(trained, F.length(header)).otherwise(0).alias("trained_from"),
                    F.when(trained, F.col("chars").cast("int")).otherwise(0).alias("trained_to"),
                    (before + F.col("within")).alias("starts_at")))
