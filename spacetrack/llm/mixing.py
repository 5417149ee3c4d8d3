"""Mixing sources to target weights by Pareto order sampling.

A source's target is a number of words.  Whole copies that every document gets
are handed out first; the rest is a sample of fixed size.  Documents are
ranked by their random odds divided by their inclusion odds, and the best
ranked are taken until their words make up the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.llm.common import as_row, numbered, saved, spread, uniform

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Per source: its words and the words the mix should take of it.

    Sources in order (NULL last) get the ``weights`` in turn and share the words
    of all.  No target exceeds ``max_copies`` times its source; what that leaves
    over goes to the others by weight.  With sources ordered by how soon they
    fill, the full ones come first, so one running sum finds the final level.
    """
    ordered = Window.orderBy(F.col("stratum").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(ordered) - 1) % len(weights) + 1)
    filled = Window.orderBy("fills_at", F.col("stratum").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sized.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy())
                              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after)))
    level = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return levels.select("stratum", "source_size", F.least(
        "most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                weights: Sequence[float] = (1, 2, 3), max_copies: int = 3,
                preference: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``, and their source's ``source_size`` and ``target``.

    ``copies`` is how often the mix takes the document, ``max_copies`` at most.
    The words taken of a source miss its target by half a document at most.
    ``preference`` names a column of positive factors on the documents'
    inclusion odds (NULL: 1); without it a source's documents are equally likely.

    A NULL source is a source of its own, the last one.  A NULL size counts as 0.
    Rows with equal source, key and preference share one draw: they are taken or
    left together.  An empty table gives an empty table.  Input columns
    with the names of the added ones are replaced.
    """
    pull = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    draw = uniform(seed, key)
    odds = draw / (1 - draw) / pull
    stratum = F.col(source).alias("stratum")
    sized = saved(docs.select(stratum, F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                              odds.alias("odds"), F.col(key).alias("key")), "mix_sizes")
    copies = F.col("target") / F.col("source_size")
    targets = source_targets(sized, weights, max_copies).withColumn(
        "whole", F.coalesce(F.floor(copies), F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = saved(targets, "mix_targets")

    # One inclusion probability p per source: dividing all its odds by p / (1 - p)
    # leaves their order as it is, so only the preference has to enter the rank.
    ranks = sized.groupBy("stratum", "odds", "key").agg(F.sum("size").alias("size"))
    ordered = numbered(ranks, F.col("stratum").asc_nulls_last(), F.col("odds"), F.col("key"),
                       total="size", label="mix_order")
    firsts = ordered.groupBy(F.col("stratum").alias("of")).agg(F.min("before").alias("first"))
    rests = targets.select(F.col("stratum").alias("of"), "rest")
    goals = firsts.join(rests, firsts["of"].eqNullSafe(rests["of"])).select(firsts["of"], "first", "rest")
    taken = ordered.join(goals, F.col("stratum").eqNullSafe(F.col("of"))).where(
        F.col("before") - F.col("first") + F.col("size") / 2 < F.col("rest"))
    cuts = taken.groupBy(F.col("stratum").alias("of")).agg(
        F.max(F.struct("odds", "key")).alias("cut"))
    plan = saved(targets.join(cuts, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("stratum").alias("of"), "source_size", "target", "whole", "cut"), "mix_plan")

    rows = docs.select(as_row(docs).alias("row"), stratum,
                       F.struct(odds.alias("odds"), F.col(key).alias("key")).alias("rank"))
    extra = F.coalesce((F.col("rank") <= F.col("cut")).cast("int"), F.lit(0))
    mixed = rows.join(plan, F.col("stratum").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("whole") + extra)
    return spread(mixed, "row", ["source_size", "target", "copies"])
