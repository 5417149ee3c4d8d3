"""A corpus pipeline: filter, deduplicate, mix and pack the documents of a folder.

Every stage takes the documents that the stage before it kept, and its result
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.llm import learning, mixing, near_duplicates, packing, quality, toxicity
from spacetrack.llm.common import as_row, saved
from spacetrack.llm.queries import table, word_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic with a probability of 0.7 or more."""
    sample = learning.labelled_sample(docs, table(spark, sf_dir, "labels"), "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit(*sample))
    return scored.where("score < 0.7").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are good text with a probability of one half or more."""
    sample = learning.labelled_sample(docs, table(spark, sf_dir, "labels"), "quality")
    return quality.score_quality(docs, quality.fit(*sample)).where("score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every class of near duplicates.

    Rows are told apart by numbers of their own, written before they are compared, so with
    missing or repeated ids no copy stays and no text is lost.
    """
    rows = saved(docs.select(as_row(docs).alias("row"), F.monotonically_increasing_id().alias("number")),
                 "numbered_documents")
    classes = near_duplicates.near_duplicates(rows.select("number", F.col("row.text").alias("text")), "number")
    others = classes.where("id <> class_id").select(F.col("id").alias("number"))
    return rows.join(others, "number", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, with source weights 1, 2 and 3 in turn."""
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count("text")))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return packing.packed(packing.token_pieces(docs, word_tokenizer(), 4096, 1), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
