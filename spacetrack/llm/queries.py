"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes a session and the folder holding ``documents``, ``labels``,
``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.llm import (fingerprints, learning, lm_scoring, mixing, near_duplicates, packing, personal_data,
                            quality, search, shards, toxicity, warc)
from spacetrack.llm.common import saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer(tokenizers: str | None = None) -> str:
    """The definition of the tokenizer that documents are packed with."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as f:
        return f.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of equal row counts, each with the whole's mix of sources."""
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return shards.interleaved_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document.

    Where a source is sampled, a document's inclusion odds grow with the square root of its
    size, so longer documents are preferred to scraps.
    """
    docs = saved(table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "sized_documents")
    preferred = docs.withColumn("preference", F.sqrt(F.greatest("size", F.lit(1))))
    return mixing.mix_sources(preferred, preference="preference").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness."""
    edits = fingerprints.spliced(table(spark, folder, "documents"))
    prints = edits.withColumn("edited_print", fingerprints.fingerprint("edited"))
    return prints.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as tokens, packed into as few sequences of 4096 tokens as possible.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    pieces = packing.token_pieces(table(spark, folder, "documents"), word_tokenizer(tokenizers), 4096, 1)
    marked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.packed(marked, 4096)


def web_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of every page, linked to the page's response record."""
    responses = warc.response_records(table(spark, folder, "pages"))
    return warc.derivatives(responses, "page_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by exact integer inner product."""
    vectors = table(spark, folder, "embeddings").where(search.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    index = saved(search.build_index(vectors, "vec_id", "vector"), "vector_index")
    return search.search(index, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "vector", 5)


def _classified(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the ids is held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), learning.fold("doc_id", 3) == 1
    seen = table(spark, folder, "labels").where(~held_out)
    model = toxicity.fit(*learning.labelled_sample(docs, seen, "toxic"))
    return _classified(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text; a quarter of the ids is held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), learning.fold("doc_id", 4) == 2
    seen = table(spark, folder, "labels").where(~held_out)
    model = quality.fit(*learning.labelled_sample(docs, seen, "quality"))
    return _classified(quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: shingles of five words, at least 0.8 alike."""
    classes = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return classes.withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the good, harmless ones rather than like all documents."""
    liked = table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.score_difference(
        table(spark, folder, "documents").select("doc_id", "text"), liked).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, all spans and a digest of those that need no context."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["rank"] < len(personal_data.BASE_KINDS))
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind.name)).cast("long").alias(f"n_{kind.name}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("personal_data")).alias("spans"))
