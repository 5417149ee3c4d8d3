"""Document fingerprints: a homomorphic hash of a text's paragraphs as a multiset.

Every passage (a line, cut after punctuation) hashes to a wide vector of small
numbers, and a text's fingerprint is the sum of its passages' vectors.  The sum
does not depend on their order, and passages can be added to or taken from a
fingerprint without the rest of the text.

A fingerprint is an array of 60-bit words, each a sum modulo 2**60 of two
lanes of 30 bits.  Because lanes are sums of small independent numbers, the
cosine of two fingerprints estimates the cosine of the passage multisets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import numbered, saved

MODULUS = (1 << 60) - 1
LANE = (1 << 30) - 1
BYTES = 0xFF | 0xFF << 30  # one byte in each lane
PASSAGE_END = r"\n|(?<=[.!?;,|])\s+"


def fingerprint(text: str | Column, words: int = 32) -> Column:
    """The fingerprint of a text; its first element counts the passages.

    NULL counts as empty, and a text without passages has all zeros.
    """
    text = F.col(text) if isinstance(text, str) else text
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    vector = lambda p: F.concat(F.array(F.lit(1).cast("long")), F.transform(
        F.sequence(F.lit(1), F.lit(words)), lambda i: F.xxhash64(i, p).bitwiseAND(BYTES)))
    return F.aggregate(passages, F.array_repeat(F.lit(0).cast("long"), words + 1),
                       lambda total, p: combined(total, vector(p)))


def combined(one: Column, other: Column) -> Column:
    """The fingerprint of both texts' passages together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(MODULUS))


def without(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when ``part``'s passages are taken from ``whole``."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(MODULUS))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' passage multisets, 0 to 1; 1 for equal fingerprints.

    The error is about one over the square root of the number of lanes.
    """
    def lanes(x: Column) -> Column:
        middle = F.element_at(x, 1) * 127.5
        pairs = F.transform(F.slice(x, 2, F.size(x) - 1), lambda w: F.array(
            w.bitwiseAND(LANE) - middle, F.shiftright(w, 30) - middle))
        return F.flatten(pairs)

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    a, b = lanes(one), lanes(other)
    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def as_text(x: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.array_join(F.transform(x, lambda w: F.lpad(F.lower(F.hex(w)), 15, "0")), "")


def next_ids(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every distinct id with the next lower one (``next_id``); the lowest is followed by the highest."""
    places = numbered(docs.select(F.col(key).alias("id")).distinct(), F.col("id").desc_nulls_last(),
                      label="id_order")
    count = F.lit(places.count())
    after = places.select(F.col("id").alias("next_id"),
                          F.pmod(F.col("position") - 1, count).alias("position"))
    return places.join(after, "position").select("id", "next_id")


def spliced(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text beside an edit of it, with the fingerprints of both and of the next text.

    The edit replaces the last third of a text by the beginning of the next
    text in descending order of ids.  Returns ``key``, ``text``, ``edited``,
    ``print`` and ``next_print``.

    NULL texts count as empty.  A NULL id is the lowest.  Rows that repeat an id
    are kept, all stand at the id's place, and the row with the smallest
    beginning is the next text of the id above.  A single text is followed by
    itself.  Other columns are not read.
    """
    lowest = F.lit(-(1 << 63))
    own = F.coalesce(F.col(key).cast("long"), lowest)
    full = F.coalesce(F.col(text), F.lit(""))
    third = F.floor(F.char_length("text") / 3).cast("int")
    order = next_ids(docs.select(own.alias("id")), "id")
    need = docs.select(own.alias("id"), full.alias("text")).groupBy("id").agg(F.max(third).alias("need"))
    wanted = saved(need.join(order, "id").select(F.col("id").alias("for"), "next_id", "need"), "next_texts")
    # Both joins below read the same columns by the same key, so the texts are shuffled once.  Only as
    # much of the next text travels on to a document as its edit can use.
    rows = docs.select(own.alias("id"), full.alias("text"), fingerprint(full).alias("print"))
    begins = rows.join(wanted, F.col("id") == F.col("next_id")).groupBy("for").agg(
        F.min(F.struct(F.expr("left(text, need)").alias("begin"), F.col("print").alias("next_print")))
        .alias("next"))
    cut = F.expr("cast(floor(char_length(text) / 3) as int)")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut),
                      F.substring("next.begin", F.lit(1), cut))
    return rows.join(begins, F.col("id") == F.col("for")).select(
        F.when(F.col("id") != lowest, F.col("id")).alias(key), F.col("text").alias(text),
        edited.alias("edited"), "print", F.col("next.next_print").alias("next_print"))
