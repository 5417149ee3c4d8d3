"""Near-duplicate documents by BagMinHash signatures.

A text is a multiset of word shingles.  Every shingle runs Poisson processes over
its possible weights, one for each doubling: a point has a time, a register and a
weight, and counts if the shingle occurs more often than that weight.  A
register keeps its earliest point, so two texts agree in a register with a
probability equal to their weighted Jaccard similarity.

Registers are banded into buckets.  Texts of a bucket are compared with two
leaders first, which links most of a large group in a few comparisons.  Where a
bucket still holds several classes, all its pairs from different classes are
compared.  Every comparison takes the whole shingle multisets, and linked texts
form classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import mapped, saved

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 250  # texts of a crowded bucket that are compared with as many others in one step


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = pow(int(GOLDEN), -1, 1 << 64)
    steps = (np.full(size, x, np.uint64) for x in (GOLDEN, inverse))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(x)]) for x in steps)


def shingle_counts(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct ``width``-word shingles, and how often each occurs.

    A shorter text is one shingle, a text without words has none.  Hashes are
    polynomials over the bytes of a shingle, read off one running sum over the text.
    """
    data = b" ".join(text.encode("utf-8", errors="replace").split())
    if not data:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    blanks = np.flatnonzero(codes == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(codes))
    last = max(1, len(starts) - width + 1)
    starts, ends = starts[:last], ends[-last:]
    power, inverse = _powers(1 << (len(codes) - 1).bit_length())
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(codes * power[:len(codes)]))
    return np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]), return_counts=True)


def signature(shingles: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """BagMinHash signature of a non-empty multiset, one 64-bit value per register."""
    total = int(counts.sum())
    horizon = registers * (np.log(registers) + 3) / total
    while True:
        times = np.full(registers, np.inf)
        values = np.zeros(registers, np.uint64)
        low, high = 0, 1
        while low < counts.max():
            inside = counts > low
            _points(mix(shingles[inside] + np.uint64(high)), counts[inside], low, high, horizon, times, values)
            low, high = high, 2 * high
        if np.isfinite(times).all():
            return values
        horizon *= 2


def _points(keys: np.ndarray, counts: np.ndarray, low: int, high: int, horizon: float,
            times: np.ndarray, values: np.ndarray) -> None:
    """Enters all points up to ``horizon`` of the processes over weights ``low`` to ``high``."""
    rate, registers = high - low, np.uint64(len(times))
    block = int(horizon * rate) + 2
    clock, start = np.zeros(len(keys)), 0
    while len(keys):
        number = np.arange(start + 1, start + block + 1, dtype=np.uint64) * GOLDEN
        drawn = mix(keys[:, None] + number)
        at = np.log((drawn >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54)
        at = clock[:, None] - np.cumsum(at, axis=1) / rate
        early = at <= horizon
        when, value = at[early], drawn[early]
        place = mix(value)
        if rate > 1:  # else all points lie at the weight that every shingle here has
            fits = low + place % np.uint64(rate) < np.repeat(counts, early.sum(1))
            when, value, place = when[fits], value[fits], place[fits]
        register = ((place >> np.uint64(32)) * registers >> np.uint64(32)).astype(np.intp)
        np.minimum.at(times, register, when)
        first = when == times[register]
        values[register[first]] = value[first]
        going = early[:, -1]
        keys, counts, clock, start = keys[going], counts[going], at[going, -1], start + block


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One number per band of registers."""
    total = np.zeros(bands, np.uint64)
    for column in values.reshape(bands, -1).T:
        total = mix(total * GOLDEN + column)
    return total.view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets; 1 for two empty ones."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(one[1][a], other[1][b]).sum())
    union = int(one[1].sum() + other[1].sum()) - shared
    return shared / union if union else 1.0


def linked(texts: list[str], roots: list[int], width: int, least: float) -> list[tuple[int, int]]:
    """Places of texts that are at least ``least`` alike, enough of them to join all classes that such pairs join.

    ``roots`` are the classes so far; pairs within one are skipped.
    """
    bags = [shingle_counts(t, width) for t in texts]
    sizes = np.array([int(counts.sum()) for _, counts in bags])
    # With a number for each repeat of a shingle, the multisets become sets and their overlaps a matrix product.
    uses = np.concatenate([counts for _, counts in bags])
    repeat = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    elements = mix(np.repeat(np.concatenate([shingles for shingles, _ in bags]), uses) + repeat.astype(np.uint64))
    _, column, owners = np.unique(elements, return_inverse=True, return_counts=True)
    common = owners[column] > 1
    column = (np.cumsum(owners > 1) - 1)[column[common]]
    order = np.argsort(column)
    column, owner = column[order], np.repeat(np.arange(len(texts)), sizes)[common][order]
    shared = np.zeros((len(texts), len(texts)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        block = np.zeros((len(texts), 4096), np.float32)
        block[owner[part], column[part] - at] = 1
        shared += block @ block.T
    alike = shared >= least * (sizes[:, None] + sizes - shared)
    alike &= np.not_equal.outer(roots, roots)
    found, label = [], np.unique(roots, return_inverse=True)[1]
    for a in range(len(texts)):
        others = np.flatnonzero(alike[a] & (label != label[a]))
        while len(others):
            found.append((a, int(others[0])))
            label[label == label[others[0]]] = label[a]
            others = others[label[others] != label[a]]
    return found


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links(a, b)``: the smallest id that links lead to.

    Alternates two steps, each of which points neighbours to the smallest id around:
    the larger neighbours of every id, then its smaller ones.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                  .where("id <> root").distinct(), "links")
    # Done when every id has one root and no root has a root of its own.
    while not edges.unionByName(edges.select(F.col("root").alias("id"), F.lit(None).cast("long").alias("root"))
                                .distinct()).groupBy("id").count().where("count > 1").isEmpty():
        around = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = around.groupBy(F.col("id").alias("own")).agg(F.min("root").alias("least"))
        large = around.join(least, F.col("id") == F.col("own")).where("root > id").select(
            F.col("root").alias("id"), F.least("least", "id").alias("root")).distinct()
        least = large.groupBy(F.col("id").alias("own")).agg(F.min("root").alias("least"))
        small = large.join(least, F.col("id") == F.col("own")).select(
            F.explode(F.array(F.struct("id", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("id"), F.col("least").alias("root")))).alias("edge"))
        edges = saved(small.select("edge.*").where("id <> root").distinct(), "links")
    return edges


def rooted(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``id, root`` for all ``ids``; those without a link are their own root."""
    return saved(ids.join(components(links), "id", "left").select(
        "id", F.coalesce("root", "id").alias("root")), "roots")


def signed(docs: DataFrame, key: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, two hashes of the text and its ``bands`` keys, empty for texts without words."""
    def sign(parts: Iterator[list[list]]) -> Iterator[list]:
        for ids, h1, h2, texts in parts:
            keys = []
            for own in texts:
                shingles, counts = shingle_counts(own, width)
                keys.append(band_keys(signature(shingles, counts, bands * rows), bands) if len(counts) else [])
            yield [ids, h1, h2, keys]

    full = F.coalesce(F.col(text), F.lit(""))
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(full).alias("h1"), F.xxhash64(F.lit(1), full).alias("h2"),
        full.alias("text"))
    return mapped(texts, "id long, h1 long, h2 long, keys array<long>", sign)


def verified(pairs: DataFrame, texts: DataFrame, width: int, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are at least ``least`` alike."""
    def check(parts: Iterator[list[list]]) -> Iterator[list]:
        bag = lru_cache(maxsize=256)(lambda t: shingle_counts(t, width))
        for part in parts:
            alike = [(a, b) for a, b, one, other in zip(*part) if similarity(bag(one), bag(other)) >= least]
            yield [[a for a, _ in alike], [b for _, b in alike]]

    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return mapped(both.select("a", "b", "text_a", "text_b"), "a long, b long", check)


def crowded_links(buckets: DataFrame, texts: DataFrame, width: int, least: float) -> DataFrame:
    """Links ``a, b`` between the classes in each of the ``buckets(band, bucket, id, root)``.

    All pairs from different classes are compared.  A bucket's largest class and its
    other texts are dealt into blocks, and a task takes two blocks at a time, never two
    of the largest class: the work grows with the texts outside that class.
    """
    def compare(group: pa.Table) -> pa.Table:
        ids, own, roots = (group.column(c).to_pylist() for c in ("id", "text", "root"))
        found = linked(own, roots, width, least)
        return pa.table({"a": pa.array([min(ids[i], ids[j]) for i, j in found], pa.int64()),
                         "b": pa.array([max(ids[i], ids[j]) for i, j in found], pa.int64())})

    main = buckets.groupBy("band", "bucket", "root").agg(F.count("*").alias("size")).groupBy("band", "bucket").agg(
        F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"))
    # The two leaders have met every other text of a bucket of three.
    main = main.where("size > main.size AND size > 3").select(
        "band", "bucket", F.col("main.root").alias("main"),
        F.ceil((F.col("size") - F.col("main.size")) / BLOCK).cast("int").alias("others"),
        F.ceil(F.col("main.size") / BLOCK).cast("int").alias("mains"))
    placed = buckets.join(main, ["band", "bucket"]).withColumn("block", F.when(
        F.col("root") == F.col("main"), F.col("others") + F.pmod(F.xxhash64("id"), "mains")).otherwise(
        F.pmod(F.xxhash64("id"), "others")).cast("int"))
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("other <> block").select(
        "band", "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "id", "root")
    return tiles.join(texts, "id").groupBy("band", "bucket", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8,
                    width: int = 5, bands: int = 26, rows: int = 5) -> DataFrame:
    """``id, copy_of, class_id`` for every document.

    ``copy_of`` is the smallest id with the same text, ``class_id`` the smallest id of
    all documents that are linked by pairs at least ``least`` alike.  Two texts that
    are exactly 0.8 alike meet in a bucket with probability 0.99997.

    Copies are folded first, so a text is compared once however often it occurs.  A
    bucket's leaders are the texts that share buckets with the most and the fewest
    others: the original of many edited versions meets more of them than any version.
    Then all pairs that share a bucket but no class are compared.

    NULL texts count as empty, and all texts without words form classes by equal text
    only.  Rows without an id are left out; of rows that repeat an id one counts.
    Other columns are not read.
    """
    signs = saved(signed(docs, key, text, width, bands, rows), "signatures")
    owners = signs.groupBy("h1", "h2").agg(F.min("id").alias("copy_of"))
    copies = saved(signs.groupBy("id").agg(F.min(F.struct("h1", "h2")).alias("h")).select(
        "id", "h.h1", "h.h2").join(owners, ["h1", "h2"]).select("id", "copy_of"), "copies")
    first = copies.where("id = copy_of").select("id")
    entries = signs.dropDuplicates(["id"]).join(first, "id", "left_semi").select(
        "id", F.posexplode("keys").alias("band", "bucket"))
    shared = entries.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = saved(entries.join(shared, ["band", "bucket"]), "buckets")
    wanted = saved(buckets.groupBy("id").agg(F.sum("size").alias("met")), "bucket_ids")
    texts = saved(docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                  .join(wanted, "id", "left_semi").dropDuplicates(["id"]), "bucket_texts")

    member = F.struct("met", "id")
    lead = buckets.join(wanted, "id").groupBy("band", "bucket").agg(
        F.array(F.max(member), F.min(member)).alias("leaders"))
    pairs = buckets.join(lead, ["band", "bucket"]).select("id", F.explode("leaders.id").alias("leader")).where(
        "id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    links = saved(verified(pairs, texts, width, least), "near_pairs")
    roots = rooted(wanted, links)
    more = saved(crowded_links(buckets.join(roots, "id"), texts, width, least), "crowded_pairs")
    if not more.isEmpty():
        roots = rooted(wanted, links.unionByName(more))
    return copies.join(roots.select(F.col("id").alias("copy_of"), "root"), "copy_of", "left").select(
        "id", "copy_of", F.coalesce("root", "copy_of").alias("class_id"))
