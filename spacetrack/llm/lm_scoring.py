"""Language-model scoring by cross-entropy difference.

Two bigram models, one of a target corpus and one of all documents, share one
vocabulary and one smoothing.  A document's score is its loss per token under
the target model minus that under the background model: the lower, the more
it reads like the target.

Every word and every pair of neighbours is counted.  Documents are counted in
blocks of bounded size.  A block sends its distinct words and pairs, sorted and
packed, to the bins of their hashes; a bin adds up what all blocks sent and answers
each with the totals in the order of its question.  So counts travel once each way,
and an answer needs no keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import as_row, bucketed, computed, saved, spread
from spacetrack.llm.near_duplicates import GOLDEN, mix

PAIR, FIRST, SECOND = (np.uint64(i) for i in range(3))


def keys(hashes: np.ndarray, kind: np.uint64) -> np.ndarray:
    """Keys to count by; the lowest two bits tell pairs, first words and second words apart."""
    return hashes & ~np.uint64(3) | kind


def neighbours(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of some texts: hash of the word before it (0 at a text's start), its own hash, its text's place.

    Words are lower case and end at white space.  Each distinct word is hashed once.
    """
    words = [pa.array((text or "").lower().split(), pa.large_string()) for text in texts]
    lengths = np.array([len(x) for x in words])
    coded = pa.concat_arrays(words).dictionary_encode()
    distinct = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    after = distinct[coded.indices.to_numpy()]
    before = np.roll(after, 1)
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    return before, after, np.repeat(np.arange(len(texts)), lengths)


def joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for each pair of neighbours."""
    return mix(before * GOLDEN + after)


def distinct_keys(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of some neighbours, and how often each occurs."""
    found = [np.unique(keys(hashes, kind), return_counts=True)
             for hashes, kind in ((joined(before, after), PAIR), (before, FIRST), (after, SECOND))]
    grams, uses = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(grams, kind="stable")
    return grams[order], uses[order]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: first the lowest byte of each, then the next."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def in_blocks(most_chars: int) -> Callable[[list[int], list[int]], list[list[int]]]:
    """Numbers blocks by their first row; a new one starts after ``most_chars`` characters."""
    block, used = -1, most_chars

    def assign(places: list[int], sizes: list[int]) -> list[list[int]]:
        nonlocal block, used
        out = []
        for place, size in zip(places, sizes):
            if used >= most_chars:
                block, used = place, 0
            used += size + 1
            out.append(block)
        return [out]

    return assign


def questions(places: np.ndarray, texts: list[str | None], target: list[int], shift: int) -> pa.Table:
    """A block's distinct keys by bin, with their uses and their uses in the target's texts.

    The first row also lists the places of those texts.
    """
    before, after, owner = neighbours(texts)
    grams, uses = distinct_keys(before, after)
    ours = np.zeros(len(grams), np.int64)
    liked = np.isin(places, target)[owner]
    some, times = distinct_keys(before[liked], after[liked])
    ours[np.searchsorted(grams, some)] = times
    bins, starts = np.unique(grams >> np.uint64(shift), return_index=True)
    parts = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(grams)))]
    return pa.table({
        "bin": pa.array(bins.astype(np.int64)),
        "grams": pa.array([packed(np.diff(grams[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
        "uses": pa.array([packed(uses[p]) for p in parts], pa.binary()),
        "target_uses": pa.array([packed(ours[p]) for p in parts], pa.binary()),
        "target": pa.array(([target] + [[]] * len(parts))[:len(parts)], pa.list_(pa.int64()))})


def answers(asked: pa.Table) -> pa.Table:
    """The totals of one bin for every question, in its own order of keys.

    The first answer also holds the bin's number of different words and the uses of all its words.
    """
    grams = [np.cumsum(unpacked(x), dtype=np.uint64) for x in asked.column("grams").to_pylist()]
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = [np.bincount(place, np.concatenate([unpacked(x) for x in asked.column(name).to_pylist()]),
                          len(distinct)).astype(np.int64) for name in ("uses", "target_uses")]
    is_word = distinct & np.uint64(3) == SECOND
    sums = [int(is_word.sum()), *(int(total[is_word].sum()) for total in totals)]
    parts = np.split(place, np.cumsum([len(g) for g in grams])[:-1])
    out = asked.select(["bin", "block", "target"])
    for name, total in zip(("uses", "target_uses"), totals):
        out = out.append_column(name, pa.array([packed(total[part]) for part in parts], pa.binary()))
    for name, value in zip(("words", "tokens", "target_tokens"), sums):
        out = out.append_column(name, pa.array([value] + [0] * (len(asked) - 1), pa.int64()))
    return out


def located(hashes: np.ndarray, kind: np.uint64, owner: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every hash's key in the sorted ``grams``, and how often its own text has it.

    The keys are sorted once and looked up in that order, which is much faster than text by text.
    """
    wanted = keys(hashes, kind)
    order = np.argsort(wanted, kind="stable")  # so each text's equal keys stay together
    found, owner = np.searchsorted(grams, wanted[order]), owner[order]
    ends = np.flatnonzero((found[1:] != found[:-1]) | (owner[1:] != owner[:-1])) + 1
    runs = np.diff(ends, prepend=0, append=len(order))
    place, times = np.empty_like(order), np.empty_like(order)
    place[order], times[order] = found, np.repeat(runs, runs)
    return place, times


def losses(texts: list[str | None], own: np.ndarray, uses: np.ndarray, sums: tuple[int, int],
           vocabulary: int, strength: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each text, and its mean loss per token under the target and the background model.

    ``uses`` has a row for each model and a column for each of the texts' distinct keys.  The
    counts are scaled to the target's size, so that both models are smoothed alike: every
    first word gets ``strength`` extra uses, spread like the second words overall.  A text
    is first taken out of the counts that it is part of; ``own`` tells which are the target's.
    """
    before, after, owner = neighbours(texts)
    grams, _ = distinct_keys(before, after)
    pair, times = located(joined(before, after), PAIR, owner, grams)
    first, firsts_here = located(before, FIRST, owner, grams)
    second, _ = located(after, SECOND, owner, grams)
    lengths = np.bincount(owner, minlength=len(texts))
    found = []
    for used, total, taken in zip(uses, sums, (own[owner], True)):
        scale = sums[0] / max(1, total)
        single = (used[second] * scale + 0.5) / (sums[0] + 0.5 * (vocabulary + 1))
        seen = used[pair] - times * taken
        firsts = used[first] - firsts_here * taken
        chance = (seen * scale + strength * single) / (firsts * scale + strength)
        found.append(np.bincount(owner, -np.log(chance), len(texts)) / np.maximum(1, lengths))
    return lengths, *found


def score_difference(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                     strength: float = 50.0, block_chars: int = 12_000_000,
                     bin_chars: int = 1 << 24) -> DataFrame:
    """``docs`` with ``tokens``, ``target_loss``, ``background_loss`` and their difference ``score``.

    The background model is fitted on all of ``docs``, the target model on those whose
    ``key`` is in the table ``target``.  Each document is scored as if it had been left out
    of the counts, so that none is likely just because it was seen.  Without any target
    text the target model knows nothing and finds every word alike.

    A block ends with the document that passes ``block_chars``; there is about one bin of
    hashes for every ``bin_chars`` of the corpus.  Both bound a task's memory and change no
    score.  Blocks are stored in buckets, so texts are never shuffled.

    NULL and empty texts have no tokens and score 0.  A NULL key is never in the target.
    Repeated rows are kept.  Input columns with the names of the added ones are replaced.
    """
    rows = docs.select(as_row(docs).alias("row"), F.monotonically_increasing_id().alias("place"))
    content = F.col("row").getField(text)
    size = F.coalesce(F.length(content), F.lit(0))
    blocks = bucketed(computed(rows, {"place": F.col("place"), "size": size}, "block long",
                               lambda: in_blocks(block_chars)), "block", "scored_blocks")
    chars = blocks.agg(F.sum(size)).first()[0] or 0
    shift = 64 - max(1, (chars // bin_chars).bit_length())

    def ask(rows: pa.Table, liked: pa.Table) -> pa.Table:
        asked = questions(rows.column("place").to_numpy(), rows.column("text").to_pylist(),
                          liked.column("own_place").to_pylist(), shift)
        return asked.append_column("block", pa.array([rows.column("block")[0].as_py()] * len(asked), pa.int64()))

    liked = blocks.select("block", "place", F.col("row").getField(key).alias("key")).join(
        target.select(F.col(key).alias("key")), "key", "left_semi").select(
        F.col("block").alias("own_block"), F.col("place").alias("own_place"))
    asked = blocks.select("block", "place", content.alias("text")).groupBy("block").cogroup(
        liked.groupBy("own_block")).applyInArrow(ask, "bin long, grams binary, uses binary, target_uses binary, "
                                                  "target array<long>, block long")
    counts = saved(asked.groupBy("bin").applyInArrow(
        answers, "bin long, block long, target array<long>, uses binary, target_uses binary, "
                 "words long, tokens long, target_tokens long"), "gram_counts")
    vocabulary, tokens, target_tokens = (x or 0 for x in counts.agg(
        F.sum("words"), F.sum("tokens"), F.sum("target_tokens")).first())

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        row = rows.column("row").combine_chunks()
        told = counts.sort_by("bin")
        uses = np.stack([np.concatenate([np.zeros(0, np.int64), *(
            unpacked(x).astype(np.int64) for x in told.column(name).to_pylist())]) for name in ("target_uses", "uses")])
        own = np.isin(rows.column("place").to_numpy(), sum(told.column("target").to_pylist(), []))
        lengths, ours, theirs = losses(row.field(text).to_pylist(), own, uses, (target_tokens, tokens),
                                       vocabulary, strength)
        return pa.table({"row": row, "tokens": lengths, "target_loss": ours,
                         "background_loss": theirs, "score": np.subtract(ours, theirs)})

    added = "tokens long, target_loss double, background_loss double, score double"
    scored = blocks.groupBy("block").cogroup(
        counts.select("block", "bin", "target", "uses", "target_uses").groupBy("block")).applyInArrow(
        score, f"row {blocks.schema['row'].dataType.simpleString()}, {added}")
    return spread(scored, "row", ["tokens", "target_loss", "background_loss", "score"])
