"""Best-fit packing: tokenised documents laid into sequences of fixed length.

Pieces are placed longest first, each into the open sequence it fills best.  A
segment tree over the free lengths finds that sequence in logarithmic time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import as_row, saved, spread

CACHED_PARTS = 400_000  # about 15 MB in every worker process
BLOCK_BYTES = 4_000_000  # of text encoded together; bounds the memory for words and ids
PARTS_AT_ONCE = 5_000
# Latin and Cyrillic letters that are one character in either case and in normal form, then marks.
PLAIN = (r"^(?P<letters>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17E}\x{400}-\x{45F}]*)"
         r"(?P<marks>[.,!?;:*%$&#|()\[\]\"'\-]*)$")


def picked(ids: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` holds runs of the given ``lengths``; the runs that ``index`` names, in a row, and their lengths."""
    own = lengths[index]
    shift = (np.cumsum(lengths) - lengths)[index] - (np.cumsum(own) - own)
    places = np.repeat(shift, own)
    places += np.arange(len(places))
    return ids[places], own


class WordEncoder:
    """Encodes texts whose tokenizer lowers case and never joins text across white space.

    Works on whole columns.  Each different word is cut into its letters and the marks after
    them, and each different part is encoded once; words that don't divide so are one part.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.full = Tokenizer.from_str(definition)
        # For parts that need no normalising and no splitting any more.
        plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.plain = Tokenizer.from_str(json.dumps(
            json.loads(definition) | {"normalizer": None, "pre_tokenizer": plain, "added_tokens": []}))
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.is_end = np.zeros(self.plain.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.plain.get_vocab().items() if token.endswith(suffix)]] = True
        self.parts = pa.array([""])
        self.ids, self.lengths = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def learn(self, parts: pa.Array) -> None:
        """Add new parts to the known ones."""
        plain = pc.match_substring_regex(parts, PLAIN)
        ids, lengths = [self.ids], [self.lengths]
        whole, rest = parts.filter(plain), parts.filter(pc.invert(plain))
        for at in range(0, len(whole), PARTS_AT_ONCE):
            words = whole.slice(at, PARTS_AT_ONCE).to_pylist()
            e, = self.plain.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(e.ids, "<u4"))
            lengths.append(np.diff(np.flatnonzero(self.is_end[ids[-1]]), prepend=-1))  # one word end to a part
        for at in range(0, len(rest), PARTS_AT_ONCE):
            words = rest.slice(at, PARTS_AT_ONCE).to_pylist()
            found = [e.ids for e in self.full.encode_batch_fast(words, add_special_tokens=False)]
            ids.append(np.array([i for own in found for i in own], "<u4"))
            lengths.append(np.array([len(own) for own in found], np.int64))
        self.parts = pa.concat_arrays([self.parts, whole, rest])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        if len(self.parts) != len(self.lengths):
            raise ValueError("the tokenizer does not mark the end of every word")

    def forget(self) -> None:
        """Keep only the later half of the known parts, and the empty one."""
        kept = np.r_[0, len(self.parts) - CACHED_PARTS // 2:len(self.parts)]
        self.parts = self.parts.take(pa.array(kept))
        self.ids, self.lengths = picked(self.ids, self.lengths, kept)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and their number per text."""
        if len(self.parts) > CACHED_PARTS:
            self.forget()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        found = pc.extract_regex(words.dictionary, PLAIN)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), words.dictionary)
        marks = pc.struct_field(found, "marks").fill_null("")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        self.learn(parts.dictionary.filter(pc.invert(pc.is_in(parts.dictionary, self.parts))))
        known = pc.index_in(parts.dictionary, self.parts).to_numpy()
        pairs = known[parts.indices.to_numpy()].reshape(2, -1).T
        ids, lengths = picked(self.ids, self.lengths, pairs.ravel())
        # The end id is one more word, put after the last word of every text.
        ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths.reshape(-1, 2).sum(1), 1)
        stops = split.offsets.to_numpy()[1:]
        ids, lengths = picked(ids, lengths, np.insert(words.indices.to_numpy(), stops, len(words.dictionary)))
        return ids, np.diff(np.cumsum(lengths)[stops + np.arange(len(stops))], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that words stay known."""
    return WordEncoder(definition)


def blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about BLOCK_BYTES of text, or of one longer text."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield batch.slice(start, stop - start)


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as token pieces of at most ``capacity``: ``key, piece, start, length, ids``.

    ``definition`` is the JSON of a tokenizer that lowers case and splits at white space and
    between letters and marks, and that marks the ends of words.
    ``end_id`` follows the last token of every document, so an empty or NULL text
    is one piece of one token.  Only documents longer than ``capacity`` are cut;
    ``start`` counts the ids before the piece, ``ids`` are little-endian unsigned
    32-bit.  NULL and repeated keys are kept as they are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for part in (part for batch in batches for part in blocks(batch, "text")):
            ids, lengths = encoder.encode(part.column("text"), end_id)
            pieces = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]
            length = np.minimum(lengths[owner] - piece * capacity, capacity)
            stops = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": part.column("key").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity), "length": pa.array(length),
                "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(stops), pa.py_buffer(ids)])})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    pieces = rows.mapInArrow(cut, "key string, piece int, start long, length long, ids binary")
    return pieces.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


class FreeLengths:
    """Open sequences by free length, with a segment tree that tells where there are any."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, free: int) -> None:
        self.open[free].append(sequence)
        node = self.leaves + free
        while node and not self.any_open[node]:
            self.any_open[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least free length that still fits."""
        node = self.leaves + length
        while not self.any_open[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        free = node - self.leaves
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.any_open[node] = False
            while node > 1 and not self.any_open[node ^ 1]:
                node //= 2
                self.any_open[node] = False
        return sequence, free


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each length, placed in descending order of length."""
    tree, count = FreeLengths(capacity), 0
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take_tightest(lengths[i])
        if found is None:
            found, count = (count, capacity), count + 1
        sequences[i], free = found
        offsets[i] = capacity - free
        if free > lengths[i]:
            tree.add(sequences[i], free - lengths[i])
    return sequences, offsets


def packed(pieces: DataFrame, capacity: int, length: str = "length",
           rows_per_task: int = 25_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, at most ``capacity`` to a sequence.

    Pieces are dealt evenly into groups of about ``rows_per_task`` that are packed
    on their own, so no task grows with the table; a group leaves at most about
    one sequence half empty.  Only row numbers and lengths go into the groups, and the
    places found are joined to the rows.  Offsets have no gaps.  Lengths must lie between 1
    and ``capacity``.  An empty table gives an empty table.  Input columns with the
    names of the added ones are replaced.
    """
    rows = saved(pieces.select(as_row(pieces).alias("row"), F.col(length).cast("int").alias("length"),
                               F.monotonically_increasing_id().alias("number")), "pieces")
    groups = -(-rows.count() // rows_per_task) or 1
    dealt = rows.select("number", "length", F.pmod("number", F.lit(groups)).alias("team"))

    def pack(part: pa.Table) -> pa.Table:
        sequences, offsets = best_fit(part["length"].to_pylist(), capacity)
        team = part["team"][0].as_py() << 32
        return pa.table({"number": part["number"], "sequence_id": pa.array([team + s for s in sequences], pa.int64()),
                         "offset": pa.array(offsets, pa.int64())})

    places = dealt.groupBy("team").applyInArrow(pack, "number long, sequence_id long, offset long")
    return spread(rows.join(places, "number"), "row", ["sequence_id", "offset"])
