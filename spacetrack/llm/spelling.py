"""Spelling variants: words that differ by one letter, and the form each one stands for.

Letters fall into sixteen groups, and a word is described by how many letters of
each group it has.  One inserted letter raises one count, a deleted one lowers one,
and a replaced one may do both.  So the words near a given one lie in a trie over
successive counts on paths that spend a surplus of one and a deficit of one at most.

The first eight levels of the trie are shuffle keys: a word is sent to its own key and
to every key with one letter less, where it meets all words within the budget.  The
other levels are searched depth first in memory, and every word found is verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log, log2
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import mapped, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GROUPS, TOP = 16, 8  # letter groups, and how many of them are shuffle keys


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every run of Latin letters: ``key, word``, with A-Z in lower case.

    NULL and empty texts have no rows.  Repeated documents count again.
    """
    lower = F.translate(F.col(text), UPPER, UPPER.lower())
    runs = docs.select(F.col(key), F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return runs.where("word <> ''")


def letter_counts(word: str) -> bytes:
    """Letters per group, modulo 256; neighbouring letters are in different groups."""
    counts = bytearray(GROUPS)
    for letter in word:
        group = ord(letter) % GROUPS
        counts[group] = (counts[group] + 1) & 255
    return bytes(counts)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def trie(words: Iterable[tuple]) -> dict:
    """Nested dictionaries by successive letter counts; the last ones hold lists of words."""
    root: dict = {}
    for word in words:
        node, rest = root, word[2]
        for count in rest[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(rest[-1], []).append(word)
    return root


def within_budget(node: dict, rest: bytes, surplus: int, deficit: int, level: int = 0) -> Iterator[tuple]:
    """The words below ``node`` whose counts exceed ``rest`` by ``surplus`` and fall short by ``deficit`` at most."""
    if level == len(rest):
        yield from node
        return
    count = rest[level]
    if count in node:
        yield from within_budget(node[count], rest, surplus, deficit, level + 1)
    if surplus and (count + 1) & 255 in node:
        yield from within_budget(node[(count + 1) & 255], rest, 0, deficit, level + 1)
    if deficit and (count - 1) & 255 in node:
        yield from within_budget(node[(count - 1) & 255], rest, surplus, 0, level + 1)


def near_in_shard(words: list[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Every pair of near words that meets in one shard, once.

    A word is ``(key, removed, rest, text, n)``; ``removed`` is the group that lost a letter
    on the way to the key, or -1.  Two words that lost one of the same group meet elsewhere.
    """
    whole = [w for w in words if w[1] < 0]
    shorter = [w for w in words if w[1] >= 0]
    tree = trie(whole) if whole else {}
    for word in whole:
        for other in within_budget(tree, word[2], 1, 1):
            if word[3] < other[3] and one_letter_apart(word[3], other[3]):
                yield word, other
    same_rest = defaultdict(list)
    for word in shorter:
        # Its letter more is the deficit of every whole word; a surplus is still left to those.
        if whole:
            for other in within_budget(tree, word[2], 1, 0):
                if one_letter_apart(word[3], other[3]):
                    yield word, other
        for other in same_rest[word[2]]:
            if word[1] != other[1] and one_letter_apart(word[3], other[3]):
                yield word, other
        same_rest[word[2]].append(word)


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word, near, near_n``.

    ``words`` has distinct, non-empty ``word`` and its count ``n``.
    """
    def place(parts: Iterator[list[list]]) -> Iterator[list]:
        for texts, uses in parts:
            rows = []
            for word, n in zip(texts, uses):
                counts = letter_counts(word)
                top, rest = counts[:TOP], counts[TOP:]
                rows.append((top, -1, rest, word, n))
                rows += [(top[:i] + bytes([count - 1]) + top[i + 1:], i, rest, word, n)
                         for i, count in enumerate(top) if count]
            yield list(zip(*rows))

    def search(parts: Iterator[list[list]]) -> Iterator[list]:
        rows = (row for columns in parts for row in zip(*columns))
        found = []
        for _, shard in groupby(rows, itemgetter(0)):
            for a, b in near_in_shard(list(shard)):
                found += [(a[3], b[3], b[4]), (b[3], a[3], a[4])]
            if len(found) > 5_000:
                yield list(zip(*found))
                found = []
        if found:
            yield list(zip(*found))

    placed = mapped(words.select("word", "n"), "shard binary, removed int, rest binary, word string, n long", place)
    return mapped(placed.repartition("shard").sortWithinPartitions("shard"),
                  "word string, near string, near_n long", search)


def follow_forms(forms: DataFrame, most_uses: int, ratio: int) -> DataFrame:
    """``word, root`` for each row of ``word, form``: the last form that the forms lead to.

    Every step goes to a word used ``ratio`` times as often, so a chain is short.  Its
    length halves with each join.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = log(max(most_uses, ratio), ratio)
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word_roots")
    return roots


def spelling_variants(runs: DataFrame, least_letters: int = 6, least_uses: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the more frequent spelling it is a variant of.

    ``runs`` has a row with ``word`` for every use of a word (see :func:`word_runs`).  Words
    count if they have ``least_letters`` letters and ``least_uses`` uses.  ``form`` is the most
    frequent near word (of equals, the first in code-point order), if it is used ``ratio``
    times as often; ``root`` is where following the forms ends, or the word itself.
    ``n_near`` counts all near words.  NULL and empty words don't count; an empty table
    gives an empty one.  Other columns are ignored.
    """
    words = saved(runs.where(F.char_length("word") >= least_letters).groupBy("word")
                  .agg(F.count("*").alias("n")).where(F.col("n") >= least_uses), "word_counts")
    # The smallest pair of a negative count and a word is the most frequent one.
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")), "near_words")
    forms = known.where("best IS NOT NULL").select("word", F.col("best.near").alias("form"))
    roots = follow_forms(forms, words.agg(F.max("n")).first()[0] or 0, ratio)
    return known.join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.n")).alias("form_n"))
