"""Toxicity: a support vector machine over a subsequence string kernel.

The kernel compares two strings by the letter triples they share in order,
each weighted down by the gaps it spans, so an insult with letters put between
or a new ending still matches.  Landmarks, the strings every word is compared
with, are picked from labelled texts; the kernel among the landmarks (Nyström)
maps the matches of a text to the space in which the machine is linear.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import computed
from spacetrack.llm.learning import calibration, linear_svm, probability

DECAY = 0.9          # weight of each position that a common triple spans
MATCH = 0.6          # least kernel value, relative to the landmark's own, that counts
WIDTH = 32           # words longer than this are read in overlapping windows
LENGTHS = range(4, 10)
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 15_000  # bounds the tables that the kernel fills
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def words(text: str) -> list[str]:
    """Lower-case words; single letters in a row are read as one word."""
    text = text.lower()
    return SPACED.sub(lambda m: m[0].replace(" ", ""), text).split()


def _codes(strings: list[str], width: int, fill: int) -> np.ndarray:
    """Code points, one row per string, filled up to ``width``."""
    joined = np.array(strings, dtype=f"<U{width}").view(np.uint32).reshape(len(strings), width).astype(np.int32)
    return np.where(joined == 0, fill, joined)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Subsequence kernel of order three for each pair of rows, by dynamic programming.

    ``a`` and ``b`` hold code points; filled-up places must not match.
    """
    pairs, width = b.shape
    ones = np.ones((pairs, width + 1))
    prefix = [ones, np.zeros((pairs, width + 1)), np.zeros((pairs, width + 1))]
    total = np.zeros(pairs)
    for i in range(a.shape[1]):
        same = b == a[:, i:i + 1]
        if not same.any():
            prefix[1] *= DECAY
            prefix[2] *= DECAY
            continue
        total += DECAY ** 2 * (same * prefix[2][:, :-1]).sum(1)
        for order in (2, 1):
            run, earlier = np.zeros(pairs), prefix[order - 1]
            prefix[order] *= DECAY
            for j in range(width):
                run = DECAY * run + DECAY ** 2 * same[:, j] * earlier[:, j]
                prefix[order][:, j + 1] += run
    return total


def _letters(codes: np.ndarray) -> np.ndarray:
    """A 64-bit set of the letters in each row."""
    bits = np.where(codes > 0, np.left_shift(np.uint64(1), (codes & 63).astype(np.uint64)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


class Matcher:
    """Finds the words of texts that resemble landmarks, each different word once."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.codes = _codes(landmarks, max(map(len, landmarks), default=1), -1)
        self.letters = _letters(self.codes)
        self.own = kernel(np.where(self.codes < 0, 0, self.codes), self.codes)
        self.known: set[str] = set()
        self.hits: dict[str, np.ndarray] = {}

    def learn(self, new: list[str]) -> None:
        pieces, owner = [], []
        for i, word in enumerate(new):
            for at in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2):
                pieces.append(word[at:at + WIDTH])
                owner.append(i)
        codes, found = _codes(pieces, WIDTH, 0), np.zeros((len(new), len(self.landmarks)))
        letters, owner = _letters(codes), np.array(owner)
        for j, need in enumerate(self.letters):
            # One letter may be masked or inflected away.  Without two, the rest of a landmark
            # stays below MATCH, unless a word repeats the other letters.
            missing = need & ~letters
            rows = np.flatnonzero((missing & (missing - np.uint64(1))) == 0)
            if len(rows):
                own = np.broadcast_to(self.codes[j], (len(rows), self.codes.shape[1]))
                np.maximum.at(found[:, j], owner[rows], kernel(codes[rows], own) / self.own[j])
        found = np.where(found >= MATCH, np.minimum(found, 1), 0)
        self.hits.update((new[i], found[i]) for i in np.flatnonzero(found.any(1)))
        self.known.update(new)

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: for each landmark the logarithm of its matches, then of the number of words."""
        split = [words(t or "") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.hits = set(), {}
        new = list(set().union(*split) - self.known) if self.landmarks else []
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at:at + WORDS_AT_ONCE])
        out = np.zeros((len(split), len(self.landmarks) + 1))
        for i, own in enumerate(split):
            for word in filter(self.hits.__contains__, own):
                out[i, :-1] += self.hits[word]
            out[i, -1] = len(own)
        return np.log1p(out)


def find_landmarks(texts: list[str], y: np.ndarray, most: int = 48, cover: int = 3,
                   most_candidates: int = 4_000) -> list[str]:
    """Letter strings that tell toxic texts from clean ones.

    Strings within words are candidates if they occur in several toxic texts and far
    more rarely in clean ones.  They are picked greedily until every toxic text
    that can be is covered ``cover`` times; the choice is among the ``most_candidates`` strings that
    most exceed their share of clean texts.  Strings of one length are counted at a time, and
    clean texts one by one, so the memory follows the candidates and not the texts.
    """
    def parts(own: Iterable[str], lengths: Iterable[int]) -> set[str]:
        return {w[i:i + n] for w in own for n in lengths for i in range(len(w) - n + 1)}

    ours = [set(words(t)) for t, label in zip(texts, y) if label]
    least = max(2, len(ours) // 100)
    counts: dict[str, int] = {}
    for n in LENGTHS:
        found = Counter(p for own in ours for p in parts(own, [n]))
        counts.update((p, times) for p, times in found.items() if times >= least)
    candidates = counts.keys()
    toxic = [parts(own, LENGTHS) & candidates for own in ours]

    @lru_cache(maxsize=50_000)
    def known(word: str) -> frozenset[str]:
        return frozenset(parts([word], LENGTHS) & candidates)

    clean = Counter(p for t, label in zip(texts, y) if not label for p in set().union(*map(known, set(words(t)))))
    expected = {p: clean[p] * len(toxic) / max(1, len(y) - len(toxic)) for p in candidates}
    rare = [p for p in candidates if counts[p] > 3 * expected[p]]
    best = sorted(rare, key=lambda p: (expected[p] - counts[p], -len(p), p))[:most_candidates]
    has = np.array([[p in own for own in toxic] for p in best], bool).reshape(len(best), len(toxic))
    cost = np.array([expected[p] for p in best])
    chosen: list[str] = []
    times = np.zeros(len(toxic), int)
    while len(chosen) < most and len(best):
        gain = has[:, times < cover].sum(1) - cost
        i = int(np.argmax(gain))
        if gain[i] < least:
            break
        chosen.append(best[i])
        times += has[i]
        # A string that lies within a chosen one, or holds one, adds nothing.
        alike = np.array([p in best[i] or best[i] in p for p in best])
        cost = np.where(alike, np.inf, cost)
    return chosen


@dataclass
class ToxicityModel:
    landmarks: list[str]
    mapping: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]

    def scores(self, matcher: Matcher, texts: Iterable[str | None]) -> np.ndarray:
        return probability(self._mapped(matcher.features(texts)) @ self.weights, self.curve)

    def _mapped(self, features: np.ndarray) -> np.ndarray:
        return np.hstack([features[:, :-1] @ self.mapping, features[:, -1:], np.ones((len(features), 1))])


def fit(texts: list[str], y: np.ndarray, cost: float = 10.0) -> ToxicityModel:
    """A model from labelled texts (1: toxic).  With one class only, or none, it scores one half."""
    landmarks = find_landmarks(texts, y)
    matcher, count = Matcher(landmarks), len(landmarks)
    if count:
        left = np.repeat(np.where(matcher.codes < 0, 0, matcher.codes), count, 0)
        among = kernel(left, np.tile(matcher.codes, (count, 1))).reshape(count, count)
        among /= np.sqrt(np.outer(matcher.own, matcher.own))
        values, vectors = np.linalg.eigh(among)
        mapping = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    else:
        mapping = np.zeros((0, 0))
    model = ToxicityModel(landmarks, mapping, np.zeros(count + 2), (0.0, 0.0))
    if 0 < y.sum() < len(y):
        mapped = model._mapped(np.vstack([matcher.features(texts[i:i + 100]) for i in range(0, len(texts), 100)]))
        model.weights = linear_svm(mapped[:, :-1], y, cost)
        model.curve = calibration(mapped @ model.weights, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    NULL and empty texts score like a text without words.  Repeated rows are kept.  An
    input column named ``score`` is replaced.
    """
    def start():
        matcher = Matcher(model.landmarks)
        return lambda texts: [model.scores(matcher, texts)]

    return computed(docs, {"text": F.col(text)}, "score double", start)
