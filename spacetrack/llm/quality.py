"""Quality classifier by compression: which of two dictionaries shortens a text more.

One zstandard dictionary is built from good and one from bad labelled texts.
A text is compressed piece by piece with each; the difference of the sizes,
divided by their sum, becomes a probability.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import computed
from spacetrack.llm.learning import calibration, probability

PIECE = 1024        # bytes compressed at a time, so that the dictionary counts throughout a text
LEVEL = 6


def dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of ``size`` bytes at most: equal parts of the texts, spread over each text."""
    if not texts:
        return b""
    share = max(64, size // len(texts))
    out = []
    for text in texts[:size // share]:
        data = text.encode("utf-8", errors="replace")
        middle = max(0, (len(data) - share) // 2)
        out.append(data[middle:middle + share])
    return b"\n".join(out)[:size]


class Sizes:
    """Compressed sizes of texts with the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compress = [self._compressor(d).compress for d in (good, bad)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        if not content:
            return zstandard.ZstdCompressor(**options)
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=shared, **options)

    def difference(self, text: str | None) -> float:
        """(bad - good) / (bad + good): above 0 if the good dictionary shortens the text more."""
        data = (text or "").encode("utf-8", errors="replace")
        pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        good, bad = (sum(len(compress(p)) for p in pieces) for compress in self.compress)
        return (bad - good) / len(data) if data else 0.0


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple[float, float]

    def scores(self, sizes: Sizes, texts: Iterable[str | None]) -> np.ndarray:
        return probability(np.array([sizes.difference(t) for t in texts], float), self.curve)


def fit(texts: list[str], y: np.ndarray, size: int = 250_000) -> QualityModel:
    """Dictionaries from half of the labelled texts (1: good), the curve from the other half.

    With one class only, or none, every text scores one half.
    """
    build = [(t, label) for t, label in zip(texts[::2], y[::2])]
    good, bad = (dictionary([t for t, label in build if label == c], size) for c in (1, 0))
    if not good or not bad:
        return QualityModel(b"", b"", (0.0, 0.0))
    sizes = Sizes(good, bad)
    margins = np.array([sizes.difference(t) for t in texts[1::2]], float)
    return QualityModel(good, bad, calibration(margins, y[1::2]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    NULL and empty texts compress alike with both dictionaries and score accordingly.
    Repeated rows are kept.  An input column named ``score`` is replaced.
    """
    def start():
        sizes = Sizes(model.good, model.bad)
        return lambda texts: [model.scores(sizes, texts)]

    return computed(docs, {"text": F.col(text)}, "score double", start)
