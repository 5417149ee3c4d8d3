"""Personal data against Python's own regular expressions; all data here is made up."""

from __future__ import annotations

import random
import re

from spacetrack.llm.personal_data import find_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PIECES = ["1", "2", "25", ".", ".", "@", "a", "b-", "+", "+1", " ", "-", "(", ")", "_", "é", "\U0001F600", "\n",
          "4111 1111 1111 1111", "x.y", "4"]


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text: str) -> list[tuple]:
    return sorted((m.start(), rank, m.end()) for rank, (kind, pattern) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text) if valid(kind, m[0]))


def found(spark, texts: list) -> list[list]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, personal_data string")
    return [r.personal_data for r in find_personal_data(docs).orderBy("id").collect()]


def test_spans_equal_python_expressions(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 60))) for _ in range(1500)]
    for text, spans in zip(texts, found(spark, texts)):
        assert [(s.start, s.rank, s.end) for s in spans if s["rank"] < 4] == by_hand(text), text


def test_checksums_and_context_decide_the_rest(spark):
    texts = ["to GB82 WEST 1234 5698 7654 32 now", "to GB83 WEST 1234 5698 7654 32 now",
             "phone: (310) 555-4510 or so", "order (310) 555-4510 or so", None, ""]
    assert [[(s.kind, texts[i][s.start:s.end]) for s in spans] for i, spans in enumerate(found(spark, texts))] == [
        [("iban", "GB82 WEST 1234 5698 7654 32")], [], [("local_phone", "(310) 555-4510")], [], [], []]


def test_long_texts_full_of_matches_or_of_none(spark):
    texts = ["a@b.c " * 20_000, "1." * 50_000, "a" * 200_000, "1" * 100_000, "+" + "1" * 100_000]
    spans = found(spark, texts)
    assert [len(s) for s in spans] == [20_000, 12_500, 0, 0, 0]
    assert (spans[0][-1].start, spans[0][-1].end) == (119_994, 119_999)
