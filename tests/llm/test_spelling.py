"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

from itertools import product

from spacetrack.llm.spelling import one_letter_apart, spelling_variants, word_runs

# Made-up words with made-up numbers of uses.
USES = {"harbour": 300, "harbor": 40, "harbur": 6, "harbr": 500, "harbou": 5, "arbour": 5, "haarbour": 8,
        "lantern": 25, "lamtern": 5, "lanternn": 24, "lantrn": 4, "mirror": 125, "mirrör": 25, "mirrar": 25,
        "zzzzzz": 5, "zzzzzzz": 25, "zzzzzzzz": 125, "zzzzzzzzz": 625, "z" * 600: 5, "z" * 601: 9}


def expected() -> list[tuple]:
    words = {w: n for w, n in USES.items() if len(w) >= 6 and n >= 5}
    rows, forms = [], {}
    for word, n in words.items():
        near = [w for w in words if one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        rows.append((word, n, len(near)))
    out = []
    for word, n, near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, near, words.get(forms[word])))
    return sorted(out)


def test_distance_equals_trying_every_edit():
    letters = "ab"
    words = ["".join(p) for n in range(1, 5) for p in product(letters, repeat=n)]
    for a in words:
        edits = {a[:i] + a[i + 1:] for i in range(len(a))}
        edits |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
        edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
        assert {b for b in words if one_letter_apart(a, b)} == (edits - {a}) & set(words)


def test_variants_equal_all_pairs(spark):
    texts = [(1, " ".join([word.upper() if word.isascii() else word] * n), "x") for word, n in USES.items()]
    texts += [(None, None, "x"), (2, "", "x"), (2, "1 + 1 = 2", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word string").drop("word")
    got = sorted(tuple(r) for r in spelling_variants(word_runs(docs)).collect())
    assert got == expected()


def test_empty_table_gives_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(word_runs(empty)).count() == 0
