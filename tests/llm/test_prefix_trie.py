"""The conversation trie against listing every start of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from spacetrack.llm.prefix_trie import prefix_trie, turn_paths


def every_start(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    rows = []
    for start, own in members.items():
        below = [s for s in members if s[:len(start)] == start]
        children = [s for s in below if len(s) == len(start) + 1]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[:len(s)] == s for t in below)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s)
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(start))
        rows.append((min(own), len(start), min(members[start[:-1]]) if start else None, len(own), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations() -> dict[int, tuple]:
    """Made-up turns of one to three letters, many of them shared, and one long conversation."""
    draw = random.Random(3)
    found = {k: tuple((draw.choice(["user", ""]), draw.choice(["a", "bé", ""])) for _ in range(draw.randint(1, 5)))
             for k in range(-20, 60)}
    found |= {100 + k: found[7] for k in range(40)}  # exact copies
    found[500] = tuple(("user", str(i % 3)) for i in range(300))
    found[501] = found[500][:299]
    return found


@pytest.mark.parametrize("most_paths", [1, 7, 2000])
def test_trie_equals_every_start(spark, most_paths):
    conversations = made_up_conversations()
    rows = [(k, i if i else None, role or None, text or None, "kept out")
            for k, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's turn", "kept out"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = prefix_trie(turn_paths(turns), most_paths=most_paths)
    assert sorted((tuple(r) for r in got.collect()), key=str) == every_start(conversations)


def test_empty_conversations(spark):
    schema = "conv_id long, turns array<struct<id: string, size: int>>"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    root = prefix_trie(spark.createDataFrame([(4, []), (3, [])], schema)).collect()
    assert [tuple(r)[:7] for r in root] == [(3, 0, None, 2, 0, 1, 0)]
