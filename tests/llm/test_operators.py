"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

from __future__ import annotations

import cProfile
import gzip
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from spacetrack.llm import (fingerprints, learning, lm_scoring, mixing, near_duplicates, packing, quality,
                            search, shards, toxicity, warc)
from tests.conftest import data_dir

DOC = "doc_id long, text string, source string, shard string, score string"


def _docs(spark, texts, sources=None):
    """Documents with two columns whose names clash with ones that operators add."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "old", "old") for i, (t, s) in enumerate(zip(texts, sources))], DOC)


def test_shards_are_even_and_match_the_mixture(spark):
    sources = ["a"] * 60 + ["b"] * 25 + [None] * 11
    rows = shards.interleaved_shards(_docs(spark, ["x"] * 96, sources), 8).collect()
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(12))
        assert 6 <= sum(r.source == "a" for r in own) <= 9
    assert shards.interleaved_shards(_docs(spark, []), 8).count() == 0


def test_mix_reaches_targets_without_too_many_copies(spark):
    sources = ["a"] * 200 + ["b"] * 40 + [None] * 4
    docs = _docs(spark, ["w " * (1 + i % 7) for i in range(244)], sources)
    rows = mixing.mix_sources(docs.withColumn("size", mixing.word_count("text"))).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 4
        assert max(r.copies for r in own) <= 3
    assert next(r.target for r in rows if r.source is None) == 3 * next(
        r.source_size for r in rows if r.source is None)


def test_preferred_documents_are_taken_more_often(spark):
    # A source of 400 equal documents, of which the mix takes half; every second one has 4 times the odds.
    docs = _docs(spark, ["w"] * 800, ["a"] * 400 + ["b"] * 400).withColumn("size", F.lit(1)).withColumn(
        "pull", F.when(F.col("doc_id") % 2 == 0, 4))
    taken = np.zeros(2)
    for seed in range(5):
        rows = mixing.mix_sources(docs, weights=(1, 3), preference="pull", seed=seed).where("source = 'a'").collect()
        assert sum(r.copies for r in rows) == 200
        taken += [sum(r.copies for r in rows if r.doc_id % 2 == c) for c in (0, 1)]
    # Odds of 4 x and x that average one half: x = 1/2, so two thirds and one third.
    assert np.abs(taken / 1000 - [2 / 3, 1 / 3]).max() < 0.05


def test_fingerprints_add_and_subtract_and_ignore_order(spark):
    df = spark.createDataFrame([("one.\ntwo.\nthree.", "three.\none.\ntwo.", "two.", "one.\nthree.", None, "")],
                               "a string, b string, part string, rest string, none string, empty string")
    p = {c: fingerprints.fingerprint(c) for c in df.columns}
    row = df.select(p["a"] == p["b"], fingerprints.without(p["a"], p["part"]) == p["rest"],
                    fingerprints.combined(p["rest"], p["part"]) == p["a"], p["none"] == p["empty"],
                    p["a"] == p["rest"], fingerprints.likeness(p["a"], p["b"])).first()
    assert tuple(row) == (True, True, True, True, False, 1.0)


def test_edits_take_the_next_lower_document(spark):
    texts = ["abcdef", None, "xyz", "123456789"]
    got = {r.doc_id: r.edited for r in fingerprints.spliced(_docs(spark, texts)).collect()}
    assert got == {3: "123456xyz", 2: "xy", 1: "", 0: "abcd12"}


def test_packing_equals_brute_force_best_fit():
    rng = random.Random(0)
    for _ in range(100):
        capacity = rng.randint(1, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        free: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [(f, i) for i, f in enumerate(free) if f >= length]
            if fits:
                free[min(fits)[1]] -= length
            else:
                free.append(capacity - length)
        sequences, _ = packing.best_fit(lengths, capacity)
        assert len(set(sequences)) == len(free)


def test_token_pieces_round_trip_and_fill_sequences(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["Don't stop. İstanbul ΟΔΟΣ. 12 cafés!!", "", None, "word " * 50, "a" * 300]
    pieces = packing.token_pieces(_docs(spark, texts), definition, 16, 1)
    rows = packing.packed(pieces, 16).orderBy("doc_id", "piece").collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows if r.doc_id == i), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 16


def _definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_columns_of_texts_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer
    encoder, plain = packing.WordEncoder(_definition()), Tokenizer.from_str(_definition())
    letters = [chr(c) for c in range(1, 0x530)]
    texts = [None, "", " ", "(It's)\x1cok\x85\u00a0go\n", "<|endoftext|>", *letters, *[f"A{c}b {c}{c}!" for c in letters]]
    for _ in range(2):  # the second time all parts are known
        ids, lengths = encoder.encode(pa.array(texts), 1)
        for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert own.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_encoding_makes_no_python_calls_per_word():
    rng = random.Random(4)
    encoder, calls = packing.WordEncoder(_definition()), []
    for count in (10, 100, 4_000):  # the first call also loads modules
        words = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(count)]  # made up for the test
        with cProfile.Profile() as profile:
            _, lengths = encoder.encode(pa.array([" ".join(words)]), 1)
        assert lengths.sum() > count
        calls.append(sum(entry.callcount for entry in profile.getstats()))
    assert calls[2] == calls[1]


def test_packing_groups_hold_no_tokens(spark):
    """The memory of a group follows the number of its pieces, not the size of their tokens."""
    pieces = spark.range(60).selectExpr("id % 7 AS doc_id", "id % 16 + 1 AS length", "repeat('x', 50) AS ids")
    rows = packing.packed(pieces, 16, rows_per_task=20)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    group, = [line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line]
    assert "row#" not in group and "number#" in group
    assert sorted((r.doc_id, r.length, r.ids) for r in rows.collect()) == sorted(map(tuple, pieces.collect()))


def test_texts_are_encoded_in_blocks_of_bounded_size():
    texts = ["x" * 1_500_000] * 6 + [None, "y" * 9_000_000, ""]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = [part.column("text").to_pylist() for part in packing.blocks(batch, "text")]
    assert sum(parts, []) == texts
    assert all(sum(len(t or "") for t in part[1:]) < packing.BLOCK_BYTES for part in parts)  # after the first


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (300, 8)).tolist() + [[1] * 8, [1] * 8, None, [None] * 8, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<long>")
    index = search.build_index(df, "id", "v", shard_rows=100)
    got = search.search(index, df.where("id % 20 = 0"), "id", "v", 5, block_rows=7).collect()
    whole = np.array(vectors[:302])
    for query in range(0, 302, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(302), -scores)) if i != query][:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [(r.vec_id, r.score) for r in own] == [(i, scores[i]) for i in best]


def test_near_duplicates_form_classes(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(200)) for _ in range(6)]
    near = [" ".join(t.split()[:-3] + ["end"]) for t in base[:3]]
    texts = base + near + [base[5], None, "", "short text"]
    rows = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    assert [r.class_id for r in sorted(rows)] == [0, 1, 2, 3, 4, 5, 0, 1, 2, 5, 10, 10, 12]
    empty = near_duplicates.near_duplicates(_docs(spark, []))
    assert empty.count() == 0


def _versions(words, count, edits, rng):
    """Made-up versions of a text, each with ``edits`` words of its own."""
    for i in range(count):
        own = list(words)
        for at in rng.sample(range(5, len(words) - 5, 6), edits):
            own[at] = f"edit{i}x{at}"
        yield " ".join(own)


def test_an_original_links_all_its_versions(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(250)]
    texts = list(_versions(words, 600, 4, rng))  # 0.85 like the original, mostly 0.72 like each other
    texts.insert(300, " ".join(words))
    rows = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    assert {r.class_id for r in rows} == {0}


def test_pairs_in_crowded_buckets_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(6)
    # Versions of a text that is not there itself are too unlike to link; each has one close copy.
    base = list(_versions([f"w{i}" for i in range(250)], 150, 5, rng))
    texts = base + [t + " end" for t in base]
    bags = [near_duplicates.shingle_counts(t, 5) for t in base]
    assert max(near_duplicates.similarity(a, b) for i, a in enumerate(bags) for b in bags[:i]) < 0.79
    rows = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    assert all(r.class_id == r.id % 150 for r in rows)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    found, true = [], []
    for _ in range(40):
        shingles = rng.integers(0, 1 << 62, 100).astype(np.uint64)
        one, other = rng.integers(1, 9, 100), rng.integers(1, 9, 100)
        pair = [near_duplicates.signature(shingles, c, 128) for c in (one, other)]
        found.append((pair[0] == pair[1]).mean())
        true.append(np.minimum(one, other).sum() / np.maximum(one, other).sum())
    assert abs(np.mean(found) - np.mean(true)) < 0.03


@pytest.mark.parametrize("label,parts,part,least", [("toxic", 3, 1, 0.85), ("quality", 4, 2, 0.9)])
def test_classifiers_on_held_out_labels(spark, label, parts, part, least):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held_out = learning.fold("doc_id", parts) == part
    sample = learning.labelled_sample(docs, labels.where(~held_out), label)
    tested = docs.join(labels.where(held_out), "doc_id")
    scored = (toxicity.score_toxicity(tested, toxicity.fit(*sample)) if label == "toxic"
              else quality.score_quality(tested, quality.fit(*sample)))
    rows = scored.select("score", label).collect()
    good, bad = ([r.score for r in rows if r[label] == c] for c in (1, 0))
    assert np.mean([np.mean(np.array(bad) < g) for g in good]) > least


def test_toxicity_sees_through_inserted_characters():
    # Made-up sentences; the made-up insult is "blorpy".
    clean = [f"the {w} went home early today" for w in "cat dog fox hen cow pig ant bee elk owl".split()] * 6
    toxic = [t.replace("early", "blorpy") for t in clean[:20]]
    model = toxicity.fit(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))
    matcher = toxicity.Matcher(model.landmarks)
    plain, gapped, spaced, fine, none = model.scores(matcher, [
        "you blorpy fool", "you b.l.o.r.p.y fool", "you b l o r p y fool", "you kind soul", None])
    assert min(plain, gapped, spaced) > 0.5 > max(fine, none)


def test_a_masked_letter_still_matches():
    # Made-up insults of seven to nine different letters.
    for insult in ("blorpyd", "blorpyda", "blorpydax"):
        matcher = toxicity.Matcher([insult])
        masked, ended, other = matcher.features([insult[:-1] + "*", insult[:-1], "kind"])[:, 0]
        assert min(masked, ended) > 0 == other


def test_target_like_documents_score_lower(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(w) for _ in range(60)) for w in (["red", "green", "blue"], ["one", "two", "six"]) * 20]
    docs = _docs(spark, texts + [None]).withColumn("liked", (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 20))
    rows = lm_scoring.score_difference(docs, docs.where("liked")).collect()
    like, unlike = ([r.score for r in rows if r.doc_id % 2 == c and r.tokens] for c in (0, 1))
    assert max(like) < min(unlike)
    assert next(r for r in rows if r.text is None)["tokens"] == 0


def test_rare_words_tell_documents_apart(spark):
    # Made-up texts: 3,000 frequent words come first, and the rare ones share their endings.
    common = [" ".join(f"c{i}" for i in range(3000))] * 12
    rare = [" ".join(f"{kind}{i % 10}ing" for i in range(40)) for kind in ("garden", "engine") * 5]
    docs = _docs(spark, common + rare).withColumn("liked", F.col("doc_id").isin(12, 14, 16, 18))
    rows = lm_scoring.score_difference(docs, docs.where("liked")).collect()
    like, unlike = ([r.score for r in rows if r.doc_id >= 12 and r.doc_id % 2 == c] for c in (0, 1))
    assert max(like) < min(unlike) - 1


@pytest.mark.parametrize("sizes", [{}, {"block_chars": 40, "bin_chars": 30}])
def test_losses_equal_counting_by_hand(spark, sizes):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))) for _ in range(30)]
    docs = _docs(spark, texts).withColumn("liked", F.col("doc_id") % 3 == 0)
    rows = lm_scoring.score_difference(docs, docs.where("liked"), **sizes).collect()
    pairs = [list(zip([""] + t.split(), t.split())) for t in texts]
    liked = [p for i, own in enumerate(pairs) if i % 3 == 0 for p in own]
    vocabulary = len({b for own in pairs for _, b in own}) + 1
    for r in rows:
        own = pairs[r.doc_id]
        for seen, taken, loss in ((liked, r.liked, r.target_loss), (sum(pairs, []), True, r.background_loss)):
            scale, less = len(liked) / len(seen), own if taken else []
            chances = [((seen.count((a, b)) - less.count((a, b))) * scale + 50 * (
                sum(y == b for _, y in seen) * scale + 0.5) / (len(liked) + 0.5 * vocabulary)) / (
                (sum(x == a for x, _ in seen) - sum(x == a for x, _ in less)) * scale + 50) for a, b in own]
            assert loss == pytest.approx(-np.log(chances).mean())


def test_texts_of_a_block_are_looked_up_together(monkeypatch):
    calls, search = [], np.searchsorted
    monkeypatch.setattr(lm_scoring.np, "searchsorted", lambda *args: calls.append(1) or search(*args))
    counts = []
    for texts in (["a b a", "b"], ["a b a", "b", None, "A b"] * 20):
        grams, uses = lm_scoring.distinct_keys(*lm_scoring.neighbours(texts)[:2])
        lengths, ours, theirs = lm_scoring.losses(
            texts, np.zeros(len(texts), bool), np.stack([uses, uses]), (100, 100), 2, 50.0)
        assert lengths.tolist()[:2] == [3, 1] and (ours <= theirs).all()
        counts.append(len(calls))
    assert counts[1] == 2 * counts[0]


def test_language_models_without_texts(spark):
    odd = _docs(spark, [None, "", " \n "])
    rows = lm_scoring.score_difference(odd, odd).collect()
    assert [(r["tokens"], r.score, r.source) for r in rows] == [(0, 0.0, "a")] * 3
    assert lm_scoring.score_difference(odd.limit(0), odd).count() == 0


def test_warc_derivatives_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no()</script><p>One</p><a href='/x'>Two</a>"
    pages = spark.createDataFrame([(1, "http://e.org/", page), (2, None, None)], "page_id long, url string, html string")
    source = warc.response_records(pages)
    names = {r.page_id: r.record_id for r in source.collect()}
    rows = warc.derivatives(source, "page_id").collect()
    assert len(rows) == 4 and all(r.refers_to == names[r.page_id] for r in rows)
    text = next(r for r in rows if r.page_id == 1 and r.record_type == "conversion")
    assert bytes(text.block).decode() == "A & B\nOne\nTwo" and warc.digest(bytes(text.block)) in text.headers
    notes = next(r for r in rows if r.page_id == 1 and r.record_type == "metadata")
    assert "outlink: /x" in bytes(notes.block).decode() and text.record_id in bytes(notes.block).decode()


def test_warc_bodies_are_decoded_and_source_headers_kept(spark):
    # Made-up responses, one for each way a body can be encoded.
    page = b"<p>One</p><p>Two</p>"
    raw = zlib.compressobj(wbits=-15)
    bodies = {
        "Content-Encoding: gzip": gzip.compress(page), "Content-Encoding: deflate": zlib.compress(page),
        "content-encoding: Deflate": raw.compress(page) + raw.flush(), "Content-Encoding: GZIP": page,
        "Content-Encoding: zstd": zstandard.compress(page),
        "Transfer-Encoding: chunked": b"5;x=y\r\n" + page[:5] + b"\r\nf\r\n" + page[5:] + b"\r\n0\r\n\r\n",
        "transfer-encoding: chunked": page, "Content-Encoding: br": b"\x0b\x02"}
    headers = "WARC/1.1\r\nWARC-IP-Address: 192.0.2.1\r\nWARC-Payload-Digest: sha1:GIVEN\r\n\r\n"
    rows = [(i, f"<{i}>", "response", headers, bytearray(f"HTTP/1.1 200 OK\r\n{line}\r\n\r\n".encode() + body))
            for i, (line, body) in enumerate(bodies.items())]
    source = spark.createDataFrame(rows, "id long, record_id string, record_type string, headers string, block binary")
    found = warc.derivatives(source.withColumns({"target_uri": F.lit(None), "date": F.lit(None)}), "id").collect()
    texts = {r.id: bytes(r.block) for r in found if r.record_type == "conversion"}
    assert texts == {i: b"One\nTwo" if i < 7 else b"" for i in range(8)}
    notes = bytes(next(r.block for r in found if r.record_type == "metadata")).decode()
    assert "source-warc-ip-address: 192.0.2.1" in notes and "source-payload-digest: sha1:GIVEN" in notes
