"""Vector search, vector codes and target sampling against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from playledger.llm import target_sampling
from playledger.llm.target_sampling import target_sample, text_features
from playledger.llm.vector_codes import group_blocks, hilbert_order, short_lists, vector_codes
from playledger.llm.vector_search import balanced_parts, nearest_vectors, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, label int, part string, vector string"
ODD = [(5000, None, 1, "x", ""), (5020, [0.0] * 16, 1, None, ""), (5040, [float("nan")] * 16, None, "", ""), (5060, [None, 1.0] * 8, 2, "", ""),
       (5080, [float("inf")] * 16, 2, "", ""), (5100, [], 3, "", "")]


def _vectors(count: int = 1500, width: int = 16) -> np.ndarray:
    """Clusters of vectors, a third of them copies of one."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, width)) * 2
    given = (centres[rng.integers(0, 12, count)] + rng.normal(size=(count, width))).astype(np.float32)
    given[rng.permutation(count)[: count // 3]] = given[0]
    return given


def _rows(given: np.ndarray) -> list[tuple]:
    return [(i, row.tolist(), i % 3 or None, "p", "v") for i, row in enumerate(given)]


def test_search_finds_nearest_vectors(spark):
    given = _vectors()
    found = nearest_vectors(spark.createDataFrame([*_rows(given), *ODD], SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    exact = given.astype(np.float64)
    hits = 0
    for query in range(0, len(given), 20):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
        for r in rows:
            assert r.vec_id != query and abs(r.score - exact[query] @ exact[r.vec_id]) < 1e-9
        scores = (exact[query] * exact).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(given)), -scores)) if i != query][:10]
        hits += len(set(best) & {r.vec_id for r in rows})
    assert len(found) == 750 and hits >= 0.9 * len(found)


def test_search_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.5, 9.0], 1, "", ""), *ODD], SCHEMA)
    found = nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]
    assert nearest_vectors(few.limit(0), F.lit(True)).collect() == []
    assert nearest_vectors(few, F.lit(None).cast("boolean")).collect() == []


def test_graph_parts_are_balanced_and_keep_neighbours_together():
    given = _vectors(1024).astype(np.float64) + np.random.default_rng(0).normal(size=(1024, 16)) / 100
    near = neighbour_graph(given, given, 8, apart=True)
    part = balanced_parts(near, 8)
    assert np.bincount(part).tolist() == [128] * 8
    assert (part[near] == part[:, None]).mean() > 0.5  # by chance: 0.125


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    kept = sorted((i, [floor(4096 * x) for x in v]) for i, v, *_ in rows)
    width = len(kept[0][1]) // parts
    books = [[v[p * width : (p + 1) * width] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v[p * width : (p + 1) * width], e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v in kept:
                members[nearest(p, v)[1]].append(v[p * width : (p + 1) * width])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[p])]
    best = {i: [nearest(p, v) for p in range(parts)] for i, v in kept}
    return {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def test_codes_match_plain_rounds(spark):
    rows = _rows(_vectors(700))
    coded, books = vector_codes(spark.createDataFrame([*rows, *ODD[:5]], SCHEMA).repartition(3), parts=4, rounds=4)
    expected, plain = _plain_codes([*rows, ODD[1]], 4, 16, 4)
    assert books.tolist() == plain
    assert {r["row"].vec_id: (r.code, r.error) for r in coded.collect()} == expected


def test_codes_of_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, -1.0], 1, "", ""), (1, [0.5, -1.0], 1, "", ""), (2, [3e38], None, "", ""), (3, [], 1, "", "")], SCHEMA)
    coded, books = vector_codes(few, parts=8, rounds=2)
    assert books.shape == (8, 4, 1) and {r["row"].vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0}
    assert vector_codes(few.limit(0))[0].collect() == []


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-50, 50, (20_000, 4)), rng.integers(-50, 50, (16, 4))
    order = hilbert_order(points)
    assert sorted(order.tolist()) == list(range(20_000))
    steps = np.abs(np.diff(points[order], axis=0)).sum(axis=1).mean()
    assert steps < 0.6 * np.abs(np.diff(points, axis=0)).sum(axis=1).mean()
    blocks = group_blocks(points, 1)
    low, high = (np.frombuffer(blocks[name], np.int64).reshape(-1, 4) for name in ("low", "high"))
    lists = short_lists(low, high, entries)
    assert lists.mean() < 0.5
    nearest = ((points[order][:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert lists[np.arange(20_000) // 64, nearest].all()


TEXTS = [(i, " ".join(f"{'Music' if (i * k) % 7 < i % 5 else 'Ruído'}{(i * k) % 11} w{k % 13}" for k in range(i % 40))) for i in range(150)]
ODD_TEXTS = [(200, None), (201, ""), (202, "!? \0 \n"), (203, "a\0b A-B " * 12), (203, "a\0b A-B " * 12), (None, "one two " * 15), (204, "été 你好 ÀB x_y " * 9)]


def _features(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_target_sample_matches_plain_scores(spark):
    docs = [*TEXTS, *ODD_TEXTS]
    target = ["music3 w4 music5", "Music1 w2", None, "a b"]
    buckets = [Counter(crc32(f.encode()) % 10000 for text in texts for f in _features(text, 1)) for texts in ([t for _, t in docs], target)]
    sizes = [sum(b.values()) + 10000 for b in buckets]

    def score(doc_id, text):
        found = [crc32(f.encode()) % 10000 for f in _features(text, 1)]
        gains = [floor(1000 * log((buckets[1][b] + 1) * sizes[0] / ((buckets[0][b] + 1) * sizes[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))

    expected = [(doc_id, *score(doc_id, text)) for doc_id, text in docs]
    fit = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0] or -1))
    drawn = len(fit) * 10 // 100
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, slice string, rank int")
    rows = target_sample(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(tuple(r)[:4] for r in rows) == Counter(expected) == Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) - Counter()
    ranked = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, drawn + 1))
    assert [(r.doc_id, r.score) for r in ranked] == [(r[0], r[3]) for r in fit[:drawn]]
    assert target_sample(frame.limit(0), frame.limit(0)).collect() == []


def test_runs_of_words_end_with_their_document_and_cross_pieces(monkeypatch):
    texts = [text for _, text in [*TEXTS, *ODD_TEXTS]]
    for most in (1 << 20, 50):
        monkeypatch.setattr(target_sampling, "PIECE_CHARS", most)
        found, words = Counter(), 0
        for rows, codes, word_rows in text_features(pa.array(texts), 3, 1 << 31):
            found.update(zip(rows.tolist(), codes.tolist()))
            words += len(word_rows)
        assert words == sum(len(_features(text, 1)) for text in texts)
        assert found == Counter((i, crc32(f.encode()) % (1 << 31)) for i, text in enumerate(texts) for f in _features(text, 3))
