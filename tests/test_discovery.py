"""Recommendations on small made-up histories."""

from __future__ import annotations

import random

from handmade import ts
from playledger.operators import discovery

MART = ("listener_id bigint, played_at timestamp, track_id string, track_name string, artist_names array<string>, "
        "artist_ids array<string>, album_id string, album_name string, album_release_date string")


def _mart(spark, rows):
    return spark.createDataFrame([(l, ts(t), *rest) for l, t, *rest in rows], MART)


def test_recommends_unheard_albums_of_favourites(spark):
    plays = _mart(spark, [
        (1, "2024-01-01T00:00:00Z", "t1", "A", ["Ann"], ["a1"], "al1", "First", "2020"),
        (1, "2024-01-01T01:00:00Z", "t1", "A", ["Ann"], ["a1"], "al1", "First", "2020"),
        (2, "2024-01-01T02:00:00Z", "t2", "B", ["Ann"], ["a1"], "al2", "Second", "2022"),
        (2, "2024-01-01T03:00:00Z", "t3", "C", ["Ann"], ["a1"], "al3", "FIRST", "2021"),
        (3, "2024-01-01T04:00:00Z", "t4", "D", ["Bo"], ["a2"], "al4", "Other", "2023"),
    ])
    recs = {(r.listener_id, r.album_id): r for r in discovery.album_recommendations(plays, 5, 10).collect()}
    assert (1, "al2") in recs and recs[(1, "al2")].because_of == "Ann"
    assert (1, "al1") not in recs
    assert (1, "al3") not in recs  # a re-release of an album listener 1 knows
    assert (1, "al4") not in recs  # not by a favourite artist
    assert (2, "al1") not in recs  # listener 2 heard "FIRST" by the same artist
    assert set(recs) == {(1, "al2")}


def test_album_candidates_do_not_grow_with_the_catalogue(spark, monkeypatch):
    """Forty made-up listeners of one artist, each with an album of their own: only the first few albums are looked at."""
    plays = _mart(spark, [(i, "2024-01-01T00:00:00Z", f"t{i}", "T", ["Ann"], ["a1"], f"al{i:02}", f"Album {i}", "2020") for i in range(40)])
    looked_at = []
    reach = discovery.albums_in_reach
    monkeypatch.setattr(discovery, "albums_in_reach", lambda *args: looked_at.append(reach(*args)) or looked_at[0])
    found = {(r.listener_id, r.rank): r.album_id for r in discovery.album_recommendations(plays, 5, 3).collect()}
    assert found == {(i, n): f"al{j:02}" for i in range(40) for n, j in enumerate([j for j in range(5) if j != i][:3], 1)}
    assert looked_at[0].count() <= 40 * 5


def test_recommends_artists_never_played(spark):
    plays = _mart(spark, [(listener, f"2024-01-{day:02}T00:00:00Z", "t", "T", [artist], [artist], "al", "Al", "2020") for day, (listener, artist) in enumerate(
        [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (2, "c"), (2, "d"), (3, "e")], 1)])
    tags = spark.createDataFrame([("a", "rock"), ("b", "rock"), ("c", "rock"), ("d", "rock"), ("d", "pop"), ("e", "jazz"), ("x", "rock")], "artist_id string, genre string")
    names = spark.createDataFrame([(a, a.upper()) for a in "abcdex"], "artist_id string, artist_name string")
    rows = sorted(tuple(r) for r in discovery.artist_recommendations(plays, tags, names, k=1).collect())
    assert rows == [(1, "rock", 1, "c", "C", 2), (2, "rock", 1, "b", "B", 1)]


def test_similar_artists_match_every_pair(spark):
    draw = random.Random(2)
    tags = {f"a{i:03}": ["rock"] if i % 3 == 0 else sorted({draw.choice(["rock", "pop", "jazz", "folk", "soul", "punk"]) for _ in range(draw.randint(0, 6))}) for i in range(90)}
    rows = discovery.similar_artists(spark.createDataFrame(list(tags.items()), "artist_id string, tags array<string>"), k=4, most_tags=3).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.artist_id, r["rank"])):
        found.setdefault(r.artist_id, []).append((r.similar_artist_id, r.similarity, r.shared_tags))
    for artist, own in tags.items():
        others = [(-len({*own} & {*t}) / len({*own} | {*t}), a, len({*own} & {*t})) for a, t in tags.items() if a != artist and {*own} & {*t}]
        assert found.get(artist, []) == [(a, -s, n) for s, a, n in sorted(others)[:4]]
