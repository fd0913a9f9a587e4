"""Matching of feeds and the yearly recap on made-up histories."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
import random

from handmade import ts
from playledger.operators import matching
from playledger.operators.reports import yearly_recap
from playledger.operators.timezones import localize
from test_discovery import _mart

SCROBBLED = "listener_id bigint, scrobbled_at timestamp, track_name string, artist_name string, album_name string"
EXPORTED = "listener_id bigint, event_key string, ended_at timestamp, track_name string, artist_name string, album_name string, ms_played int"


def _feeds(spark, plays, scrobbles, exports):
    return (_mart(spark, [(1, at, "t", track, artists, artists, "al", "Al", "2020") for at, track, artists in plays]),
            spark.createDataFrame([(1, ts(at), track, artist, None) for at, track, artist in scrobbles], SCROBBLED),
            spark.createDataFrame([(1, str(i), ts(at), track, artist, None, 1) for i, (at, track, artist) in enumerate(exports)], EXPORTED))


def _merged(spark, *feeds):
    return sorted((r.played_at.strftime("%H:%M:%S"), r.primary_source, tuple(r.sources))
                  for r in matching.reconcile_feeds(matching.feed_events(*_feeds(spark, *feeds))).collect())


def test_reports_of_one_play_merge_and_two_plays_stay_two(spark):
    assert _merged(spark, [("2024-01-01T10:00:00Z", "Straße", ["Other", "Band"])],
                   [("2024-01-01T09:57:00Z", " STRASSE", "band"), ("2024-01-01T12:00:00Z", "Straße", "Band")],
                   [("2024-01-01T10:00:05Z", "Straße", "Band")]) == [
        ("10:00:00", "recent_plays", ("export", "recent_plays", "scrobbles")), ("12:00:00", "scrobbles", ("scrobbles",))]
    two = _merged(spark, [("2024-01-01T10:03:00Z", "Song", ["Band"])], [("2024-01-01T10:00:00Z", "Song", "Band"), ("2024-01-01T10:03:00Z", "Song", "Band")], [])
    assert [row[1] for row in two] == ["recent_plays", "scrobbles"]
    assert len(_merged(spark, [("2024-01-01T10:03:00Z", "Song", ["Band"])], [("2024-01-01T10:03:00Z", "Song", "Namesake")], [])) == 2


def test_matches_are_one_to_one_and_as_many_as_can_be():
    draw = random.Random(4)
    for _ in range(200):
        events = sorted((draw.randrange(60), draw.randrange(1, 3)) for _ in range(8))
        owner = matching.match_in_order([t for t, _ in events], [f for _, f in events], [["x"]] * 8, 7)
        joined = [(i, j) for i, j in enumerate(owner) if i != j]
        assert all(events[i][1] == 2 and events[j][1] == 1 and abs(events[i][0] - events[j][0]) <= 7 for i, j in joined)
        assert max(Counter(j for _, j in joined).values(), default=1) == 1

        def most(weak, strong):
            if not weak:
                return 0
            return max([most(weak[1:], strong)] + [1 + most(weak[1:], strong[:k] + strong[k + 1:]) for k, s in enumerate(strong) if abs(s - weak[0]) <= 7])

        assert len(joined) == most([t for t, f in events if f == 2], [t for t, f in events if f == 1])


def test_overlap_counts_each_event_once_up_to_the_edge(spark):
    base = ts("2024-01-01T10:00:00Z")
    at = lambda seconds: (base + timedelta(seconds=seconds)).isoformat()
    plays, scrobbles, exported = _feeds(
        spark, [(at(300), "Song", ["Guest", " BAND "]), (at(10), "Song", ["Band", "Band"]), (at(2000), "Late", ["Band"])],
        [(at(-300), "SONG ", "band"), (at(901), "Next", "Band")], [(at(0), "Song", "Band"), (at(600), "Next", "Band"), (at(1699), "Late", "Band"), (at(5), "Song", "Other")])
    assert [tuple(r) for r in matching.play_overlap(exported, plays, scrobbles).collect()] == [(1, 4, 1, 1, 1)]


def test_recap_by_local_year_with_ties(spark):
    rows = [("2023-12-31T23:30:00Z", "B", "Y", 50), ("2024-01-05T00:00:00Z", "A", "Y", 50), ("2024-01-06T00:00:00Z", "A", "X", 60), ("2024-01-07T00:00:00Z", "C", "X", None),
            ("2024-01-08T00:00:00Z", "D", "W", 100), ("2023-12-31T20:00:00Z", "A", "", 5)]
    events = spark.createDataFrame([(1, ts(at), track, artist, ms) for at, track, artist, ms in rows], "listener_id long, played_at timestamp, track_name string, artist_name string, ms_played int")
    zones = spark.createDataFrame([(1, "Europe/Berlin")], "listener_id long, timezone_name string")
    found = sorted(tuple(r) for r in yearly_recap(localize(events, zones)).collect())
    assert found == [(1, 2023, 1, 5, 1, 1, "", "A", ""), (1, 2024, 5, 260, 5, 3, "W", "D", "W")]


def test_first_hearing_by_folded_name(spark):
    plays, scrobbles, exported = _feeds(
        spark, [("2024-01-03T00:00:00Z", "A", ["Strauß", None, " "])], [("2024-01-02T00:00:00Z", "B", " STRAUSS "), ("2024-01-05T00:00:00Z", "B", "Bo")],
        [("2024-01-02T00:00:00Z", "C", "strauss"), ("2024-01-06T00:00:00Z", "C", "BO")])
    found = sorted((r.artist_key, r.first_heard_at.day, r.source) for r in matching.artist_discoveries(plays, scrobbles, exported).collect())
    assert found == [("bo", 5, "scrobbles"), ("strauss", 2, "exports")]


def test_scrobbles_link_to_the_album_then_the_most_played_track(spark):
    plays = spark.createDataFrame(
        [("t1", "Song", ["Band"], "One"), ("t1", "Song", ["Band"], "One"), ("t2", "SONG", ["Guest", "band "], "Two"), ("t3", "Song", ["Other"], "One"), (None, "Song", ["Band"], "Two")],
        "track_id string, track_name string, artist_names array<string>, album_name string")
    scrobbles = spark.createDataFrame(
        [(1, "a", "song", "BAND", "two"), (1, "b", "song", "BAND", None), (2, "c", " Song", "Band", "Three"), (2, "d", "Else", "Band", None)],
        "listener_id long, event_key string, track_name string, artist_name string, album_name string")
    found = sorted(tuple(r) for r in matching.link_scrobbles(scrobbles, plays).collect())
    assert found == [(1, "a", "t2", 2), (1, "b", "t1", 2), (2, "c", "t1", 2), (2, "d", None, 0)]
