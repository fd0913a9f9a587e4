"""Reports over a small hand-worked history whose answers were derived by hand."""

from __future__ import annotations

import pytest

from handmade import hand_worked_history
from playledger.operators import artists as artist_ops
from playledger.operators import plays as play_ops
from playledger.operators import reports as rep
from playledger.operators import timezones
from playledger.sources.plays import explode_play_items


@pytest.fixture(scope="module")
def fixture(spark):
    pages, looked, settings = hand_worked_history(spark)
    raw = play_ops.first_plays(explode_play_items(pages))
    mart = play_ops.mart_plays(raw)
    zones = timezones.current_zones(settings)
    tags = artist_ops.artist_tags(looked)
    return raw, mart, zones, tags


def test_first_write_wins(fixture):
    raw, mart, _, _ = fixture
    assert raw.count() == 8
    clash = raw.where("played_at = '2024-01-02 03:00:00Z'").first()
    assert clash.track_id == "t2"
    assert mart.count() == 8


def test_track_and_artist_stats(fixture):
    _, mart, _, _ = fixture
    stats = {(r.track_id, r.track_name): r.play_count for r in rep.track_stats(mart).collect()}
    assert len(stats) == 6 and stats[("t1", "Alpha")] == 3
    artists = {r.artist_name: (r.play_count, r.unique_tracks) for r in rep.artist_stats(mart).collect()}
    assert artists == {"Ann": (6, 3), "Bo": (1, 1), "Cy": (1, 1)}


def test_daily_and_hourly(fixture):
    _, mart, zones, _ = fixture
    local = timezones.localize(mart, zones)
    daily = {str(r.played_date_local): (r.play_count, r.unique_tracks, r.explicit_track_plays)
             for r in rep.daily_stats(local).collect()}
    assert daily == {"2024-01-01": (1, 1, 1), "2024-01-02": (4, 3, 1), "2024-01-03": (3, 2, 1)}
    hourly = {r.hour_local: (r.play_count, r.unique_tracks) for r in rep.hourly_stats(local).collect()}
    assert hourly == {0: (2, 1), 1: (1, 1), 10: (2, 2), 12: (1, 1), 13: (1, 1), 23: (1, 1)}


def test_genres_count_a_play_once(fixture):
    _, mart, _, tags = fixture
    genres = {r.genre: r.play_count for r in rep.genre_stats(rep.play_genres(mart, tags)).collect()}
    assert genres == {"indie": 5, "rock": 5, "Pop": 1}


def test_period_summary_counts_only_plays_with_artists(fixture):
    _, mart, zones, _ = fixture
    period = timezones.filter_local_dates(mart, zones, "2024-01-01", "2024-01-03")
    s = rep.period_summary(period).first()
    assert (s.total_plays, s.unique_tracks, s.unique_artists) == (7, 4, 3)
    assert sum(r.play_count for r in rep.period_counts(period, "played_date_local").collect()) == 8


def test_top_tracks_merge_rereleases(fixture):
    _, mart, zones, _ = fixture
    period = timezones.filter_local_dates(mart, zones, "2024-01-01", "2024-01-03")
    top = [(r.rank, r.track_name, r.play_count) for r in rep.top_tracks(period, 10).orderBy("rank").collect()]
    assert top[0] == (1, "Alpha", 4)
    assert [t[1] for t in top[1:]] == ["Beta", "Gamma", "Local", "Solo"]


def test_labels_and_recent(fixture):
    _, mart, zones, tags = fixture
    labels = {str(r.played_at): r.genres for r in rep.play_genre_labels(mart, tags).collect()}
    assert labels["2024-01-02 03:00:00"] == "Pop, indie, rock"
    assert labels["2024-01-03 06:00:00"] == "—"
    period = timezones.filter_local_dates(mart, zones, "2024-01-01", "2024-01-03")
    recent = {r.rank: r for r in rep.recent_plays(period, tags, 20).collect()}
    assert recent[8].label == "понедельник, 1 января 2024 г., 23:59"
    assert recent[1].track_name == "Gamma"


def test_local_midnight_boundaries(fixture):
    _, mart, zones, _ = fixture
    days = timezones.filter_local_dates(mart, zones, "2024-01-02", "2024-01-02")
    instants = sorted(str(r.played_at) for r in days.collect())
    assert instants[0] == "2024-01-01 17:00:00"
    assert "2024-01-01 16:59:59.999000" not in instants
