"""The whole period report against its single queries, and top tracks of a chosen artist or genre."""

from __future__ import annotations

import json

from playledger.plans import reports


def test_report_holds_every_section(spark, small_dir):
    sections = {}
    for r in sorted(reports.render_period_report(spark, small_dir).collect(), key=lambda r: (r.section, r["rank"])):
        sections.setdefault(r.section, []).append(json.loads(r.row))
    assert set(sections) == {"date_bounds", "summary", "daily", "hourly", "top_tracks", "top_artists", "top_genres", "recent_plays"}
    summary = reports.period_summary(spark, small_dir).first()
    assert sections["summary"][0]["total_plays"] == summary.total_plays
    assert {d["played_date_local"]: d["play_count"] for d in sections["daily"]} == {
        str(r.played_date_local): r.play_count for r in reports.period_daily(spark, small_dir).collect()}
    genres = sorted(reports.period_top_genres(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [(g["genre"], g["play_count"]) for g in sections["top_genres"]] == [(r.genre, r.play_count) for r in genres]


def test_top_tracks_of_a_chosen_artist_and_genre(spark, small_dir):
    artist = reports.period_top_artists(spark, small_dir).where("rank = 2").first().artist_name
    rows = reports.artist_filtered_top_tracks(spark, small_dir, artist=artist).collect()
    assert rows and all(artist in r.artists for r in rows)
    assert reports.artist_filtered_top_tracks(spark, small_dir, artist="Nobody at all").count() == 0
    genre = reports.period_top_genres(spark, small_dir).where("rank = 2").first().genre
    tagged = reports.genre_filtered_top_tracks(spark, small_dir, genre=genre).collect()
    assert 0 < len(tagged) <= 10
    assert reports.genre_filtered_top_tracks(spark, small_dir, genre="no such genre").count() == 0
