"""Report queries over a folder of landed tables.

Period reports default to the first quarter of 2024 in each listener's own
zone; per-listener reports rank every listener separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import matching
from playledger.operators import reports as rep
from playledger.operators import timezones
from playledger.plans.datasets import ListeningSources

PERIOD_START = "2024-01-01"
PERIOD_END = "2024-03-31"
BY_LISTENER = ("listener_id",)


def period_top_genres(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END, k: int = 10) -> DataFrame:
    """The k genre tags with the most distinct plays in a local-date period."""
    s = ListeningSources(spark, source_dir)
    return rep.top_genres(s.period(start, end), s.tags, k).select("rank", "genre", "play_count")


def period_top_tracks(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                      end: str = PERIOD_END, k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.top_tracks(s.period(start, end), k).select("rank", "track_name", "artists", "play_count")


def period_top_artists(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                       end: str = PERIOD_END, k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.top_artists(s.period(start, end), k).select("rank", "artist_name", "play_count", "unique_tracks")


def period_summary(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                   end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.period_summary(s.period(start, end))


def period_daily(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                 end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.period_counts(s.period(start, end), "played_date_local")


def period_hourly(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                  end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.period_counts(s.period(start, end), "hour_local")


def recent_plays(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                 end: str = PERIOD_END, k: int = 20) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.recent_plays(s.period(start, end), s.tags, k).select(
        "rank", "listener_id", "played_at", "played_at_local", "label",
        "track_name", "artists", "album_name", "genres",
    )


def listener_top_tracks(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END, k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.top_tracks(s.period(start, end), k, BY_LISTENER)


def listener_top_artists(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END, k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.top_artists(s.period(start, end), k, BY_LISTENER)


def listener_top_genres(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END, k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.top_genres(s.period(start, end), s.tags, k, BY_LISTENER)


def listener_recent_plays(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                          end: str = PERIOD_END, k: int = 20) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.recent_plays(s.period(start, end), s.tags, k, BY_LISTENER).select(
        "listener_id", "rank", "played_at", "played_at_local", "label",
        "track_name", "artists", "album_name", "genres",
    )


def listener_period_summary(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                            end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.period_summary(s.period(start, end), BY_LISTENER)


def weekly_trends(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                  end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.trends(s.period(start, end), "week")


def monthly_trends(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                   end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.trends(s.period(start, end), "month")


def album_stats(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.album_stats(s.period(start, end))


def listener_weekly_trends(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                           end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.trends(s.period(start, end), "week", BY_LISTENER)


def listener_album_stats(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.album_stats(s.period(start, end), BY_LISTENER)


def filter_local_dates(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                       end: str = PERIOD_END) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return s.period(start, end).select(
        "listener_id", "played_at", "played_date_local", "track_id", "track_name", "artist_names",
    )


def localize_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return s.localized().select(*timezones.LOCAL_COLUMNS)


def explode_play_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.explode_play_artists(s.mart)


def play_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.play_genres(s.mart, s.tags)


def play_genre_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.play_genre_labels(s.mart, s.tags)


def track_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.track_stats(ListeningSources(spark, source_dir).mart)


def artist_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.artist_stats(ListeningSources(spark, source_dir).mart)


def daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.daily_stats(ListeningSources(spark, source_dir).localized())


def hourly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.hourly_stats(ListeningSources(spark, source_dir).localized())


def listener_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    stats = rep.daily_stats(ListeningSources(spark, source_dir).localized(), ("listener_id", "timezone_name"))
    return stats.select("listener_id", "timezone_name", "played_date_local", "play_count",
                        "unique_tracks", "explicit_track_plays")


def listener_hourly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    stats = rep.hourly_stats(ListeningSources(spark, source_dir).localized(), ("listener_id", "timezone_name"))
    return stats.select("listener_id", "timezone_name", "hour_local", "play_count", "unique_tracks")


def genre_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.genre_stats(rep.play_genres(s.mart, s.tags))


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.date_bounds(ListeningSources(spark, source_dir).localized())


def listener_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.date_bounds(ListeningSources(spark, source_dir).localized(), BY_LISTENER)


def all_time_top_tracks(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return rep.all_time_top_tracks(rep.track_stats(ListeningSources(spark, source_dir).mart), k)


def all_time_top_artists(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return rep.all_time_top_artists(rep.artist_stats(ListeningSources(spark, source_dir).mart), k)


def recent_raw_plays(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return rep.recent_raw_plays(ListeningSources(spark, source_dir).play_pages, k)


def _period_top_artist(s: ListeningSources, start: str, end: str) -> DataFrame:
    """The period's most played artist name (one row, or none)."""
    return rep.top_artists(s.period(start, end), 1).select(F.col("artist_name").alias("chosen"))


def _period_top_genre(s: ListeningSources, start: str, end: str) -> DataFrame:
    return rep.top_genres(s.period(start, end), s.tags, 1).select(F.col("genre").alias("chosen"))


def artist_filtered_top_tracks(spark: SparkSession, source_dir: str, artist: str | None = None,
                               start: str = PERIOD_START, end: str = PERIOD_END, k: int = 10) -> DataFrame:
    """Top tracks among plays crediting ``artist`` (default: the period's top artist)."""
    s = ListeningSources(spark, source_dir)
    period = s.period(start, end)
    if artist is not None:
        chosen = rep.plays_crediting(period, F.lit(artist))
    else:
        top = _period_top_artist(s, start, end)
        chosen = period.join(F.broadcast(top), F.array_contains("artist_names", F.col("chosen")), "left_semi")
    return rep.top_tracks(chosen, k).select("rank", "track_name", "artists", "play_count")


def genre_filtered_top_tracks(spark: SparkSession, source_dir: str, genre: str | None = None,
                              start: str = PERIOD_START, end: str = PERIOD_END, k: int = 10) -> DataFrame:
    """Top tracks among plays tagged ``genre`` (default: the period's top genre)."""
    s = ListeningSources(spark, source_dir)
    period = s.period(start, end)
    if genre is not None:
        chosen = rep.plays_tagged(period, s.tags, F.lit(genre))
    else:
        top = _period_top_genre(s, start, end)
        tagged = rep.play_genres(period, s.tags).join(
            F.broadcast(top), F.col("genre") == F.col("chosen"), "left_semi"
        ).select(*rep.PLAY_KEY)
        chosen = period.join(tagged, list(rep.PLAY_KEY), "left_semi")
    return rep.top_tracks(chosen, k).select("rank", "track_name", "artists", "play_count")


LISTEN_AGAIN_AS_OF = "2025-01-01 00:00:00Z"
LISTEN_AGAIN_MIN_PLAYS = 2
LISTEN_AGAIN_IDLE_DAYS = 90


def listen_again_candidates(spark: SparkSession, source_dir: str, as_of: str = LISTEN_AGAIN_AS_OF,
                            min_plays: int = LISTEN_AGAIN_MIN_PLAYS, idle_days: int = LISTEN_AGAIN_IDLE_DAYS,
                            k: int = 10) -> DataFrame:
    s = ListeningSources(spark, source_dir)
    return rep.listen_again_candidates(s.mart, as_of, min_plays, idle_days, k)


def render_period_report(spark: SparkSession, source_dir: str, start: str = PERIOD_START,
                         end: str = PERIOD_END) -> DataFrame:
    """The whole dashboard of one period as one table of (section, rank, row).

    Sections: date_bounds, summary, daily, hourly, top_tracks, top_artists,
    top_genres, recent_plays.  ``row`` is the section row as JSON.  The
    period's plays are staged once so that every section reads them from
    Parquet instead of re-parsing the landed responses.
    """
    from pyspark.sql import Window

    from playledger.plans.jobs import fresh_warehouse

    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "report")
    local = wh.stage(s.localized(), "localized_plays")
    period = local.where(F.col("played_date_local").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    tags = wh.stage(s.tags, "artist_tags")

    def section(name: str, df: DataFrame, order) -> DataFrame:
        numbered = df.withColumn("rank", F.row_number().over(Window.orderBy(*order))) if order else df.withColumn(
            "rank", F.lit(1))
        payload = F.to_json(F.struct(*[c for c in numbered.columns if c != "rank"]))
        return numbered.select(F.lit(name).alias("section"), F.col("rank").cast("int").alias("rank"),
                               payload.alias("row"))

    parts = [
        section("date_bounds", rep.date_bounds(local), None),
        section("summary", rep.period_summary(period), None),
        section("daily", rep.period_counts(period, "played_date_local"), [F.col("played_date_local")]),
        section("hourly", rep.period_counts(period, "hour_local"), [F.col("hour_local")]),
        section("top_tracks", rep.top_tracks(period, 10).drop("rank"),
                [F.col("play_count").desc(), F.col("track_name").asc_nulls_last(), F.col("artists")]),
        section("top_artists", rep.top_artists(period, 10).drop("rank"),
                [F.col("play_count").desc(), F.col("artist_name").asc_nulls_last()]),
        section("top_genres", rep.top_genres(period, tags, 10).drop("rank"),
                [F.col("play_count").desc(), F.col("genre")]),
        section("recent_plays", rep.recent_plays(period, tags, 20).drop("rank"),
                [F.col("played_at").desc(), F.col("listener_id")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def album_recommendations(spark: SparkSession, source_dir: str, k: int = 10, favourites: int = 5) -> DataFrame:
    """Per listener, unheard albums of their most played artists; ``favourites`` says how many artists count."""
    from playledger.operators import discovery
    from playledger.plans.jobs import fresh_warehouse

    plays = ListeningSources(spark, source_dir).mart.select(
        "listener_id", "played_at", "artist_ids", "artist_names", "album_id", "album_name", "album_release_date")
    return discovery.album_recommendations(fresh_warehouse(spark, "recommendations").stage(plays, "plays"), favourites, k)


def artist_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per listener and favourite genre, the ``k`` most played artists they have never played."""
    from playledger.operators import artists, discovery
    from playledger.plans.jobs import fresh_warehouse

    s = ListeningSources(spark, source_dir)
    plays = fresh_warehouse(spark, "recommendations").stage(s.mart.select("listener_id", "played_at", "artist_ids"), "plays")
    current = artists.current_lookups(s.artist_lookups)
    return discovery.artist_recommendations(plays, s.tags, current.select("artist_id", "artist_name"), k=k)


def listener_yearly_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listener's imported export history, summed up by local year."""
    s = ListeningSources(spark, source_dir)
    return rep.yearly_recap(timezones.localize(s.export_history.withColumnRenamed("ended_at", "played_at"), s.zones))


def export_play_overlap(spark: SparkSession, source_dir: str, window_seconds: int = 300) -> DataFrame:
    """How many events of each listener's exports the play and scrobble feeds report, too."""
    from playledger.sources import landed

    s = ListeningSources(spark, source_dir)
    events = s.export_events(landed.EXPORT_FILES, landed.RECENT_EXPORTS).dropDuplicates(["listener_id", "event_key"])
    return matching.play_overlap(events, s.mart, s.scrobble_events, window_seconds)


def similar_artists_by_tags(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every credited artist with tags, the ``k`` others whose tags overlap most."""
    from playledger.operators import artists, discovery
    from playledger.operators.plays import credited_by_items
    from playledger.plans.jobs import fresh_warehouse
    from playledger.sources.plays import explode_play_items

    s = ListeningSources(spark, source_dir)
    credited = artists.credited_artist_ids(credited_by_items(explode_play_items(s.play_pages)))
    tagged = artists.current_lookups(s.artist_lookups).join(credited, "artist_id", "left_semi").select("artist_id", "tags")
    return discovery.similar_artists(fresh_warehouse(spark, "similar").stage(tagged, "tags"), k)


def listening_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    return rep.listening_sessions(ListeningSources(spark, source_dir).mart, gap_minutes)


def artist_discoveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's first hearing of each artist over plays, scrobbles and imported history."""
    from playledger.sources import landed

    s = ListeningSources(spark, source_dir)
    return matching.artist_discoveries(s.mart, s.scrobble_events, s.export_events(landed.EXPORT_FILES))


def link_scrobbles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scrobble with the catalogue track that its names mean."""
    from playledger.plans.jobs import fresh_warehouse

    s = ListeningSources(spark, source_dir)
    wh = fresh_warehouse(spark, "links")
    return matching.link_scrobbles(wh.stage(s.scrobbles, "scrobbles"), wh.stage(s.mart.select("track_id", "track_name", "artist_names", "album_name"), "plays"))
