"""Derived datasets of a folder of landed tables, as lazy DataFrames.

``ListeningSources`` names the tables every report needs: raw and mart plays, imported export history, each listener's current zone and
each artist's current tags.  Nothing is computed until an action runs, so a
report's filters and column pruning reach the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import artists as artist_ops
from playledger.operators import exports as export_ops
from playledger.operators import plays as play_ops
from playledger.operators import scrobbles as scrob_ops
from playledger.operators import timezones
from playledger.operators.dedup import first_per_key
from playledger.sources import exports as export_src
from playledger.sources import landed
from playledger.sources import scrobbles as scrob_src
from playledger.sources.plays import explode_play_items


class ListeningSources:
    """The landed tables of one folder and the datasets derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return landed.read_landed(self.spark, self.source_dir, name)

    @property
    def play_pages(self) -> DataFrame:
        return self.table(landed.PLAY_PAGES)

    @property
    def scrobble_pages(self) -> DataFrame:
        return self.table(landed.SCROBBLE_PAGES)

    @property
    def export_files(self) -> DataFrame:
        return self.table(landed.EXPORT_FILES)

    @property
    def export_archives(self) -> DataFrame:
        return self.table(landed.EXPORT_ARCHIVES)

    @property
    def artist_lookups(self) -> DataFrame:
        return self.table(landed.ARTIST_LOOKUPS)

    @property
    def listener_settings(self) -> DataFrame:
        return self.table(landed.LISTENER_SETTINGS)

    @cached_property
    def raw_plays(self) -> DataFrame:
        """First item per (listener_id, played_at); repeated pages are absorbed."""
        return play_ops.first_plays(explode_play_items(self.play_pages))

    @cached_property
    def mart(self) -> DataFrame:
        """Mart plays; only typed columns are shuffled to pick first items."""
        return play_ops.mart_from_items(explode_play_items(self.play_pages))

    @cached_property
    def zones(self) -> DataFrame:
        """Current zone per listener."""
        return timezones.current_zones(self.listener_settings)

    @cached_property
    def tags(self) -> DataFrame:
        """Current (artist_id, genre) tags."""
        return artist_ops.artist_tags(self.artist_lookups)

    def export_events(self, *tables: str) -> DataFrame:
        """Keyed events of export archives and of the files in ``tables``, copies included."""
        files = reduce(DataFrame.unionByName, [self.table(name) for name in tables])
        docs = export_src.export_documents(files, self.export_archives)
        elements = export_src.explode_objects(docs, ["listener_id", "archive_id", "source_file", "uploaded_at"])
        return export_ops.key_export(export_ops.normalize_export(elements)).select(
            "listener_id", "event_key", "ended_at", "track_name", "artist_name", "ms_played", "uploaded_at", "source_file", "archive_id", "position")

    @cached_property
    def export_history(self) -> DataFrame:
        """The imported export history without its payloads: the first event per key."""
        return first_per_key(self.export_events(landed.EXPORT_FILES), ["listener_id", "event_key"], ["uploaded_at", "source_file", "archive_id", "position"])

    @cached_property
    def scrobble_events(self) -> DataFrame:
        """Keyed scrobbles without their items, copies of one event included."""
        pages = scrob_src.distinct_scrobble_pages(self.scrobble_pages)
        keyed = scrob_ops.key_scrobbles(scrob_ops.normalize_scrobbles(scrob_src.explode_scrobble_items(pages)))
        return keyed.select("listener_id", "event_key", "scrobbled_at", "track_name", "artist_name", "album_name", "fetched_at", "fetch_id", "page", "position")

    @cached_property
    def scrobbles(self) -> DataFrame:
        """The raw scrobbles without their payloads: the first event per key."""
        return first_per_key(self.scrobble_events, ["listener_id", "event_key"], ["fetched_at", "fetch_id", "page", "position"])

    def localized(self) -> DataFrame:
        return timezones.localize(self.mart, self.zones)

    def period(self, start: str, end: str) -> DataFrame:
        return timezones.filter_local_dates(self.mart, self.zones, start, end)
