"""Reading the landed tables.

Every feed lands as a Parquet table (a file or a folder of files) named after
the feed inside one folder.  Reads are plain Parquet scans, so column pruning
and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_PAGES = "play_pages"
SCROBBLE_PAGES = "scrobble_pages"
EXPORT_FILES = "export_files"
RECENT_EXPORTS = "recent_exports"
EXPORT_ARCHIVES = "export_archives"
ARTIST_LOOKUPS = "artist_lookups"
LISTENER_SETTINGS = "listener_settings"

LANDED_TABLES = (
    PLAY_PAGES,
    SCROBBLE_PAGES,
    EXPORT_FILES,
    RECENT_EXPORTS,
    EXPORT_ARCHIVES,
    ARTIST_LOOKUPS,
    LISTENER_SETTINGS,
)


def landed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``source_dir``."""
    return spark.read.parquet(landed_path(source_dir, name))
