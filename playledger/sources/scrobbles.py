"""Scrobble pages: one row per item of each distinct landed page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.jsonx import object_or_array

_PAGE = "struct<error: string, message: string, recenttracks: struct<track: string, `@attr`: struct<totalPages: string>>>"

SCAN_COLUMNS = (
    "listener_id", "username", "fetch_id", "page", "fetched_at",
    "position", "total_pages", "item",
)


def distinct_scrobble_pages(pages: DataFrame) -> DataFrame:
    """Rows equal in (fetch_id, page) are whole copies: keep one."""
    return pages.dropDuplicates(["fetch_id", "page"])


def page_status(pages: DataFrame) -> DataFrame:
    """Per page: whether it is an error, its stated totalPages and item count.

    ``total_pages`` is ``recenttracks.@attr.totalPages`` as an integer, 1 when
    absent; an error page has none.
    """
    body = F.from_json("body", _PAGE)
    tracks = object_or_array(body.getField("recenttracks").getField("track"))
    stated = body.getField("recenttracks").getField("@attr").getField("totalPages")
    is_error = body.getField("error").isNotNull()
    return pages.select(
        "listener_id", "username", "fetch_id", "page", "fetched_at",
        is_error.alias("is_error"),
        F.when(~is_error, F.coalesce(stated.try_cast("int"), F.lit(1))).alias("total_pages"),
        F.when(is_error, F.coalesce(body.getField("message"), body.getField("error"))).alias("error"),
        F.when(is_error | tracks.isNull(), F.lit(0)).otherwise(F.size(tracks)).cast("long").alias("item_count"),
        F.when(~is_error, tracks).alias("tracks"),
    )


def explode_scrobble_items(pages: DataFrame) -> DataFrame:
    """Items of each page; a lone object counts as a one-item array.

    Error pages, pages without ``recenttracks.track`` and empty arrays give no
    rows.  Now-playing items are kept.
    """
    return parsed_scrobble_items(page_status(pages))


def parsed_scrobble_items(status: DataFrame) -> DataFrame:
    """Items of pages already parsed by ``page_status``; a ``row_id`` of the pages is kept."""
    return status.select(
        *[c for c in status.columns if c == "row_id"], "listener_id", "username", "fetch_id", "page", "fetched_at",
        F.posexplode("tracks").alias("position", "item"),
        "total_pages",
    )


def scan_scrobble_pages(pages: DataFrame) -> DataFrame:
    """One row per item of every distinct landed scrobble page."""
    return explode_scrobble_items(distinct_scrobble_pages(pages)).select(*SCAN_COLUMNS)
