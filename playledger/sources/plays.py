"""Recent-play responses: one row per item of each distinct landed response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefmt import parse_instant

_BODY_ITEMS = "struct<items: array<string>, error: string>"
_ITEM_KEY = "struct<played_at: string, track: struct<id: string>>"

SCAN_COLUMNS = (
    "listener_id", "fetch_id", "fetched_at", "file_name",
    "position", "played_at", "track_id", "item",
)


def distinct_play_pages(pages: DataFrame) -> DataFrame:
    """Rows landed twice share a fetch_id and are whole copies: keep one."""
    return pages.dropDuplicates(["fetch_id"])


def parse_play_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once: its ``items`` as element texts and its error."""
    body = F.from_json("body", _BODY_ITEMS)
    return pages.select(
        "listener_id", "fetch_id", "fetched_at", "file_name",
        body.getField("items").alias("items"), body.getField("error").alias("error"),
    )


def parsed_items(parsed: DataFrame) -> DataFrame:
    """Items of parsed responses with positions, instant and track id.

    Items keep their JSON text as landed (compact, key order kept);
    played_at is read as a UTC instant.  A ``row_id`` of the responses is kept.
    """
    row_id = [c for c in parsed.columns if c == "row_id"]
    items = parsed.select(
        *row_id, "listener_id", "fetch_id", "fetched_at", "file_name",
        F.posexplode("items").alias("position", "item"),
    )
    key = F.from_json("item", _ITEM_KEY)
    return items.select(
        *row_id, "listener_id", "fetch_id", "fetched_at", "file_name", "position",
        parse_instant(key.getField("played_at")).alias("played_at"),
        key.getField("track").getField("id").alias("track_id"),
        "item",
    )


def parsed_status(parsed: DataFrame) -> DataFrame:
    """Per parsed response: item count and error text (NULL when not an error)."""
    return parsed.select(
        "listener_id", "fetch_id", "fetched_at", "file_name",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("long").alias("item_count"),
        "error",
    )


def explode_play_items(pages: DataFrame) -> DataFrame:
    """Split each body's ``items`` array into element texts with positions.

    A body without an ``items`` array (error bodies, bodies lacking it) or
    with an empty one gives no rows.
    """
    return parsed_items(parse_play_pages(pages))


def stored_items(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add the item's text to a few ``chosen`` rows (fetch_id, position and others).

    ``chosen`` is sent to every task, so it must be small by construction, as a
    top-k is; of all other responses only ``fetch_id`` is looked at.  Responses
    landed twice give their rows twice.
    """
    bodies = pages.select("fetch_id", "body").join(F.broadcast(chosen), "fetch_id")
    return bodies.withColumn("item", F.get(F.from_json("body", _BODY_ITEMS).getField("items"), F.col("position"))).drop("body")


def scan_play_pages(pages: DataFrame) -> DataFrame:
    """One row per item of every distinct landed recent-play response."""
    return explode_play_items(distinct_play_pages(pages)).select(*SCAN_COLUMNS)
