"""Source cursors and fetch completeness.

A cursor is the newest event time a listener's feed has delivered; the next
fetch asks for events after it, less a small overlap.  It is a request bound,
not an event-time limit: loads still accept older, unseen events.  Cursors
only move forward.  A scrobble fetch moves its cursor only when every page up
to the stated total landed without error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.sources.scrobbles import page_status

PLAYS_STREAM = "recent_plays"
SCROBBLES_STREAM = "scrobbles"

# Overlap subtracted from a cursor when asking for newer events.
PLAYS_OVERLAP = "INTERVAL 1 MILLISECOND"
SCROBBLES_OVERLAP = "INTERVAL 1 SECOND"

COMPLETE_COLUMNS = ("fetch_id", "listener_id", "good_pages", "error_pages", "total_pages", "complete")
CURSOR_COLUMNS = ("listener_id", "stream_name", "cursor_at")


def complete_fetches(pages: DataFrame) -> DataFrame:
    """Per scrobble fetch: good and error pages, stated total, completeness.

    The total is ``max(1, totalPages)`` of the good page with the highest
    number.  Complete means no error page and good pages exactly 1..total.
    Only page-level flags are shuffled, never bodies.
    """
    return fetch_completeness(page_status(pages))


def fetch_completeness(status: DataFrame) -> DataFrame:
    """``complete_fetches`` over page states (fetch_id, listener_id, page, is_error, total_pages)."""
    good = F.when(~F.col("is_error"), F.col("page"))
    per_fetch = status.groupBy("fetch_id").agg(
        F.max("listener_id").alias("listener_id"),
        F.count_distinct(good).cast("int").alias("good_pages"),
        F.count_distinct(F.when(F.col("is_error"), F.col("page"))).cast("int").alias("error_pages"),
        F.max_by("total_pages", good).alias("_stated"),
        F.min(good).alias("_first"),
        F.max(good).alias("_last"),
    )
    total = F.when(F.col("good_pages") > 0, F.greatest(F.col("_stated"), F.lit(1)))
    done = per_fetch.withColumn("total_pages", total).withColumn(
        "complete",
        F.coalesce(
            (F.col("error_pages") == 0) & (F.col("good_pages") == F.col("total_pages"))
            & (F.col("_first") == 1) & (F.col("_last") == F.col("total_pages")),
            F.lit(False),
        ),
    )
    return done.select(*COMPLETE_COLUMNS)


def play_cursors(play_items: DataFrame) -> DataFrame:
    """Newest played_at per listener over every item delivered."""
    return play_items.groupBy("listener_id").agg(F.max("played_at").alias("cursor_at")).select(
        "listener_id", F.lit(PLAYS_STREAM).alias("stream_name"), "cursor_at",
    )


def dated_scrobble_items(items: DataFrame) -> DataFrame:
    """Scrobble items with a date, with ``event_at`` from ``date.uts``."""
    uts = F.try_variant_get(F.try_parse_json("item"), "$.date.uts", "string")
    return items.withColumn("event_at", F.timestamp_seconds(uts.try_cast("bigint"))).where(
        F.col("event_at").isNotNull()
    )


def scrobble_cursors(items: DataFrame, completeness: DataFrame) -> DataFrame:
    """Newest dated item per listener over complete fetches only.

    Items that normalisation drops (blank artist or name) still count.
    """
    complete = completeness.where("complete").select("fetch_id")
    dated = dated_scrobble_items(items).join(complete, "fetch_id", "left_semi")
    return dated.groupBy("listener_id").agg(F.max("event_at").alias("cursor_at")).select(
        "listener_id", F.lit(SCROBBLES_STREAM).alias("stream_name"), "cursor_at",
    )


def merge_cursors(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per (listener, stream) the greater of the stored and the batch cursor."""
    both = current.select(*CURSOR_COLUMNS).unionByName(batch.select(*CURSOR_COLUMNS))
    return both.groupBy("listener_id", "stream_name").agg(F.max("cursor_at").alias("cursor_at"))


def advanced_cursors(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch cursors that move a stored cursor forward (or create one)."""
    joined = batch.alias("b").join(current.alias("c"), ["listener_id", "stream_name"], "left")
    moved = F.col("c.cursor_at").isNull() | (F.col("b.cursor_at") > F.col("c.cursor_at"))
    return joined.where(moved).select("listener_id", "stream_name", F.col("b.cursor_at").alias("cursor_at"))


def latest_cursors(log: DataFrame) -> DataFrame:
    """Fold the cursor log: the greatest cursor per (listener, stream)."""
    return log.groupBy("listener_id", "stream_name").agg(F.max("cursor_at").alias("cursor_at"))


def lower_bounds(cursors: DataFrame) -> DataFrame:
    """Cursor minus the stream's overlap, floored at the epoch."""
    overlap = (
        F.when(F.col("stream_name") == PLAYS_STREAM, F.expr(PLAYS_OVERLAP))
        .otherwise(F.expr(SCROBBLES_OVERLAP))
    )
    epoch = F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc))
    return cursors.select(
        "listener_id", "stream_name",
        F.greatest(F.col("cursor_at") - overlap, epoch).alias("lower_bound"),
    )
