"""Batch loads of landed feeds into the warehouse.

Each load takes a batch of landed rows (a whole table or any slice of it) and
is idempotent: it archives each distinct response once, appends only events
whose key is absent, moves cursors forward, and records one run per fetch.
Running a load twice, or over the same rows split into batches in fetch
order, leaves the same tables.  Data is written before cursors and the final
ledger rows, so a crash in between only causes a re-read that the anti join
absorbs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce, wraps
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefmt import utc_wall_clock
from playledger.operators import cursors as cur
from playledger.operators import ledger
from playledger.operators import plays as play_ops
from playledger.operators import scrobbles as scrob_ops
from playledger.operators.dedup import first_per_key
from playledger.sinks.warehouse import InsertResult, Warehouse, in_partitions
from playledger.sources import plays as play_src
from playledger.sources import scrobbles as scrob_src

PLAYS_PIPELINE = "recent_plays"
SCROBBLES_PIPELINE = "scrobbles"


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return utc_wall_clock(ts).cast("date")


def utc_month(ts: F.Column) -> F.Column:
    """First day of the instant's UTC month: the partition of event tables."""
    return F.trunc(utc_date(ts), "month")


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class LoadResult:
    extracted: int
    inserted: int
    runs: int
    pending: int = 0


def _clears_staging(load: Callable) -> Callable:
    """A load whose staging folders go when it ends, also when it fails."""

    @wraps(load)
    def run(warehouse: Warehouse, *args, **kwargs):
        with warehouse.staging():
            return load(warehouse, *args, **kwargs)

    return run


@_clears_staging
def archive_responses(warehouse: Warehouse, responses: DataFrame, now: datetime) -> InsertResult:
    """Keep each distinct landed response once.

    ``responses`` has source, listener_id, fetch_id, page, fetched_at, file_name,
    username and body: all that a load reads, so it can run from the archive.
    Copies of one response share (source, fetch_id, page) and are equal, so
    the batch is the same however often it is recomputed and needs no
    staging; the fetch dates it touches come from a light scan of
    ``fetched_at`` alone.  Only responses that have copies are shuffled to drop
    these; their keys are staged, so Spark knows how few they are.
    """
    keys = ["source", "fetch_id", "page"]
    repeated = warehouse.stage(responses.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"repeated_{k}") for k in keys]), "copied")
    copied = reduce(and_, [F.col(k).eqNullSafe(F.col(f"repeated_{k}")) for k in keys])
    once = responses.join(repeated, copied, "left_anti").unionByName(responses.join(repeated, copied, "left_semi").dropDuplicates(keys))
    batch = once.select(
        "source", "listener_id", "fetch_id", "page", "fetched_at", "file_name", "username", "body",
        F.lit(now).alias("archived_at"), utc_date(F.col("fetched_at")).alias("fetch_date"),
    )
    return warehouse.insert_absent(
        "response_archive", batch, keys, "fetch_date", stage=False, count=False,
    )


def play_responses(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.lit("plays").alias("source"), "listener_id", "fetch_id", F.lit(1).alias("page"), "fetched_at",
        "file_name", F.lit(None).cast("string").alias("username"), "body",
    )


def scrobble_responses(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.lit("scrobbles").alias("source"), "listener_id", "fetch_id", "page", "fetched_at",
        F.lit(None).cast("string").alias("file_name"), "username", "body",
    )


def _advance(warehouse: Warehouse, batch_cursors: DataFrame, now: datetime) -> None:
    current = cur.latest_cursors(warehouse.read("cursor_log"))
    moved = cur.advanced_cursors(current, batch_cursors)
    warehouse.append("cursor_log", moved.withColumn("updated_at", F.lit(now)))


def _record_failure(warehouse: Warehouse, runs: DataFrame, exc: Exception) -> None:
    """Mark every run of the batch failed with the exception's message."""
    message = f"{type(exc).__name__}: {exc}"
    failed = runs.select(
        "run_id", "pipeline_name", "listener_id", "fetch_id", "started_at",
        F.lit(None).cast("long").alias("extracted_count"),
        F.lit(None).cast("long").alias("inserted_count"),
        F.lit(message).alias("error_message"),
        F.lit(now_utc()).alias("finished_at"),
    )
    warehouse.append("run_log", ledger.run_rows(failed, F.lit(ledger.FAILED), now_utc(), 2))


def unread_plays(warehouse: Warehouse, consumer: str) -> tuple[list[str], list, DataFrame]:
    """The batches of raw plays that ``consumer`` has not finished, their months and their rows.

    Each load writes its rows with a batch id of their own, so Parquet's column
    statistics let a read skip the files of all other batches.
    """
    done = warehouse.read("batch_progress").where(F.col("consumer") == consumer)
    batches = warehouse.read("play_batches").join(done, "batch_id", "left_anti").select("batch_id", "event_months").collect()
    ids = sorted({b.batch_id for b in batches})
    months = sorted({month for b in batches for month in b.event_months})
    rows = warehouse.read("raw_recently_played").where(in_partitions("event_month", months) & F.col("batch_id").isin(ids)) if ids else None
    return ids, months, rows


def mark_read(warehouse: Warehouse, consumer: str, batches: list[str], now: datetime) -> None:
    warehouse.append("batch_progress", warehouse.spark.createDataFrame(
        [(consumer, batch, now) for batch in batches], warehouse.schema("batch_progress")))


@_clears_staging
def ingest_recent_plays(warehouse: Warehouse, pages: DataFrame, now: datetime | None = None, archive: bool = True) -> LoadResult:
    """Load a batch of landed recent-play responses.

    First write wins per (listener_id, played_at): within the batch by
    fetched_at, file_name and position; across batches by arrival.  Unseen
    plays older than the cursor are still inserted.  One run per fetch.
    Each body is parsed once, into a staged table of items.

    The batch is logged before its rows are appended: a crash in between leaves
    an empty batch, never rows that later jobs would miss.  ``archive`` is off
    when the responses come from the archive themselves.
    """
    now = now or now_utc()
    batch_id = uuid4().hex

    def log_batch(months: list | None) -> None:
        warehouse.append("play_batches", warehouse.spark.createDataFrame([(batch_id, months, now)], warehouse.schema("play_batches")))

    parsed = warehouse.stage(play_src.parse_play_pages(pages).withColumn("row_id", F.monotonically_increasing_id()), "play_items")
    status = play_src.parsed_status(parsed).dropDuplicates(["fetch_id"]).select(
        "*", ledger.run_id(PLAYS_PIPELINE, F.col("fetch_id")).alias("run_id"),
        F.lit(PLAYS_PIPELINE).alias("pipeline_name"), F.col("fetched_at").alias("started_at"),
    )
    warehouse.append("run_log", ledger.started_rows(status, now))
    try:
        if archive:
            archive_responses(warehouse, play_responses(pages), now)
        items = play_src.parsed_items(parsed)
        plays = items.where(F.col("played_at").isNotNull()).select(
            "row_id", "position", "listener_id", "played_at", "track_id", F.col("item").alias("payload"), "fetch_id", "file_name",
            "fetched_at", F.lit(now).alias("ingested_at"), F.lit(batch_id).alias("batch_id"),
            utc_month(F.col("played_at")).alias("event_month"),
        )
        result = warehouse.insert_first("raw_recently_played", plays, ["row_id", "position"], ["listener_id", "played_at"],
                                        ["fetched_at", "file_name", "position"], announce=log_batch)
        _advance(warehouse, cur.play_cursors(items), now)
        won = (
            warehouse.read("raw_recently_played")
            .where(F.col("event_month").isin(result.dates) if result.dates else F.lit(False))
            .join(status.select("fetch_id"), "fetch_id", "left_semi")
            .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("inserted_count"))
        )
        final = status.join(won, "fetch_id", "left").select(
            "run_id", "pipeline_name", "listener_id", "fetch_id",
            F.col("item_count").alias("extracted_count"),
            F.coalesce("inserted_count", F.lit(0)).alias("inserted_count"),
            F.coalesce(F.col("error"), F.lit("error response")).alias("error_message"),
            "started_at", F.col("fetched_at").alias("finished_at"), "error",
        )
        outcome = F.when(F.col("error").isNotNull(), F.lit(ledger.FAILED)).otherwise(F.lit(ledger.SUCCEEDED))
        warehouse.append("run_log", ledger.run_rows(final, outcome, now, 1))
    except Exception as exc:
        _record_failure(warehouse, status, exc)
        raise
    totals = status.agg(F.sum("item_count"), F.count(F.lit(1))).first()
    return LoadResult(int(totals[0] or 0), result.inserted, int(totals[1]))


def _page_states(parsed: DataFrame, now: datetime) -> DataFrame:
    """Per landed page: error flag, stated total, item count and dated range."""
    status = parsed.drop("tracks", "row_id").dropDuplicates(["fetch_id", "page"])
    dated = cur.dated_scrobble_items(scrob_src.parsed_scrobble_items(parsed)).groupBy("fetch_id", "page").agg(
        F.max("event_at").alias("newest_dated_at"),
        F.min(utc_month(F.col("event_at"))).alias("first_event_month"),
        F.max(utc_month(F.col("event_at"))).alias("last_event_month"),
    )
    return status.join(dated, ["fetch_id", "page"], "left").select(
        "fetch_id", "page", "listener_id", "is_error", "total_pages", "error", "item_count",
        "newest_dated_at", "first_event_month", "last_event_month", "fetched_at",
        F.lit(now).alias("logged_at"),
    )


@_clears_staging
def ingest_scrobbles(warehouse: Warehouse, pages: DataFrame, now: datetime | None = None, archive: bool = True) -> LoadResult:
    """Load a batch of landed scrobble pages.

    Rows of good pages are kept even when their fetch is incomplete; the
    listener's cursor moves only once every page of a fetch has landed
    without error, possibly across batches.  One run per fetch: extracted
    counts every item before filtering, inserted counts raw rows won by it.
    """
    now = now or now_utc()
    parsed = warehouse.stage(scrob_src.page_status(pages).withColumn("row_id", F.monotonically_increasing_id()), "scrobble_pages")
    fetches = parsed.groupBy("fetch_id").agg(
        F.max("listener_id").alias("listener_id"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
    ).select(
        "*", ledger.run_id(SCROBBLES_PIPELINE, F.col("fetch_id")).alias("run_id"),
        F.lit(SCROBBLES_PIPELINE).alias("pipeline_name"),
    )
    warehouse.append("run_log", ledger.started_rows(fetches, now))
    try:
        if archive:
            archive_responses(warehouse, scrobble_responses(pages), now)
        warehouse.insert_absent("scrobble_page_log", _page_states(parsed, now), ["fetch_id", "page"], None)
        items = scrob_src.parsed_scrobble_items(parsed)
        keyed = scrob_ops.key_scrobbles(scrob_ops.normalize_scrobbles(items))
        scrobbles = keyed.select(
            "row_id", "listener_id", "event_key", "scrobbled_at", "artist_name", "track_name", "album_name",
            F.col("item").alias("payload"), "fetch_id", "page", "position", "fetched_at",
            F.lit(now).alias("ingested_at"), utc_month(F.col("scrobbled_at")).alias("event_month"),
        )
        result = warehouse.insert_first("raw_scrobbles", scrobbles, ["row_id", "position"], ["listener_id", "event_key"],
                                        ["fetched_at", "fetch_id", "page", "position"])

        page_log = warehouse.read("scrobble_page_log").join(fetches.select("fetch_id"), "fetch_id", "left_semi")
        completeness = cur.fetch_completeness(page_log)
        complete = completeness.where("complete").select("fetch_id")
        batch_cursors = (
            page_log.join(complete, "fetch_id", "left_semi").where(F.col("newest_dated_at").isNotNull())
            .groupBy("listener_id").agg(F.max("newest_dated_at").alias("cursor_at"))
            .select("listener_id", F.lit(cur.SCROBBLES_STREAM).alias("stream_name"), "cursor_at")
        )
        _advance(warehouse, batch_cursors, now)

        bounds = page_log.agg(F.min("first_event_month"), F.max("last_event_month"), F.sum("item_count")).first()
        # Scrobbles whose time is no number have no month.
        raw = warehouse.read("raw_scrobbles").where(
            F.col("event_month").isNull() | F.col("event_month").between(F.lit(bounds[0]), F.lit(bounds[1])))
        won = raw.join(fetches.select("fetch_id"), "fetch_id", "left_semi").groupBy("fetch_id").agg(
            F.count(F.lit(1)).alias("inserted_count")
        )
        extracted = page_log.groupBy("fetch_id").agg(
            F.sum("item_count").alias("extracted_count"),
            F.max_by("error", F.when(F.col("is_error"), F.col("page"))).alias("page_error"),
        )
        final = (
            fetches.join(completeness.select("fetch_id", "complete", "total_pages", "good_pages", "error_pages"),
                         "fetch_id", "left")
            .join(extracted, "fetch_id", "left").join(won, "fetch_id", "left")
            .select(
                "run_id", "pipeline_name", "listener_id", "fetch_id", "extracted_count",
                F.coalesce("inserted_count", F.lit(0)).alias("inserted_count"),
                F.when(F.col("error_pages") > 0,
                       F.concat(F.lit("error page: "), F.coalesce("page_error", F.lit("error"))))
                .otherwise(F.concat(F.lit("incomplete fetch: "), F.coalesce("good_pages", F.lit(0)).cast("string"),
                                    F.lit(" good pages of "), F.coalesce("total_pages", F.lit(1)).cast("string")))
                .alias("error_message"),
                "started_at", "finished_at", "complete",
            )
        )
        outcome = F.when(F.coalesce("complete", F.lit(False)), F.lit(ledger.SUCCEEDED)).otherwise(
            F.lit(ledger.FAILED))
        warehouse.append("run_log", ledger.run_rows(final, outcome, now, 1))
    except Exception as exc:
        _record_failure(warehouse, fetches, exc)
        raise
    extracted_total = parsed.dropDuplicates(["fetch_id", "page"]).agg(F.sum("item_count")).first()[0]
    return LoadResult(int(extracted_total or 0), result.inserted, fetches.count())


def rebuild_raw_tables(archive: Warehouse, target: Warehouse, now: datetime | None = None) -> tuple[LoadResult, LoadResult]:
    """Load both feeds again into ``target`` from the response archive alone.

    Every response takes part at once, in the order of fetching, so the order in
    which they were archived does not matter; ``target`` is usually new.
    """
    kept = archive.read("response_archive")
    plays = kept.where("source = 'plays'").select("fetch_id", "listener_id", "fetched_at", "file_name", "body")
    scrobbles = kept.where("source = 'scrobbles'").select("fetch_id", "page", "listener_id", "username", "fetched_at", "body")
    return ingest_recent_plays(target, plays, now, archive=False), ingest_scrobbles(target, scrobbles, now, archive=False)


def raw_plays_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("raw_recently_played").select(*play_ops.RAW_PLAY_COLUMNS)


def raw_scrobbles_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("raw_scrobbles").select(
        "listener_id", "event_key", "scrobbled_at", "artist_name", "track_name", "album_name", "payload",
    )


def runs_table(warehouse: Warehouse) -> DataFrame:
    return ledger.latest_runs(warehouse.read("run_log"))


def cursors_table(warehouse: Warehouse) -> DataFrame:
    return cur.latest_cursors(warehouse.read("cursor_log"))


EXPORT_PIPELINE = "streaming_history"


@_clears_staging
def import_streaming_history(
    warehouse: Warehouse, files: DataFrame, archives: DataFrame, now: datetime | None = None,
    run_label: str | None = None,
) -> LoadResult:
    """Import privacy-export files and archives into the export-history table.

    Files are taken in order of upload time, then source file; elements in
    array order; the first element per (listener_id, event_key) wins.  Files
    that are not JSON arrays and elements whose time has no zone are
    quarantined with a reason; everything else still loads.

    Every archive and every unpacked export folder is a run of its own in the
    ledger, logged when it starts and when it ends.  One that cannot be opened,
    or holds no music history, fails alone.  A ``run_label`` keeps apart runs
    that bring parts of a folder, as streams do.
    """
    from playledger.operators import exports as export_ops
    from playledger.sources import exports as export_src

    now = now or now_utc()
    run_id = F.concat_ws(":", F.lit(run_label or EXPORT_PIPELINE), "listener_id", F.coalesce(F.col("archive_id").cast("string"), F.lit("")), "import_name")
    # A part of a folder may well lack music files, which is no failure.
    named = files.where(export_src.is_music_file(F.col("path"))) if run_label else files
    imports = warehouse.stage(export_src.export_imports(named, archives).select(
        run_id.alias("run_id"), F.lit(EXPORT_PIPELINE).alias("pipeline_name"), "listener_id", F.lit(None).cast("long").alias("fetch_id"),
        "import_name", "archive_id", "started_at", "finished_at"), "imports")
    warehouse.insert_absent("export_imports", imports, ["run_id"], None, stage=False, count=False)
    warehouse.append("run_log", ledger.started_rows(imports, now))
    try:
        docs = warehouse.stage(export_src.export_documents(files, archives).withColumn("run_id", run_id), "export_documents")
        rejected_docs = docs.where(F.col("reject_reason").isNotNull()).select(
            "listener_id", "source_file", F.lit(None).cast("int").alias("position"),
            F.col("reject_reason").alias("reason"), "run_id",
        )
        elements = export_src.explode_objects(
            docs.where(F.col("reject_reason").isNull()), ["listener_id", "archive_id", "source_file", "uploaded_at", "run_id"]
        )
        read = warehouse.stage(export_ops.read_export_elements(elements).withColumn("row_id", F.monotonically_increasing_id()), "export_elements")
        zoneless = read.where(F.col("complete") & ~F.col("zoned")).select(
            "listener_id", "source_file", "position", F.lit("time_without_zone").alias("reason"), "run_id",
        )
        rejects = rejected_docs.unionByName(zoneless).select(
            "*", F.coalesce("position", F.lit(-1)).alias("position_key"), F.lit(now).alias("rejected_at"),
        )
        warehouse.insert_absent("export_rejects", rejects, ["listener_id", "source_file", "position_key", "reason"], None)

        normalized = read.where(F.col("complete") & F.col("zoned"))
        keyed = export_ops.key_export(normalized)
        events = keyed.select(
            "row_id", "archive_id", "listener_id", "event_key", "ended_at", "track_uri", "track_name", "artist_name", "album_name",
            "ms_played", "source_file", F.col("element").alias("payload"), "uploaded_at", "position", "run_id",
            F.lit(now).alias("ingested_at"), utc_month(F.col("ended_at")).alias("event_month"),
        )
        result = warehouse.insert_first("raw_export_history", events, ["row_id"], ["listener_id", "event_key"],
                                        ["uploaded_at", "source_file", "archive_id", "position"])

        # One pass over what is stored now gives the counts of files and of runs.
        loaded = docs.where(F.col("reject_reason").isNull()).select("run_id", "listener_id", "source_file").distinct()
        keys = ["run_id", "listener_id", "source_file"]
        extracted = normalized.groupBy(*keys).agg(F.count(F.lit(1)).alias("extracted_count"))
        inserted = warehouse.read("raw_export_history").where(in_partitions("event_month", result.dates)).join(
            loaded, keys, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("inserted_count"))
        counts = warehouse.stage(loaded.join(extracted, keys, "left").join(inserted, keys, "left").select(
            *keys, F.coalesce("extracted_count", F.lit(0)).alias("extracted_count"),
            F.coalesce("inserted_count", F.lit(0)).alias("inserted_count"),
        ), "file_counts")
        of_files = counts.groupBy("listener_id", "source_file").agg(
            F.sum("extracted_count").alias("extracted_count"), F.sum("inserted_count").alias("inserted_count"), F.max("run_id").alias("run_id"))
        warehouse.append("export_file_counts", of_files.withColumn("counted_at", F.lit(now)))

        problems = docs.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"), F.max("archive_problem").alias("problem"))
        sums = counts.groupBy("run_id").agg(F.sum("extracted_count").alias("extracted_count"), F.sum("inserted_count").alias("inserted_count"))
        message = F.when(F.col("files").isNull(), F.lit("no music-history file")).otherwise(
            F.concat(F.lit("archive cannot be opened: "), F.col("problem")))
        final = imports.join(problems, "run_id", "left").join(sums, "run_id", "left").select(
            *[c for c in imports.columns if c not in ("import_name", "archive_id")], message.alias("error_message"), "files",
            F.coalesce("extracted_count", F.lit(0)).alias("extracted_count"), F.coalesce("inserted_count", F.lit(0)).alias("inserted_count"))
        outcome = F.when(F.col("error_message").isNull(), F.lit(ledger.SUCCEEDED)).otherwise(F.lit(ledger.FAILED))
        warehouse.append("run_log", ledger.run_rows(final, outcome, now, 1))
    except Exception as exc:
        _record_failure(warehouse, imports, exc)
        raise
    totals = final.agg(F.sum("extracted_count"), F.count(F.lit(1))).first()
    return LoadResult(int(totals[0] or 0), result.inserted, int(totals[1]))


def imports_table(warehouse: Warehouse) -> DataFrame:
    """The ledger of privacy-export imports: one row per archive or unpacked folder."""
    return runs_table(warehouse).drop("listener_id").join(warehouse.read("export_imports"), "run_id").select(
        "listener_id", "import_name", "archive_id", "status", "extracted_count", "inserted_count", "error_message")


def export_history_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("raw_export_history").select(
        "listener_id", "event_key", "ended_at", "track_uri", "track_name", "artist_name", "album_name",
        "ms_played", "source_file", "payload",
    )


def latest_file_counts(warehouse: Warehouse) -> DataFrame:
    """Per file, the counts of the latest import that read it."""
    counts = warehouse.read("export_file_counts")
    latest = first_per_key(counts, ["listener_id", "source_file"], [F.col("counted_at").desc()])
    return latest.select("listener_id", "source_file", "extracted_count", "inserted_count")


def export_rejects_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("export_rejects").select("listener_id", "source_file", "position", "reason")


@_clears_staging
def build_listening_mart(warehouse: Warehouse, now: datetime | None = None,
                         raw: DataFrame | None = None) -> LoadResult:
    """Flatten raw plays that are in neither the mart nor its quarantine.

    Only batches that were loaded since the last run are read, and only the
    mart's keys of their months; without new batches nothing is.  A stream
    passes the rows it has just read as ``raw``.  Existing mart rows never
    change; rejected plays go to ``mart_rejects`` with their reason instead of
    failing the run.
    """
    now = now or now_utc()
    batches = []
    if raw is None:
        batches, months, raw = unread_plays(warehouse, "mart")
        if not batches:
            return LoadResult(0, 0, 0)
    else:
        months = warehouse.partition_values(raw, "event_month")
    keys = ["listener_id", "played_at"]
    done = warehouse.existing_keys("mart_listening_history", keys, "event_month", months).unionByName(
        warehouse.existing_keys("mart_rejects", keys, "event_month", months))
    pending = raw.join(done, keys, "left_anti")
    # Only rejected plays need their item again.
    flat = warehouse.stage(play_ops.flatten_plays(pending).withColumns({
        "event_month": utc_month(F.col("played_at")), "payload": F.when(F.col("reject_reason").isNotNull(), F.col("payload"))}), "mart_batch")
    good = flat.where(F.col("reject_reason").isNull()).select(
        *play_ops.MART_COLUMNS, F.col("ingested_at").alias("raw_ingested_at"),
        F.lit(now).alias("transformed_at"), "event_month",
    )
    bad = flat.where(F.col("reject_reason").isNotNull()).select(
        "listener_id", "played_at", F.col("reject_reason").alias("reason"), "payload",
        F.lit(now).alias("rejected_at"), "event_month",
    )
    warehouse.append("mart_listening_history", good)
    warehouse.append("mart_rejects", bad)
    if batches:
        mark_read(warehouse, "mart", batches, now)
    return LoadResult(flat.count(), good.count(), 0)


def mart_table(warehouse: Warehouse) -> DataFrame:
    """The stored mart; its ``event_month`` lets reports of a period read only the months they need."""
    return warehouse.read("mart_listening_history").select(*play_ops.MART_COLUMNS, "event_month")


def mart_rejects_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("mart_rejects").select(*play_ops.REJECT_COLUMNS)


def log_artist_credits(warehouse: Warehouse, now: datetime) -> None:
    """Add the artists credited by new batches of raw plays to the credit log."""
    batches, _, raw = unread_plays(warehouse, "artist_credits")
    if batches:
        credits = play_ops.credited_artists(raw).where(F.col("artist_id").isNotNull()).distinct()
        warehouse.insert_absent("artist_credits", credits.withColumn("credited_at", F.lit(now)), ["artist_id", "artist_name"], None)
        mark_read(warehouse, "artist_credits", batches, now)


def pending_artists_table(warehouse: Warehouse) -> DataFrame:
    """The work list for lookups: credited (artist_id, artist_name) pairs without a usable answer yet."""
    return warehouse.read("artist_credits").select("artist_id", "artist_name").distinct().join(
        warehouse.read("artist_log").select("artist_id"), "artist_id", "left_anti")


@_clears_staging
def enrich_artist_genres(warehouse: Warehouse, lookups: DataFrame, now: datetime | None = None) -> LoadResult:
    """Apply landed artist lookups to the artist dimension of credited artists.

    Credited artists come from a log that grows with new plays, so no old
    payload is read again.  Each usable lookup (found or not found) of one of
    them is appended to the artist log, be it the first answer to a pending
    artist or a refresh; the dimension is its latest row per artist, and that
    row's tags are the artist's whole tag set, so a later empty answer clears
    them.  Failed lookups change nothing: ``pending`` counts the artists that
    still need one.
    """
    from playledger.operators import artists as artist_ops

    now = now or now_utc()
    log_artist_credits(warehouse, now)
    credited = warehouse.read("artist_credits").select("artist_id").distinct()
    usable = artist_ops.extract_artist_tags(lookups).join(credited, "artist_id", "left_semi")
    rows = usable.select(
        "artist_id", "artist_name", "fetched_at", "outcome", "tags", "lookup_id", F.lit(now).alias("applied_at"),
    )
    result = warehouse.insert_absent("artist_log", rows, ["lookup_id"], None)
    pending = pending_artists_table(warehouse).select("artist_id").distinct().count()
    return LoadResult(result.staged.count(), result.inserted, 0, pending)


def artist_dimension_table(warehouse: Warehouse) -> DataFrame:
    log = warehouse.read("artist_log")
    latest = first_per_key(
        log, ["artist_id"], [F.col("fetched_at").desc(), F.col("artist_name").desc(), F.col("lookup_id").desc()]
    )
    return latest.select("artist_id", "artist_name", "fetched_at", "outcome", "tags")


def artist_genres_table(warehouse: Warehouse) -> DataFrame:
    return artist_dimension_table(warehouse).select("artist_id", F.explode("tags").alias("genre"))


@_clears_staging
def apply_timezone_settings(warehouse: Warehouse, settings: DataFrame, now: datetime | None = None) -> LoadResult:
    """Append the valid time-zone writes to the settings log; refuse the rest."""
    from playledger.operators import timezones

    now = now or now_utc()
    valid = timezones.valid_zone_writes(settings).dropDuplicates(
        ["listener_id", "setting_name", "setting_value", "updated_at"]
    ).withColumn("accepted_at", F.lit(now))
    result = warehouse.insert_absent(
        "settings_log", valid, ["listener_id", "setting_name", "setting_value", "updated_at"], None
    )
    return LoadResult(result.staged.count(), result.inserted, 0)
