"""Listener time zones: validation, latest-wins state, and localisation.

A zone setting is valid only when it is, exactly as written, a zone or link
name of the IANA time-zone database.  The valid names form a small, fixed-size
dimension (a few hundred rows), so it is broadcast.  Each listener's zone is
the valid write with the latest ``updated_at`` (ties: greatest value); with
none, reports use UTC.  Zones apply at query time, so a change re-buckets the
listener's whole history.
"""

from __future__ import annotations

import zoneinfo
from datetime import date, timedelta
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.timefmt import local_wall_clock

TIMEZONE_SETTING = "analytics_timezone"
DEFAULT_ZONE = "UTC"

# IANA link names unknown to Java, with the zones they stand for.
JVM_MISSING_LINKS = {"ROC": "Asia/Taipei"}

ZONE_COLUMNS = ("listener_id", "timezone_name", "updated_at", "is_default")
LOCAL_COLUMNS = ("listener_id", "played_at", "timezone_name", "played_at_local", "played_date_local", "hour_local")

# Greatest distance of any zone from UTC is under one day, so a local-date
# period always lies inside the UTC range widened by a day on each side.
_ZONE_REACH = timedelta(days=1)


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """Zone and link names of the installed IANA database that Spark can use.

    ``Factory`` is a placeholder entry and ``localtime`` the machine's own
    setting; neither is a place.
    """
    return tuple(sorted(zoneinfo.available_timezones() - {"Factory", "localtime"}))


def jvm_zone(name: Column) -> Column:
    """The zone to convert with: link names that the JVM lacks become their zone's name."""
    links = F.create_map(*[F.lit(x) for pair in JVM_MISSING_LINKS.items() for x in pair])
    return F.coalesce(links[name], name)


def zone_names_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n,) for n in iana_zone_names()], "zone_name string")


def valid_zone_writes(settings: DataFrame) -> DataFrame:
    """Time-zone writes whose value is a valid zone name, others refused."""
    spark = settings.sparkSession
    writes = settings.where(F.col("setting_name") == TIMEZONE_SETTING)
    names = F.broadcast(zone_names_frame(spark))
    return writes.join(names, writes["setting_value"] == names["zone_name"], "left_semi")


def current_zones(settings: DataFrame) -> DataFrame:
    """Per listener with a valid write: (listener_id, timezone_name, updated_at).

    One row or a few per listener go into the aggregation, so it is cheap
    even though its result grows with the number of listeners.
    """
    latest = valid_zone_writes(settings).groupBy("listener_id").agg(
        F.max(F.struct("updated_at", "setting_value")).alias("w")
    )
    return latest.select(
        "listener_id",
        F.col("w.setting_value").alias("timezone_name"),
        F.col("w.updated_at").alias("updated_at"),
    )


def listener_zones(listeners: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per listener in ``listeners`` (a listener_id column) or settings.

    Listeners without a valid write get UTC, a NULL ``updated_at`` and
    ``is_default`` true.
    """
    everyone = listeners.select("listener_id").unionByName(settings.select("listener_id")).distinct()
    zones = everyone.join(current_zones(settings), "listener_id", "left")
    return zones.select(
        "listener_id",
        F.coalesce("timezone_name", F.lit(DEFAULT_ZONE)).alias("timezone_name"),
        "updated_at",
        F.col("timezone_name").isNull().alias("is_default"),
    )


def localize(plays: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the listener's zone, local wall clock, local date and local hour.

    ``zones`` has (listener_id, timezone_name); listeners missing from it use
    UTC.  The zone table has one row per listener; Spark chooses the join
    by its size.
    """
    joined = plays.join(zones, "listener_id", "left").select(*plays.columns, "timezone_name").withColumn(
        "timezone_name", F.coalesce("timezone_name", F.lit(DEFAULT_ZONE))
    )
    local = local_wall_clock(F.col("played_at"), jvm_zone(F.col("timezone_name")))
    return (
        joined.withColumn("played_at_local", local)
        .withColumn("played_date_local", F.col("played_at_local").cast("date"))
        .withColumn("hour_local", F.hour("played_at_local").cast("smallint"))
    )


def _as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


def utc_range_for_local_dates(start: date | str, end: date | str) -> tuple[Column, Column]:
    """Bounds [lo, hi) on the instant that contain every local date in [start, end]."""
    lo = _as_date(start) - _ZONE_REACH
    hi = _as_date(end) + timedelta(days=1) + _ZONE_REACH
    return (
        F.lit(f"{lo.isoformat()} 00:00:00Z").cast("timestamp"),
        F.lit(f"{hi.isoformat()} 00:00:00Z").cast("timestamp"),
    )


def filter_local_dates(plays: DataFrame, zones: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Localised plays whose local date is within [start, end], both inclusive.

    A plain UTC range one day wider on each side is applied first, so the
    filter reaches the scan (and date partitions) before the zone join.
    """
    lo, hi = utc_range_for_local_dates(start, end)
    near = plays.where((F.col("played_at") >= lo) & (F.col("played_at") < hi))
    if "event_month" in plays.columns:
        first = (_as_date(start) - _ZONE_REACH).replace(day=1).isoformat()
        last = (_as_date(end) + _ZONE_REACH).replace(day=1).isoformat()
        near = near.where(F.col("event_month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    local = localize(near, zones)
    s, e = _as_date(start).isoformat(), _as_date(end).isoformat()
    return local.where(F.col("played_date_local").between(F.lit(s).cast("date"), F.lit(e).cast("date")))
