"""Physical plans: filters reach the scan, partitions are pruned, shuffles are
trimmed before they happen, and reports run no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest

from playledger.operators import reports as rep
from playledger.operators import timezones
from playledger.plans import loads, reports
from playledger.plans.datasets import ListeningSources
from playledger.session import checkpoint_root
from playledger.sinks.warehouse import Warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    wh = Warehouse(spark, f"{checkpoint_root(spark)}/plans-{uuid.uuid4().hex}")
    s = ListeningSources(spark, small_dir)
    loads.ingest_recent_plays(wh, s.play_pages)
    loads.build_listening_mart(wh)
    return wh, s


def test_period_filter_prunes_the_stored_mart(stored):
    wh, s = stored
    mart = wh.read("mart_listening_history")
    plan = plan_of(rep.top_tracks(timezones.filter_local_dates(mart, s.zones, "2024-01-01", "2024-03-31"), 10))
    assert "PartitionFilters: [isnotnull(event_month" in plan
    assert "GreaterThanOrEqual(played_at" in plan and "LessThan(played_at" in plan
    assert "ReadSchema: struct<listener_id:bigint,played_at:timestamp,track_name:string,artist_names:array<string>>" in plan
    assert "TakeOrderedAndProject" in plan


def test_first_wins_trims_before_the_shuffle(spark, small_dir):
    plan = plan_of(ListeningSources(spark, small_dir).raw_plays)
    head, _, tail = plan.partition("Exchange")
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" in tail


def test_dimensions_are_broadcast_after_a_size_check(spark, small_dir):
    plan = plan_of(reports.period_top_genres(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("query", ["period_top_tracks", "daily_stats", "listener_top_artists", "recent_raw_plays"])
def test_reports_without_tags_run_no_python(spark, small_dir, query):
    plan = plan_of(getattr(reports, query)(spark, small_dir))
    assert "EvalPython" not in plan


def test_per_listener_top_k_uses_a_group_limit(spark, small_dir):
    plan = plan_of(reports.listener_top_tracks(spark, small_dir))
    assert "WindowGroupLimit" in plan
