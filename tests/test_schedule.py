"""The daily schedule against SQL that looks up what was known at each run."""

import datetime as dt
import os

import duckdb
import pytest

from tapeline.plans import duckdb_sql as sql
from tapeline.plans import schedule
from tapeline.plans.tables import tick_events
from tests.frames import assert_same


def _files(root):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f))
            for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet") and "part-" in f}


@pytest.mark.parametrize("job, query", [(schedule.scheduled_daily_loads, sql.SCHEDULED_LOADS_SQL),
                                        (schedule.published_quote_changes, sql.QUOTE_CHANGES_SQL)])
def test_replayed_schedule_matches_what_was_known(spark, odd_dir, scratch, job, query):
    # Days around a holiday and a weekend.
    some_days = tick_events(spark, odd_dir).where("trade_dt BETWEEN '2024-03-13' AND '2024-03-18'")
    some_days.coalesce(1).write.parquet(f"{scratch}/tick_events.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tick_events AS SELECT * FROM '{scratch}/tick_events.parquet/*.parquet'")
    expected = con.execute(query).df()
    assert len(expected) > 0
    assert_same(expected, job(spark, scratch, out=f"{scratch}/out").toPandas())


def test_repeated_run_changes_nothing_and_leaves_other_partitions(spark, small_dir, scratch):
    events = tick_events(spark, small_dir)
    first, second = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    schedule.publish_changes(spark, events, scratch, first)
    before = _files(f"{scratch}/enriched")
    changes = schedule.publish_changes(spark, events, scratch, second, first).toPandas()
    after = _files(f"{scratch}/enriched")
    touched = {str(d)[:10] for d in changes["trade_dt"]}
    assert {f for f in before if f not in after} == {f for f in before if f.split("partition_date=")[1][:10] in touched}
    again = schedule.publish_changes(spark, events, scratch, second, first).toPandas()
    assert_same(changes, again)
    assert _files(f"{scratch}/enriched") == after


@pytest.mark.parametrize("job, run", [(schedule.scheduled_daily_loads, "daily_load"),
                                      (schedule.published_quote_changes, "publish_changes")])
def test_replay_reads_each_record_for_one_run(spark, small_dir, scratch, monkeypatch, job, run):
    some_days = tick_events(spark, small_dir).where("trade_dt BETWEEN '2024-03-05' AND '2024-03-07'")
    some_days.coalesce(1).write.parquet(f"{scratch}/tick_events.parquet")
    read, work = [], getattr(schedule, run)

    def counted(spark, events, *args):
        read.append(events.count())
        return work(spark, events, *args)

    monkeypatch.setattr(schedule, run, counted)
    job(spark, scratch)
    assert len(read) >= 3 and sum(read) <= some_days.count()


def test_no_events(spark, small_dir, scratch):
    tick_events(spark, small_dir).limit(0).write.parquet(f"{scratch}/tick_events.parquet")
    for job in (schedule.scheduled_daily_loads, schedule.published_quote_changes):
        assert job(spark, scratch).count() == 0
