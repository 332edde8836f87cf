"""Jobs that put stored events right: late events, changelog history, sessions, recovered records and removed users."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import running
from shoppulse.plans import removal, streams, topics
from shoppulse.sources.sinks import BatchMarks
from shoppulse.sources.tables import read_table, stream_table
from shoppulse.streaming import changelog_jobs, ingest, session_job, snapshots
from shoppulse.streaming.runner import finish
from tests.oracle import assert_matches_sql

JOBS = [
    (streams.stream_late_events, streams.STREAM_LATE_EVENTS_SQL),
    (streams.stream_conversion_changelog_history, streams.STREAM_CONVERSION_CHANGELOG_HISTORY_SQL),
    (streams.shop_sessions_job, streams.SHOP_SESSIONS_JOB_SQL),
    (streams.daily_kpi_snapshots_job, streams.DAILY_KPI_SNAPSHOTS_JOB_SQL),
    (streams.quarantine_recovery_job, topics.QUARANTINE_RECOVERY_JOB_SQL),
    (removal.user_removal_job, removal.USER_REMOVAL_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    folder = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, folder), folder, sql)


def in_files(table, path, order, files=5):
    """The table in several files, dealt by ``order``."""
    parts = [table.where(F.pmod(order, F.lit(files)) == n) for n in range(files)]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.02)  # files are read in the order of their times


def test_late_events_over_many_batches_in_any_order(spark, small_tables, scratch):
    src, out, checkpoint = (os.path.join(scratch, name) for name in ("records", "out", "checkpoint"))
    # Later offsets come first.
    in_files(read_table(spark, small_tables, "topic_messages"), src, F.floor(-F.col("msg_offset") / 40))
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(src)
    query = ingest.start_ingest(stream, out, checkpoint, redelivered=True)
    finish(query)
    assert query.lastProgress.batchId >= 3
    assert_matches_sql(ingest.read_late_events(spark, out), small_tables, streams.STREAM_LATE_EVENTS_SQL)
    clicks = ingest.read_typed(spark, out, schemas.CLICK_TOPIC)
    late = ingest.read_late_events(spark, out).where(F.col("topic") == schemas.CLICK_TOPIC)
    assert late.count() == late.join(clicks, ["msg_partition", "msg_offset"]).count() > 0


def test_history_over_restarts_in_any_order(spark, small_tables, scratch):
    src, out, checkpoint = (os.path.join(scratch, name) for name in ("records", "out", "checkpoint"))
    table = read_table(spark, small_tables, "changelog_records")
    for n in (3, 0, 2, 1):
        in_files(table.where(F.pmod(F.xxhash64("msg_offset", "topic"), F.lit(4)) == n), src, F.col("msg_offset"), files=2)
        stream = spark.readStream.schema(schemas.CHANGELOG_RECORDS).option("maxFilesPerTrigger", 1).parquet(src)
        finish(changelog_jobs.start_conversion_records(stream, out, checkpoint))
    assert spark.read.parquet(out).count() == table.where(F.col("topic").isin("clicks_per_user", "orders_per_user", "clicks_per_referrer", "orders_per_referrer")).count()
    assert_matches_sql(changelog_jobs.read_conversion_history(spark, out), small_tables, streams.STREAM_CONVERSION_CHANGELOG_HISTORY_SQL)


def test_snapshots_change_together_and_with_late_records(spark, small_tables, scratch, monkeypatch):
    src, ingested, checkpoint, root = (os.path.join(scratch, name) for name in ("records", "ingested", "checkpoint", "snapshots"))
    table = read_table(spark, small_tables, "topic_messages")

    def consume(part):
        in_files(part, src, F.floor(-F.col("msg_offset") / 40), files=2)
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(src)
        finish(ingest.start_ingest(stream, ingested, checkpoint, redelivered=True))
        finish(snapshots.start_day_totals(spark, ingested, root))

    def published():
        return sorted(snapshots.read_snapshots(spark, root).collect(), key=str)

    assert published() == []
    # The records of the later days come first.
    late = F.dayofmonth("msg_ts") < 20
    consume(table.where(~late))
    snapshots.publish_snapshots(spark, root)
    before = published()
    assert min(r["snapshot_at"] for r in before).day == 21
    consume(table.where(late))
    assert published() == before
    with monkeypatch.context() as patched:
        patched.setattr(BatchMarks, "mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            snapshots.publish_snapshots(spark, root)
    assert published() == before
    for _ in range(2):
        snapshots.publish_snapshots(spark, root)
        assert_matches_sql(snapshots.read_snapshots(spark, root), small_tables, streams.DAILY_KPI_SNAPSHOTS_JOB_SQL)


def test_late_clicks_extend_and_join_sessions(spark, scratch):
    start = dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc)

    def at(minute):
        return start + dt.timedelta(minutes=minute)

    # Made-up clicks and orders; the third batch comes two days late and joins both sessions of u.
    clicks = [
        [("u", at(0), "home", "google", "s"), ("u", at(50), "cart", "direct", "s"), (None, at(1), "home", "google", "s"), ("u", None, "home", "x", "s")],
        [("u", at(2 * 24 * 60), "home", None, "s"), ("v", at(0), "checkout", None, "s"), ("v", at(0), "home", "b", "s"), ("v", at(30), "home", "a", "s")],
        [("u", at(25), "home", "newsletter", "s")],
    ]
    orders = [[("u", at(51), 1, 1, "google"), ("u", at(40), 2, 1, "google")], [("v", at(30), 3, 1, "a"), ("v", at(30), 3, 1, "a")], [("u", at(-1), 4, 1, "google")]]
    expected = [
        {("u", 0, 0, 1, "google", 0, False), ("u", 50, 50, 1, "direct", 0, True)},
        {("u", 0, 0, 1, "google", 0, False), ("u", 50, 50, 1, "direct", 0, True), ("u", 2880, 2880, 1, None, 0, False), ("v", 0, 0, 2, "b", 0, True), ("v", 30, 30, 1, "a", 2, False)},
        {("u", 0, 50, 3, "google", 1, False), ("u", 2880, 2880, 1, None, 0, False), ("v", 0, 0, 2, "b", 0, True), ("v", 30, 30, 1, "a", 2, False)},
    ]
    paths = [os.path.join(scratch, name) for name in ("clicks", "orders")]
    table = session_job.visits_table(os.path.join(scratch, "visits"))
    for n in range(3):
        for path, rows, schema in zip(paths, (clicks[n], orders[n]), (schemas.CLICKS, schemas.ORDERS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        inputs = [spark.readStream.schema(schema).parquet(path) for path, schema in zip(paths, (schemas.CLICKS, schemas.ORDERS))]
        finish(session_job.start_sessions(*inputs, table, os.path.join(scratch, "checkpoint")))
        got = session_job.read_sessions(spark, table).collect()
        minutes = {(r["username"], *((r[c] - start.replace(tzinfo=None)).total_seconds() / 60 if r[c].tzinfo is None else (r[c] - start).total_seconds() / 60 for c in ("session_start", "session_end")), *r[3:]) for r in got}
        assert len(got) == len(minutes) and minutes == expected[n]


def test_running_values_pass_from_stretch_to_stretch(spark):
    from shoppulse.operators.running import greatest, in_stretches, latest, total, with_running

    rows = [("a", i, (i * 37) % 101 if i % 3 else None) for i in range(400)] + [("b", 0, 5), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = in_stretches(df, ["k"], ["i"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert cut.where("k = 'a'").select("stretch").distinct().count() > 1
    v = F.col("v")
    got = {(r["k"], r["i"]): (r["top"], r["sum"], r["last"]) for r in with_running(cut, ["k"], ["i"], top=greatest(v), sum=total(v), last=latest(v, ["i"])).collect()}
    seen: dict = {}
    for k, i, value in rows:
        known = [x for x in seen.setdefault(k, []) if x is not None]
        assert got[k, i] == (max(known, default=None), sum(known), known[-1] if known else None)
        seen[k].append(value)


def test_recovered_records_are_moved_once(spark, scratch):
    from shoppulse.streaming import recovery

    src, ingested, again = (os.path.join(scratch, name) for name in ("records", "ingested", "again"))
    ts = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up order records: fine, quoted numbers that pass and do not, an unreadable time, a number as time, broken.
    values = [
        '{"username":"a","order_id":1}',
        '{"username":"b","order_id":"12","items" : "3"}',
        '{"username":"c","order_id":" 12"}',
        '{"username":"d","order_id":"1.5"}',
        '{"username":"e","order_id":4,"ts":"nope"}',
        '{"username":"f","ts":5}',
        '{"username":"g"',
        '{"username":"say \\"order_id\\":\\"7\\"","items":"99999999999"}',
    ]
    for part in (values[:5], values[5:], []):
        start = values.index(part[0]) if part else 0
        rows = [(schemas.ORDER_TOPIC, 0, start + i, None, value, ts) for i, value in enumerate(part)]
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(src)
        finish(ingest.start_ingest(spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src), ingested, os.path.join(scratch, "c1")))
        finish(recovery.start_recovery(spark, ingested, again, os.path.join(scratch, "c2")))
    typed = recovery.read_all_typed(spark, ingested, again, schemas.ORDER_TOPIC).collect()
    assert sorted((r["msg_offset"], r["username"], r["order_id"], r["items"], r["ts"]) for r in typed) == [(0, "a", 1, None, None), (1, "b", 12, 3, None), (4, "e", 4, None, None)]
    left = {r["msg_offset"]: r["value"] for r in ingest.read_quarantined(spark, again).collect()}
    assert left == {i: values[i] for i in (2, 3, 5, 6, 7)}


def test_removed_users_leave_all_outputs(spark, small_tables, scratch):
    import json

    from shoppulse.operators.removal import removed_users
    from shoppulse.sources.sinks import FileChangelog

    result = {r["referrer"]: r for r in removal.remove_users(spark, small_tables, scratch).collect()}
    gone = {r["username"] for r in removed_users(read_table(spark, small_tables, "changelog_records")).collect()}
    assert gone
    for name in ("web_clicks", "web_orders", "web_payments"):
        before, after = read_table(spark, small_tables, name), read_table(spark, scratch, name)
        stay = before.where(F.col("username").isNull() | ~F.col("username").isin(*gone))
        assert after.count() == stay.count() and after.exceptAll(stay).count() == 0
    logs = {name: {r["key"]: r["value"] for r in FileChangelog(name, os.path.join(scratch, "changelogs", name)).records(spark).collect()} for name in schemas.CHANGELOGS}
    for name, (keys, _) in schemas.CHANGELOGS.items():
        if keys == ("username",):
            assert {json.loads(k)["username"] for k in logs[name]} == gone and set(logs[name].values()) == {None}
    rates = {json.loads(k)["referrer"]: json.loads(v)["conversion_rate"] for k, v in logs["conversion_by_referrer"].items() if v}
    assert rates == pytest.approx({k: r["conversion_rate"] for k, r in result.items()})


def test_sessions_are_read_in_parts_of_bounded_size(spark, small_tables, scratch, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 100)
    table = session_job.visits_table(os.path.join(scratch, "visits"))
    inputs = [stream_table(spark, small_tables, name) for name in ("web_clicks", "web_orders")]
    finish(session_job.start_sessions(*inputs, table, os.path.join(scratch, "checkpoint")))
    got = session_job.read_sessions(spark, table)
    assert got.rdd.getNumPartitions() == running.tasks_for(table.changes(spark)) > 10
    assert_matches_sql(got, small_tables, streams.SHOP_SESSIONS_JOB_SQL)
