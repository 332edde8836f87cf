"""Streaming jobs: stream equals batch across micro-batch splits, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import kpis, metrics
from shoppulse.operators.changelogs import changelog_rows
from shoppulse.plans import metrics as pm
from shoppulse.plans import shop, streams
from shoppulse.plans import topics as pt
from shoppulse.sources import topics
from shoppulse.sources.sinks import FileChangelog
from shoppulse.sources.tables import read_table
from shoppulse.streaming import ingest, kpi_jobs
from shoppulse.streaming.metric_rollup import close_input, read_rollup, start_metric_rollup
from shoppulse.streaming.runner import await_output, finish, rows_dropped_late
from tests.oracle import assert_matches_sql

UTC = dt.timezone.utc


def _ts(hour, year=2024):
    return dt.datetime(year, 1, 1, hour, tzinfo=UTC)


# The shop events of three micro-batches; the last click of batch 3 is a year late.
CLICKS = {
    1: [("u1", _ts(1), "home", "google", "s"), ("u1", _ts(1), "home", "google", "s"), ("u2", _ts(1), "cart", "facebook", "s")],
    2: [("u1", _ts(2), "home", "direct", "s"), (None, _ts(2), "home", "google", "s")],
    3: [("u3", _ts(3), "home", "newsletter", "s"), ("u1", _ts(3, 2023), "home", "direct", "s")],
}
ORDERS = {
    1: [],
    2: [("u1", _ts(2), 1001, 1, "google"), ("u3", _ts(2), 1002, 1, "newsletter"), ("u3", _ts(2), None, 1, "newsletter")],
    3: [
        ("u1", _ts(3), 1001, 1, "direct"),
        ("u4", _ts(3), None, 1, "direct"),
        (None, _ts(3), 1003, 1, "google"),
        ("u5", _ts(3), 1004, 1, "google"),
    ],
}
PAYMENTS = {
    1: [("u1", "2024-01-01 01:00:00.000", 10.0)],
    2: [("u1", "2024-01-01 02:00:00.000", 30.0), ("u3", "2024-01-01 02:00:00.000", 20.0)],
    3: [("u1", "x", 50.0), ("u4", "x", 8.0), (None, "x", 99.0), ("u6", "x", 5.0)],
}

EXPECTED = {
    "conversion": {
        1: [("u1", 2, None, None), ("u2", 1, None, None)],
        2: [("u1", 3, 1, 1 / 3), ("u2", 1, None, None)],
        3: [("u1", 4, 2, 0.5), ("u2", 1, None, None), ("u3", 1, 2, 2.0)],
    },
    "channels": {1: [], 2: [("google", 3, 1, 1 / 3)], 3: [("direct", 2, 2, 1.0), ("google", 3, 3, 1.0), ("newsletter", 1, 2, 2.0)]},
    "avg": {1: [], 2: [("u1", 20.0), ("u3", 40.0)], 3: [("u1", 30.0), ("u3", 40.0), ("u4", None)]},
}


def _append(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(path)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_two_stream_jobs_match_batch_after_every_restart(spark, scratch):
    paths = {n: os.path.join(scratch, n) for n in ("clicks", "orders", "payments")}
    jobs = {
        "conversion": ("retail_conversion_rate", kpi_jobs.start_conversion_by_user, ("clicks", "orders")),
        "channels": ("conversion_by_referrer", kpi_jobs.start_conversion_by_referrer, ("clicks", "orders")),
        "avg": ("retail_avg_order_value", kpi_jobs.start_avg_order_value, ("orders", "payments")),
    }
    sch = {"clicks": schemas.CLICKS, "orders": schemas.ORDERS, "payments": schemas.PAYMENTS}
    for batch in (1, 2, 3):
        _append(spark, paths["clicks"], CLICKS[batch], schemas.CLICKS)
        _append(spark, paths["orders"], ORDERS[batch], schemas.ORDERS)
        _append(spark, paths["payments"], PAYMENTS[batch], schemas.PAYMENTS)
        for job, (changelog, start, inputs) in jobs.items():
            log = FileChangelog(changelog, os.path.join(scratch, job, "log"))
            streams_in = [_stream(spark, paths[i], sch[i]) for i in inputs]
            finish(start(*streams_in, log.write, os.path.join(scratch, job, "ckpt")))
            got = _sorted(changelog_rows(log.records(spark), changelog).collect())
            want = _sorted(EXPECTED[job][batch])
            assert len(got) == len(want)
            for g, w in zip(got, want):
                assert g[:-1] == w[:-1] and (g[-1] == w[-1] or abs(g[-1] - w[-1]) < 1e-12), (job, batch, g, w)


def test_running_totals_equal_batch_on_odd_rows(spark, scratch, odd_tables):
    orders = spark.read.parquet(os.path.join(odd_tables, "web_orders.parquet"))
    path = os.path.join(scratch, "orders")
    for part in orders.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.coalesce(1).write.mode("append").parquet(path)
    log = FileChangelog("retail_agg_orders_per_user", os.path.join(scratch, "log"))
    ckpt = os.path.join(scratch, "ckpt")
    finish(kpi_jobs.start_order_count_by_user(_stream(spark, path, schemas.ORDERS), log.write, ckpt))
    got = _sorted(changelog_rows(log.records(spark), log.name).collect())
    assert got == _sorted(kpis.order_count_by_user(orders).collect())
    # Restarting with nothing new changes nothing: no double counting.
    finish(kpi_jobs.start_order_count_by_user(_stream(spark, path, schemas.ORDERS), log.write, ckpt))
    assert _sorted(changelog_rows(log.records(spark), log.name).collect()) == got


def test_hourly_conversion_counts_late_rows_in_their_own_hour(spark, scratch):
    cpath, opath = os.path.join(scratch, "c"), os.path.join(scratch, "o")
    _append(spark, cpath, [("u", _ts(5), "home", "g", "s")], schemas.CLICKS)
    _append(spark, opath, [("u", _ts(5), 1, 1, "g")], schemas.ORDERS)
    _append(spark, cpath, [("u", _ts(1), "home", "g", "s"), ("u", None, "home", "g", "s")], schemas.CLICKS)  # late, and no time
    log = FileChangelog("hourly", os.path.join(scratch, "log"))
    finish(
        kpi_jobs.start_hourly_conversion(
            _stream(spark, cpath, schemas.CLICKS), _stream(spark, opath, schemas.ORDERS), log.write, os.path.join(scratch, "ck")
        )
    )
    got = {r.hour.hour: (r.clicks, r.orders, r.conversion_rate) for r in changelog_rows(log.records(spark), "hourly", schemas.HOURLY_CONVERSION).collect()}
    assert got == {5: (1, 1, 1.0), 1: (1, 0, 0.0)}


def test_ingest_resumes_without_losing_or_repeating(spark, scratch):
    src = os.path.join(scratch, "records")
    ts = dt.datetime(2026, 2, 1, tzinfo=UTC)
    # Made-up click records; offset 1 is malformed and offset 0 is delivered twice.
    first = [("retail_clicks", 0, 0, None, '{"username":"a"}', ts), ("retail_clicks", 0, 1, None, "{oops", ts)]
    second = [("retail_clicks", 0, 0, None, '{"username":"a"}', ts), ("retail_clicks", 0, 2, None, '{"username":"b"}', ts)]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for rows in (first, second):
        _append(spark, src, rows, schemas.TOPIC_RECORDS)
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src)
        finish(ingest.start_ingest(stream, out, ckpt, redelivered=True))
    typed = sorted((r.msg_offset, r.username) for r in ingest.read_typed(spark, out, schemas.CLICK_TOPIC).collect())
    assert typed == [(0, "a"), (2, "b")]
    assert [(r.topic, r.value) for r in ingest.read_quarantined(spark, out).collect()] == [("retail_clicks", "{oops")]


def test_metric_rollup_stream_emits_each_tick_once_and_equals_batch(spark, scratch):
    def t(mi, s=0):
        return dt.datetime(2026, 2, 1, 1, mi, s, tzinfo=UTC)

    src = os.path.join(scratch, "samples")
    rows1 = [("log_size", "c", "1", "t", "0", t(0), 5.0), ("log_size", "c", "2", "t", "0", t(0, 30), 7.0)]
    rows2 = [("log_size", "c", "1", "t", "0", t(30), 6.0), ("log_tier_size", "c", "1", "t", "0", t(31), 1.0)]
    rows3 = [("log_size", "c", "9", "t", "0", t(1), 100.0)]  # 29 minutes behind: beyond the allowance
    control, out, ckpt = (os.path.join(scratch, n) for n in ("control", "out", "ckpt"))
    for rows in (rows1, rows2, rows3):
        _append(spark, src, rows, schemas.METRIC_SAMPLES)
        finish(start_metric_rollup(spark, _stream(spark, src, schemas.METRIC_SAMPLES), control, out, ckpt))
    close_input(spark, control)
    finish(start_metric_rollup(spark, _stream(spark, src, schemas.METRIC_SAMPLES), control, out, ckpt))
    got = read_rollup(spark, out)
    accepted = spark.createDataFrame(rows1 + rows2, schemas.METRIC_SAMPLES)
    want = metrics.broker_recording_rules(accepted)
    assert _sorted(got.collect()) == _sorted(want.collect())
    assert got.groupBy("record", "eval_ts", "kafka_cluster_id", "kafka_broker_id", "topic").count().where("count > 1").count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.shop_kpi_streaming_job, streams.SHOP_KPI_STREAMING_JOB_SQL),
        (streams.publish_user_conversion, pt.PUBLISH_USER_CONVERSION_SQL),
        (streams.user_conversion_from_changelogs, pt.USER_CONVERSION_FROM_CHANGELOGS_SQL),
        (streams.referrer_conversion_from_changelogs, pt.REFERRER_CONVERSION_FROM_CHANGELOGS_SQL),
        (streams.user_avg_order_value_job, shop.AVG_ORDER_VALUE_SQL),
        (streams.stream_metric_rollup, pm.BROKER_METRIC_RECORDING_RULES_SQL),
    ],
)
def test_stream_jobs_match_reference_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_matches_sql(job(spark, odd_tables), odd_tables, sql)


def test_watermark_on_events_drops_no_late_row_from_kpis(spark, scratch):
    from shoppulse.streaming.runner import with_late_event_allowance

    path = os.path.join(scratch, "o")
    _append(spark, path, [("u", _ts(10), 1, 1, "g")], schemas.ORDERS)
    _append(spark, path, [("u", _ts(1, 2023), 2, 1, "g")], schemas.ORDERS)  # far behind the watermark
    log = FileChangelog("orders_per_user", os.path.join(scratch, "log"))
    stream = with_late_event_allowance(_stream(spark, path, schemas.ORDERS))
    finish(kpi_jobs.start_orders_by_user(stream, log.write, os.path.join(scratch, "ck")))
    assert [tuple(r) for r in changelog_rows(log.records(spark), log.name).collect()] == [("u", 2)]


def test_shop_pipeline_stays_current_while_running(spark, scratch):
    from shoppulse.streaming.shop_job import outputs_under, served_long_table, start_shop_pipeline

    src = os.path.join(scratch, "records")
    ts = dt.datetime(2026, 2, 1, tzinfo=UTC)

    def records(offset, rows):
        return [(topic, 0, offset + i, None, value, ts) for i, (topic, value) in enumerate(rows)]

    # Made-up raw records of the three event topics.
    _append(
        spark,
        src,
        records(0, [
            ("retail_clicks", '{"username":"u1","ts":"2026-02-01 10:00:00","referrer":"google"}'),
            ("retail_clicks", '{"username":"u1","ts":"2026-02-01 10:00:01","referrer":"google"}'),
            ("retail_orders", '{"username":"u1","ts":"2026-02-01 10:00:01","order_id":7,"referrer":"google"}'),
            ("retail_payments", '{"username":"u1","ts":"2026-02-01 10:00:02","amount":10.0}'),
            ("retail_orders", '{"order_id":"8"}'),
        ]),
        schemas.TOPIC_RECORDS,
    )
    root = os.path.join(scratch, "job")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src)
    queries = start_shop_pipeline(spark, stream, root, trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
        served = {(r.served_table, r.key): r for r in served_long_table(outputs_under(root)[1], spark).collect()}
        assert served[("conversion_by_referrer", "google")].conversion_rate == 0.5
        assert served[("retail_avg_order_value", "u1")].avg_order == 10.0
        _append(
            spark,
            src,
            records(100, [("retail_orders", '{"username":"u1","ts":"2026-02-01 11:00:00","order_id":9,"referrer":"google"}')]),
            schemas.TOPIC_RECORDS,
        )
        for q in queries:
            q.processAllAvailable()
        served = {(r.served_table, r.key): r for r in served_long_table(outputs_under(root)[1], spark).collect()}
        assert served[("conversion_by_referrer", "google")].conversion_rate == 1.0
        assert served[("retail_agg_orders_per_user", "u1")].total_orders == 2
        assert served[("retail_avg_order_value", "u1")].avg_order == 10.0
    finally:
        for q in queries:
            q.stop()


def _shop_records(spark, src, offset, order_id):
    """Append one click, order and payment of the same user, made up for the test."""
    ts = dt.datetime(2026, 2, 1, tzinfo=UTC)
    values = [
        ("retail_clicks", '{"username":"u1","ts":"2026-02-01 10:00:00","referrer":"google"}'),
        ("retail_orders", f'{{"username":"u1","ts":"2026-02-01 10:00:01","order_id":{order_id},"referrer":"google"}}'),
        ("retail_payments", '{"username":"u1","ts":"2026-02-01 10:00:02","amount":10.0}'),
    ]
    _append(spark, src, [(topic, 0, offset, None, value, ts) for topic, value in values], schemas.TOPIC_RECORDS)
    return spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src)


def test_shop_pipeline_writes_to_the_outputs_it_is_given(spark, scratch):
    from shoppulse.streaming.shop_job import start_shop_pipeline

    class Recorder:
        def __init__(self):
            self.created, self.rows = False, []

        def create_if_missing(self):
            self.created = True

        def write(self, records, batch_id):
            self.rows += records.collect()

        def upsert(self, changes, batch_id):
            assert self.created
            self.write(changes, batch_id)

    changelogs = {name: Recorder() for name in schemas.CHANGELOGS}
    served = {name: Recorder() for name in schemas.SERVED_CHANGELOGS}
    stream = _shop_records(spark, os.path.join(scratch, "records"), 0, 7)
    finish(*start_shop_pipeline(spark, stream, os.path.join(scratch, "job"), changelogs=changelogs, served=served))
    assert len(changelogs) == 9 and all(r.rows[0].key and r.rows[0].value for r in changelogs.values())
    assert len(served) == 5 and all(not r.rows[0].deleted for r in served.values())
    assert served["retail_sales_revenue"].rows[0].total_amount == 10.0
    assert not os.path.exists(os.path.join(scratch, "job", "served"))


def test_served_tables_are_read_at_the_same_batch(spark, scratch, monkeypatch):
    from shoppulse.sources.sinks import FileServingTable
    from shoppulse.streaming.shop_job import served_at_last_mark, start_shop_pipeline

    src, root = os.path.join(scratch, "records"), os.path.join(scratch, "job")

    def served():
        tables = served_at_last_mark(spark, root)
        orders, revenue = tables["retail_agg_orders_per_user"].collect(), tables["retail_sales_revenue"].collect()
        return [r.total_orders for r in orders], [r.total_amount for r in revenue]

    assert served() == ([], [])
    finish(*start_shop_pipeline(spark, _shop_records(spark, src, 0, 7), root))
    assert served() == ([1], [10.0])
    upsert = FileServingTable.upsert

    def fails_for_revenue(table, changes, batch_id):
        if "revenue" in table.path:
            time.sleep(3)  # the other tables are written by then
            raise OSError("no space left, made up for this test")
        upsert(table, changes, batch_id)

    with monkeypatch.context() as broken:
        broken.setattr(FileServingTable, "upsert", fails_for_revenue)
        with pytest.raises(Exception, match="no space left"):
            finish(*start_shop_pipeline(spark, _shop_records(spark, src, 1, 8), root))
    assert served() == ([1], [10.0])
    finish(*start_shop_pipeline(spark, spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src), root))
    assert served() == ([2], [20.0])


def test_publish_resumes_and_applies_changes_across_restarts(spark, scratch):
    import json

    from shoppulse.sources.sinks import FileServingTable
    from shoppulse.streaming.changelog_jobs import start_publish

    topic = "retail_sales_revenue"
    keys, schema = schemas.CHANGELOGS[topic]
    table = FileServingTable(os.path.join(scratch, "served"), keys, schema)
    src, ckpt = os.path.join(scratch, "records"), os.path.join(scratch, "ckpt")

    def rec(offset, user, amount, deleted=False):
        key = json.dumps({"username": user})
        value = None if deleted else json.dumps({"username": user, "total_amount": amount})
        return (topic, 0, offset, key, value, dt.datetime(2026, 2, 1, tzinfo=UTC))

    arrivals = [
        [rec(0, "a", 1.0), rec(1, "b", 2.0), rec(2, None, 9.0), rec(1, "b", 2.0)],  # a NULL key and a copy
        [rec(3, "a", None, deleted=True), rec(4, "b", 5.0), rec(5, "c", 7.0)],
    ]
    expected = [{("a", 1.0), ("b", 2.0)}, {("b", 5.0), ("c", 7.0)}]
    for rows, want in zip(arrivals, expected):
        _append(spark, src, rows, schemas.CHANGELOG_RECORDS)
        finish(start_publish(spark.readStream.schema(schemas.CHANGELOG_RECORDS).parquet(src), topic, table, ckpt))
        assert {tuple(r) for r in table.read(spark).collect()} == want
    assert table.rejected(spark).count() == 1


def test_new_query_takes_its_state_partitions_and_keeps_them(spark, scratch):
    import json

    path = os.path.join(scratch, "o")
    _append(spark, path, [("u", _ts(1), 1, 1, "g")], schemas.ORDERS)
    log = FileChangelog("orders_per_user", os.path.join(scratch, "log"))
    ckpt = os.path.join(scratch, "ck")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    finish(kpi_jobs.start_orders_by_user(_stream(spark, path, schemas.ORDERS), log.write, ckpt, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(os.listdir(os.path.join(ckpt, "offsets")), key=lambda n: int(n) if n.isdigit() else -1)
    with open(os.path.join(ckpt, "offsets", offsets[-1])) as f:
        meta = json.loads(f.read().splitlines()[1])
    assert meta["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert [tuple(r) for r in changelog_rows(log.records(spark), log.name).collect()] == [("u", 1)]


@pytest.mark.parametrize("order", ["by partition", "mixed"])
def test_ingest_over_many_batches_equals_the_batch_decoder(spark, scratch, small_tables, order):
    src = os.path.join(scratch, "records")
    records = read_table(spark, small_tables, "topic_messages")
    by = ["topic", "msg_partition", "msg_offset"] if order == "by partition" else [F.xxhash64("msg_offset", "topic"), "msg_partition", "topic"]
    numbered = records.withColumn("n", F.row_number().over(Window.orderBy(*by)))
    total = records.count()
    # The stored records in twelve files, and copies of the first file's records at the end.
    parts = [numbered.where(F.col("n").between(i * total // 12 + 1, (i + 1) * total // 12)).drop("n") for i in range(12)]
    for part in [*parts, parts[0]]:
        part.coalesce(1).write.mode("append").parquet(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", 3).parquet(src)
    finish(ingest.start_ingest(stream, out, ckpt, redelivered=True))
    # Copies that arrive after a restart are still known.
    parts[1].coalesce(1).write.mode("append").parquet(src)
    finish(ingest.start_ingest(stream, out, ckpt, redelivered=True))
    for topic in schemas.EVENT_TOPICS:
        assert _sorted(ingest.read_typed(spark, out, topic).collect()) == _sorted(topics.ingest_topic(records, topic).collect())
    assert _sorted(ingest.read_quarantined(spark, out).collect()) == _sorted(topics.quarantine(records).collect())


def test_shop_pipeline_starts_while_input_never_ends(spark, scratch):
    from shoppulse.streaming.shop_job import outputs_under, served_long_table, start_shop_pipeline

    # A click every few milliseconds, made up for this test.
    endless = spark.readStream.format("rate").option("rowsPerSecond", 200).load().select(
        F.lit("retail_clicks").alias("topic"),
        F.lit(0).alias("msg_partition"),
        F.col("value").alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.lit('{"username":"a","referrer":"google"}').alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )
    root = os.path.join(scratch, "root")
    queries = start_shop_pipeline(spark, endless, root, trigger={"processingTime": "1 second"})
    try:
        seen, until = set(), time.time() + 90
        while len(seen) < 2 and time.time() < until:
            seen |= {r.clicks for r in served_long_table(outputs_under(root)[1], spark).where("key = 'a' and clicks > 0").collect()}
            time.sleep(1)
        assert len(seen) == 2
    finally:
        for q in queries:
            q.stop()


def test_waiting_for_a_stopped_query_raises(spark, scratch):
    class Stopped:
        isActive = False

        def exception(self):
            return None

    with pytest.raises(RuntimeError):
        await_output(spark, Stopped(), os.path.join(scratch, "nothing"))


def test_samples_dropped_as_late_are_counted(spark, scratch):
    def run(name, minutes):
        src = os.path.join(scratch, name)
        for n, minute in enumerate(minutes):
            ts = dt.datetime(2026, 2, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
            _append(spark, src, [("log_size", "c", str(n), "t", "0", ts, 1.0)], schemas.METRIC_SAMPLES)
            time.sleep(0.05)  # files are read in the order of their times
        stream = spark.readStream.schema(schemas.METRIC_SAMPLES).option("maxFilesPerTrigger", 1).parquet(src)
        paths = [os.path.join(scratch, name + part) for part in ("-control", "-out", "-checkpoint")]
        query = start_metric_rollup(spark, stream, *paths)
        finish(query)
        return rows_dropped_late(query)

    assert run("ordered", [0, 30, 60, 90]) == 0
    assert run("unordered", [90, 60, 30, 0]) > 0


def test_shop_job_goes_on_with_more_state_partitions(spark, small_tables, scratch):
    from shoppulse.streaming import shop_job
    from shoppulse.streaming.handover import last_start

    src, root = os.path.join(scratch, "records"), os.path.join(scratch, "job")
    table = read_table(spark, small_tables, "topic_messages")
    first = F.pmod(F.xxhash64("topic", "msg_partition", "msg_offset"), F.lit(3)) > 0

    def run(state_partitions):
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(src)
        queries = shop_job.start_shop_pipeline(spark, stream, root, redelivered=True, state_partitions=state_partitions)
        finish(*queries)
        return sum(p["numInputRows"] for p in queries[1].recentProgress)

    def state():
        metadata = spark.read.format("state-metadata").load(last_start(spark, root).checkpoint).first()
        return metadata["numPartitions"], spark.read.format("statestore").load(last_start(spark, root).checkpoint).count()

    table.where(first).write.parquet(src)
    run(2)
    partitions, keys = state()
    assert partitions == 2
    shop_job.release_state_partitions(spark, root)
    table.where(~first).write.mode("append").parquet(src)
    stored = spark.read.parquet(os.path.join(root, "decoded")).where("status = 'typed'").count()
    read = run(4)
    added = spark.read.parquet(os.path.join(root, "decoded")).where("status = 'typed'").count() - stored
    assert state()[0] == 4
    assert 0 < added < stored and read == keys + added
    # Again, and without new events.
    shop_job.release_state_partitions(spark, root)
    run(3)
    assert state()[0] == 3
    logs, served = shop_job.outputs_under(root)
    assert_matches_sql(shop_job.served_long_table(served, spark), small_tables, streams.SHOP_KPI_STREAMING_JOB_SQL)
    assert_matches_sql(shop_job.in_one_table(shop_job.served_at_last_mark(spark, root)), small_tables, streams.SHOP_KPI_STREAMING_JOB_SQL)
    clicks = f"WITH web_clicks AS ({pt.INGEST_CLICK_TOPIC_SQL}) {shop.CLICKS_BY_REFERRER_SQL}"
    assert_matches_sql(changelog_rows(logs["clicks_per_referrer"].records(spark), "clicks_per_referrer"), small_tables, clicks)
