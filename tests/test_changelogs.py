"""Changelog compaction, served-table upserts and changelog joins."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import changelogs
from shoppulse.sources.sinks import FileChangelog, FileServingTable


def _rec(spark, rows):
    """rows: (topic, offset, key dict or raw text, value dict or None)."""
    out = []
    for topic, off, key, value in rows:
        k = key if isinstance(key, str) else json.dumps(key)
        v = None if value is None else json.dumps(value)
        out.append((topic, 0, off, k, v, None))
    return spark.createDataFrame(out, schemas.CHANGELOG_RECORDS)


def test_last_record_wins_and_null_deletes(spark):
    t = "clicks_per_user"
    recs = _rec(
        spark,
        [
            (t, 1, {"username": "a"}, {"username": "a", "clicks": 1}),
            (t, 2, {"username": "b"}, {"username": "b", "clicks": 2}),
            (t, 3, {"username": "a"}, {"username": "a", "clicks": 3}),
            (t, 4, {"username": "b"}, None),
            (t, 4, {"username": "b"}, None),  # a redelivered copy
        ],
    )
    state = changelogs.current_state(recs).collect()
    assert [(r.key, json.loads(r.value)["clicks"]) for r in state] == [('{"username": "a"}', 3)]
    assert [tuple(r) for r in changelogs.changelog_table(recs, t).collect()] == [("a", 3)]


def test_null_keys_are_rejected_not_applied(spark):
    t = "retail_sales_revenue"
    recs = _rec(
        spark,
        [
            (t, 1, {"username": None}, {"username": None, "total_amount": 5.0}),
            (t, 2, {"username": "x"}, {"username": "x", "total_amount": None}),
        ],
    )
    assert [tuple(r) for r in changelogs.changelog_table(recs, t).collect()] == [("x", None)]
    assert changelogs.rejected_records(recs, t).count() == 1


def test_serving_table_upserts_deletes_and_replays(spark, scratch):
    keys, schema = schemas.CHANGELOGS["retail_sales_revenue"]
    table = FileServingTable(f"{scratch}/served", keys, schema)
    t = "retail_sales_revenue"
    first = _rec(spark, [(t, 1, {"username": "a"}, {"username": "a", "total_amount": 1.0}), (t, 2, {"username": "b"}, {"username": "b", "total_amount": 2.0})])
    table.upsert(changelogs.serving_changes(first, t), 0)
    second = _rec(
        spark,
        [
            (t, 3, {"username": "b"}, {"username": "b", "total_amount": None}),
            (t, 4, {"username": "c"}, {"username": "c", "total_amount": 7.0}),
            (t, 5, {"username": "a"}, None),
        ],
    )
    table.upsert(changelogs.serving_changes(second, t), 1)
    table.upsert(changelogs.serving_changes(second, t), 1)  # the same batch replayed
    got = sorted(tuple(r) for r in table.read(spark).collect())
    assert got == [("b", None), ("c", 7.0)]


def test_left_join_of_changelogs_is_revised_and_deleted(spark):
    steps = [
        ("clicks_per_user", {"username": "a", "clicks": 1}, ("a", 1, None, None, False)),
        ("orders_per_user", {"username": "a", "orders": 2}, ("a", 1, 2, 2.0, False)),
        ("orders_per_user", None, ("a", 1, None, None, False)),
        ("clicks_per_user", None, ("a", None, None, None, True)),
    ]
    rows = []
    for i, (topic, value, expected) in enumerate(steps):
        rows.append((topic, i, {"username": "a"}, value))
        joined = changelogs.join_changelogs(_rec(spark, rows), "clicks_per_user", "orders_per_user", "username", "left", "clicks", "orders")
        assert tuple(joined.first()) == expected


def test_inner_join_needs_both_sides(spark):
    rows = [("clicks_per_referrer", 0, {"referrer": "g"}, {"referrer": "g", "clicks": 4})]
    recs = _rec(spark, rows)
    assert changelogs.referrer_conversion_from_changelogs(recs).count() == 0
    rows.append(("orders_per_referrer", 1, {"referrer": "g"}, {"referrer": "g", "orders": 1}))
    assert [tuple(r) for r in changelogs.referrer_conversion_from_changelogs(_rec(spark, rows)).collect()] == [("g", 4, 1, 0.25)]


def test_file_changelog_round_trip_keeps_null_keys(spark, scratch):
    log = FileChangelog("clicks_per_referrer", f"{scratch}/log")
    df = spark.createDataFrame([(None, 3), ("g", 1)], "referrer string, clicks bigint")
    log.write(changelogs.encode_changelog(df, ["referrer"]), 0)
    log.write(changelogs.encode_changelog(df.where(F.col("referrer").isNotNull()).withColumn("clicks", F.lit(5).cast("bigint")), ["referrer"]), 1)
    got = sorted((tuple(r) for r in changelogs.changelog_rows(log.records(spark), log.name).collect()), key=str)
    assert got == sorted([(None, 3), ("g", 5)], key=str)


def test_empty_file_changelog_reads_empty(spark, scratch):
    assert FileChangelog("clicks_per_user", f"{scratch}/none").records(spark).count() == 0


def test_jdbc_served_table_statements():
    from shoppulse.sources.sinks import JdbcServingTable

    statements = []
    keys, schema = schemas.CHANGELOGS["conversion_by_referrer"]
    table = JdbcServingTable("jdbc:none", "conversion_by_referrer", keys, schema, statements.append)
    table.create_if_missing()
    merge = table.merge_sql("stage")
    assert 'PRIMARY KEY ("referrer")' in statements[0] and 'TABLE IF NOT EXISTS "conversion_by_referrer_rows"' in statements[0]
    # The served name shows live rows and their columns only.
    served = 'SELECT "referrer", "clicks", "orders", "conversion_rate" FROM "conversion_by_referrer_rows" WHERE NOT "deleted"'
    assert statements[1] == f'CREATE OR REPLACE VIEW "conversion_by_referrer" AS {served}' and len(statements) == 2
    assert merge.startswith('MERGE INTO "conversion_by_referrer_rows" t')
    assert 'ON t."referrer" = s."referrer"' in merge
    # Only newer changes apply, and a deleted key stays as a marked row.
    assert 'WHEN MATCHED AND s."msg_offset" > t."msg_offset" THEN UPDATE SET' in merge
    assert '"deleted" = s."deleted", "msg_offset" = s."msg_offset"' in merge
    assert "DELETE" not in merge and '"msg_offset" BIGINT' in statements[0]


def test_encoded_row_without_orders_is_an_update_not_a_delete(spark):
    rows = spark.createDataFrame([("u2", 1, None, None)], "username string, clicks bigint, orders bigint, conversion_rate double")
    rec = changelogs.encode_changelog(rows, ["username"]).first()
    assert json.loads(rec.key) == {"username": "u2"}
    assert rec.value is not None and json.loads(rec.value) == {"username": "u2", "clicks": 1, "orders": None, "conversion_rate": None}
    deleted = rows.withColumn("_deleted", F.lit(True))
    assert changelogs.encode_changelog(deleted, ["username"]).first().value is None


def test_compacted_copies_read_the_same_and_keep_accepting_changes(spark, scratch):
    t = "retail_sales_revenue"
    keys, schema = schemas.CHANGELOGS[t]
    table = FileServingTable(f"{scratch}/served", keys, schema)
    table.upsert(changelogs.serving_changes(_rec(spark, [(t, 1, {"username": "a"}, {"username": "a", "total_amount": 1.0}),
                                                       (t, 2, {"username": "b"}, {"username": "b", "total_amount": 2.0})]), t), 0)
    table.upsert(changelogs.serving_changes(_rec(spark, [(t, 3, {"username": "a"}, None)]), t), 1)
    compacted = table.compact_to(spark, f"{scratch}/served2")
    assert sorted(map(tuple, compacted.read(spark).collect())) == sorted(map(tuple, table.read(spark).collect())) == [("b", 2.0)]
    compacted.upsert(changelogs.serving_changes(_rec(spark, [(t, 4, {"username": "b"}, {"username": "b", "total_amount": 3.0})]), t), 2)
    # An old copy of a deleted key's record changes nothing.
    compacted.upsert(changelogs.serving_changes(_rec(spark, [(t, 1, {"username": "a"}, {"username": "a", "total_amount": 1.0})]), t), 3)
    assert sorted(map(tuple, compacted.read(spark).collect())) == [("b", 3.0)]

    log = FileChangelog("clicks_per_user", f"{scratch}/log")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "username string, clicks bigint")
    log.write(changelogs.encode_changelog(df, ["username"]), 0)
    log.write(changelogs.encode_changelog(df.where("username = 'a'").withColumn("_deleted", F.lit(True)), ["username"]), 1)
    small = log.compact_to(spark, f"{scratch}/log2")
    assert small.records(spark).count() == 1
    assert [tuple(r) for r in changelogs.changelog_rows(small.records(spark), small.name).collect()] == [("b", 2)]
    small.write(changelogs.encode_changelog(df.where("username = 'b'").withColumn("clicks", F.lit(5).cast("bigint")), ["username"]), 2)
    assert [tuple(r) for r in changelogs.changelog_rows(small.records(spark), small.name).collect()] == [("b", 5)]
