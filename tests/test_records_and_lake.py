"""Decoding bus records, lake routing with evolving schemas, CSV archives and compaction."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from chanscope.plans import comment_jobs, lake_jobs
from chanscope.sources import lake, records
from chanscope.sources.archive import archive_csv

UTC = timezone.utc


def test_decode_discovery_events(spark):
    # Made-up discovery events covering the odd shapes the bus delivers.
    values = [
        '{"id": 1, "access_hash": 5, "distance_from_core": 2, "nr_linking_channels": 1, "username": "a_b"}',
        '{"id": "2", "access_hash": 5}',
        '{"id": 3, "access_hash": "7", "username": 12, "search_date": "2024-05-29 20:00:29"}',
        '{"id": 4, "distance_from_core": null, "search_date": "2024-06-14T16:04:01.282000+00:00"}',
        '{"id": 5, "search_date": "2024-05-17T07:26:01Z", "extra": true}',
        '{"id": 6',
        None,
        '[1, 2]',
    ]
    recs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    good, rejects = records.decode_discovery_events(recs)
    got = {r.id: r for r in good.collect()}
    assert sorted(got) == [1, 3, 4, 5]
    assert sorted(r.offset for r in rejects.collect()) == [1, 5, 6, 7]
    assert (got[1].distance_from_core, got[1].nr_linking_channels, got[1].nr_forwarding_channels) == (2, 1, 0)
    assert got[3].access_hash is None and got[3].username is None
    assert got[3].search_date == datetime(2024, 5, 29, 20, 0, 29)
    assert got[4].distance_from_core == 0
    assert got[4].search_date == datetime(2024, 6, 14, 16, 4, 1, 282000)
    assert got[5].search_date == datetime(2024, 5, 17, 7, 26, 1)


def test_lake_value_keeps_nulls_and_whole_seconds(spark):
    df = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, 1, 2, 3, 900000, tzinfo=UTC), None, 2**62 + 1)], "id bigint, t timestamp, s string, big bigint"
    )
    value = df.select(records.lake_value(df).alias("v")).first().v
    assert value == '{"id":1,"t":"2024-01-01T01:02:03Z","s":null,"big":4611686018427387905}'


def test_type_conflicts_follow_record_order(spark, tmp_path):
    # Made-up sink records: the first kind of each field wins; conflicting records are rejected
    # whole, so record 3 does not fix the kind of "b" and record 4 does.
    rows = [
        (1, '{"table": "t", "likes": 1, "a": "x"}'),
        (2, '{"table": "t", "likes": "many"}'),
        (3, '{"table": "t", "likes": 2.5, "b": 1}'),
        (4, '{"table": "t", "likes": 3, "b": "text"}'),
        (5, '{"table": "t", "b": "later"}'),
        (6, '{"table": "u", "likes": "many"}'),
    ]
    recs = spark.createDataFrame(
        [("sync", 0, o, datetime(2024, 6, 1, 0, 0, o, tzinfo=UTC), v) for o, v in rows],
        "topic string, partition int, offset bigint, ts timestamp, value string",
    )
    status = lake.ingest_records(recs, str(tmp_path / "lake"), 0)
    got = {r.offset: (r.status, r.reason) for r in status.collect()}
    assert got == {
        1: ("accepted", None), 2: ("rejected", "type_conflict"), 3: ("rejected", "type_conflict"),
        4: ("accepted", None), 5: ("accepted", None), 6: ("accepted", None),
    }
    table = lake.read_table(spark, str(tmp_path / "lake"), "t")
    assert sorted(table.columns) == ["a", "b", "likes", "table"]
    got_rows = sorted(((r.likes or 0), r.b or "") for r in table.collect())
    assert got_rows == [(0, "later"), (1, ""), (3, "text")]


def _sink_records(spark, values, minute=0):
    rows = [("sync", minute, o, datetime(2024, 6, 1, 0, minute, o, tzinfo=UTC), v) for o, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, value string")


# Made-up records: a later nested type, a field that starts null, an empty list, keys differing in
# case, a field named like the batch folders, and a record on several lines.
FIRST_BATCH = [
    '{"table": "t", "o": {"x": 1, "l": [{"k": 1}]}, "later": null, "tags": [], "Text": "A", "text": "a"}',
    '{"table": "t", "batch": "kept", "o": {"x": 2, "y": true}}',
]
SECOND_BATCH = [
    '{"table": "t", "o": {"x": "two", "y": false}}',
    '{\n  "table": "t",\n  "later": 5,\n  "tags": [1, 2.5]\n}',
    '{"table": "t", "o": {"l": [{"k": "one"}]}, "new": 1}',
    '{"table": "t", "o": {"x": 123456789012345678901234567890}}',
]


def test_lake_tables_keep_every_value_over_batches(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.ingest_records(_sink_records(spark, FIRST_BATCH), root, 0)
    status = lake.ingest_records(_sink_records(spark, SECOND_BATCH, minute=1), root, 1)
    assert {r.status for r in status.collect()} == {"accepted"}
    table = lake.read_table(spark, root, "t")
    assert dict(table.dtypes) == {
        "table": "string", "o": "struct<l:array<struct<k:bigint>>,x:bigint,y:boolean>", "Text": "string", "text_2": "string",
        "batch": "string", "later": "bigint", "tags": "array<double>", "new": "bigint",
    }
    rows = table.collect()
    assert len(rows) == 6
    assert [(r.Text, r.text_2) for r in rows if r.Text] == [("A", "a")]
    assert [(r.later, r.tags) for r in rows if r.later] == [(5, [1.0, 2.5])]
    assert [r.batch for r in rows if r.batch] == ["kept"]
    unfit = spark.read.parquet(f"{root}/_unfit").collect()
    assert sorted(r.value for r in unfit) == sorted(SECOND_BATCH[i] for i in (0, 2, 3))

    report = lake_jobs.lake_compaction_report(spark, f"{root}/tables", str(tmp_path / "out")).collect()
    assert [(r.table_name, r.row_count) for r in report] == [("t", 6)]
    compacted = spark.read.parquet(str(tmp_path / "out" / "t")).select(*table.columns)
    assert sorted(map(str, compacted.collect())) == sorted(map(str, rows))


def test_nested_type_conflicts_can_reject_the_record(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.ingest_records(_sink_records(spark, FIRST_BATCH), root, 0, nested_conflicts=True)
    status = lake.ingest_records(_sink_records(spark, SECOND_BATCH, minute=1), root, 1, nested_conflicts=True)
    assert {r.offset: r.reason for r in status.collect()} == {0: "type_conflict", 1: None, 2: "type_conflict", 3: None}
    assert "new" not in lake.read_table(spark, root, "t").columns
    # A replayed batch replaces what it wrote.
    lake.ingest_records(_sink_records(spark, SECOND_BATCH, minute=1), root, 1, nested_conflicts=True)
    assert lake.read_table(spark, root, "t").count() == 4


def test_batches_without_an_accepted_record(spark, tmp_path):
    status = lake.ingest_records(_sink_records(spark, ["{", None]), str(tmp_path / "lake"), 0)
    assert [r.reason for r in status.collect()] == ["malformed", "malformed"]
    assert lake.ingest_records(_sink_records(spark, ["x"]).limit(0), str(tmp_path / "lake"), 1).count() == 0


def test_routing_reasons(spark):
    # Made-up sink records with missing, unsafe and malformed routes.
    values = ['{"table": "ok_1"}', '{"table": "COLLECTED"}', '{"table": null}', '{"x": 1}', '{broken', None, '{"table": 3}']
    recs = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.table_name, r.reason) for r in lake.classify(recs).collect()]
    assert got == [("ok_1", None), (None, "unsafe_table"), (None, "no_table"), (None, "no_table"),
                   (None, "malformed"), (None, "malformed"), (None, "no_table")]


def test_csv_archive_round_trip_is_exact(spark, tmp_path):
    # Made-up comment texts with characters that break naive CSV.
    rows = [
        ("c1", 'He said "no", then left\nnew line\tand tab', "", 0, datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)),
        ("c2", "", None, 5, datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=UTC)),
        ("c3", None, "  padded  ", None, None),
        ("c4", "emoji 😀 &amp; entity, comma", "u", 2**40, datetime(2024, 6, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, "comment_id string, text string, user_id string, likes bigint, date timestamp")
    back = archive_csv(df, str(tmp_path / "csv"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_archive_of_formatted_comments_loses_nothing(spark, sf001):
    back = comment_jobs.archive_comments_csv(spark, sf001)
    original = comment_jobs.format_comments(spark, sf001).select(*back.columns)
    assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()


def test_compaction_keeps_rows(spark, tmp_path):
    df = spark.range(0, 5000).select("id", (F.col("id") % 7).alias("k"), F.lit(None).cast("string").alias("n"))
    df.repartition(40).write.parquet(str(tmp_path / "tables" / "t1"))
    report = lake_jobs.lake_compaction_report(spark, str(tmp_path / "tables"), str(tmp_path / "out")).collect()
    assert [(r.table_name, r.row_count, r.files_before) for r in report] == [("t1", 5000, 40)]
    assert report[0].files_after <= 2
    assert sorted(spark.read.parquet(str(tmp_path / "out" / "t1")).collect()) == sorted(df.collect())


def test_reshape_keeps_only_time_and_message(spark):
    recs = spark.createDataFrame(
        [(0, 1, datetime(2024, 1, 1, tzinfo=UTC), None), (0, 2, datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC), "tick")],
        "partition int, offset bigint, ts timestamp, value string",
    )
    got = [(r.timestamp, r.message) for r in lake.reshape_timer_records(recs).orderBy("offset").collect()]
    assert got == [(1704067200000, "Hello World"), (1704067201000, "Hello World")]


def test_ad_hoc_sql_over_the_lake(spark, sf0001):
    from chanscope.streaming.lake_stream import run_lake_ingestion

    import tempfile

    lake_root = tempfile.mkdtemp(prefix="run-")
    status = run_lake_ingestion(spark, sf0001, lake_root)
    accepted = {r.table_name: 0 for r in status.where("status = 'accepted'").collect()}
    for r in status.where("status = 'accepted'").collect():
        accepted[r.table_name] += 1
    assert lake.table_names(spark, lake_root) == sorted(accepted)
    for name, n in accepted.items():
        assert lake.query_tables(spark, lake_root, f"SELECT count(*) AS n FROM {name}").first().n == n
    preview = lake.query_tables(spark, lake_root, lake_jobs.PREVIEW_SQL).collect()
    assert len(preview) == min(10, accepted.get("collected_comments", 0))
