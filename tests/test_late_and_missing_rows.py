"""Rows that come late, lack an id or carry a misleading name must not change what is already known."""

from datetime import datetime

from pyspark.sql import functions as F

from chanscope.operators import matching, registry
from chanscope.sources import lake
from chanscope.streaming import discovery_stream, message_stream
from chanscope.streaming.batches import write_batch


def test_hits_of_keywords_without_an_id_are_seeds(spark):
    keywords = spark.createDataFrame(
        [(None, "tower", "English", "a", "t"), ("k2", "tower", "English", "a", "t")],
        "keyword_id string, keyword string, lang string, data_owner string, topic string",
    )
    directory = spark.createDataFrame([(1, 11, "tower_news", "News", False)], "id long, access_hash long, username string, title string, is_private boolean")
    seeds = registry.seed_rows(keywords, directory, F.lit(datetime(2024, 7, 1)), "a", "run").collect()
    assert sorted((r.keyword_id or "", r.id) for r in seeds) == [("", 1), ("k2", 1)]


def test_table_names_end_where_they_seem_to(spark):
    values = ['{"table": "abc"}', '{"table": "abc\\n"}']
    routed = lake.classify(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.reason for r in routed] == [None, "unsafe_table"]


def test_cursors_never_fall(spark, tmp_path):
    out, schema = str(tmp_path / "messages"), "channel_id long, last_queried_message_id int"
    stored = spark.createDataFrame([(1, 10), (2, 500)], "channel_id long, cursor int")
    write_batch(spark.createDataFrame([(1, 96)], schema), out, "cursors", 0)
    reached = spark.createDataFrame([(1, 53), (2, 400), (3, 7)], schema)
    found = message_stream.advanced_cursors(spark, out, 1, reached, stored).collect()
    assert {r.channel_id: r.last_queried_message_id for r in found} == {1: 96, 2: 500, 3: 7}


def test_stored_distances_never_rise(spark, tmp_path):
    known = spark.createDataFrame([(5, 50, 4)], "id long, access_hash long, distance_from_core int")
    # Discovery events made up for the test: the second one is further away than the first.
    for batch, distance in enumerate((1, 3)):
        event = f'{{"id": 5, "access_hash": 50, "distance_from_core": {distance}}}'
        rows = [("telegram.chans_to_query", 0, batch, datetime(2024, 6, 1), event)]
        records = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, value string")
        discovery_stream.discovery_batch(records, batch, known, str(tmp_path / "found"))
        updates = spark.read.parquet(str(tmp_path / "found" / "distance_updates" / f"batch={batch}")).collect()
        assert [(r.id, r.distance_from_core) for r in updates] == [(5, 1)]


def test_long_term_lists_match_on_streams(spark, tmp_path):
    texts = spark.createDataFrame([(1, "the old tower"), (2, "a boat")], "n long, text string")
    texts.write.parquet(str(tmp_path / "texts"))
    terms = matching.normalised_terms(spark.createDataFrame([("tower",), *((f"word{i}",) for i in range(1_001))], "term string"), "term")
    stream = spark.readStream.schema(texts.schema).parquet(str(tmp_path / "texts"))
    found = matching.match_terms(stream, ["text"], terms)
    writer = found.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert [r.n for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [1]
