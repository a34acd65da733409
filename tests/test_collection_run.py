"""What a collection run writes: no clear identifier, a shorter queue, and only the chosen channels' edges."""

import os

from pyspark.errors import AnalysisException

from chanscope.plans import runs
from chanscope.plans.common import DEFAULT_KEY, pseudonym_map_path
from chanscope.sources.tables import Tables


def test_collection_run_outputs(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "new_output_dir", lambda _, name: str(tmp_path / name))
    served = {r.channel_id for r in runs.message_collection_run(spark, sf0001, k=10).collect()}
    out = tmp_path / "message_collection_run"
    queue = {r.id for r in Tables(spark, sf0001).queue().collect()}
    assert {r.id for r in spark.read.parquet(str(out / "channels_to_requery")).collect()} == queue - served and queue & served

    edges = spark.read.parquet(str(out / "message_forward_links"))
    assert {r.linking_channel_id for r in edges.select("linking_channel_id").distinct().collect()} <= served

    originals = {r.original for r in spark.read.parquet(pseudonym_map_path(spark, sf0001, DEFAULT_KEY)).collect()}
    checked = 0
    for name in os.listdir(out):
        try:
            table = spark.read.parquet(str(out / name))
        except AnalysisException:  # exported events are text
            continue
        if "from_user_id" in table.columns:
            checked += 1
            assert not originals & {str(r.from_user_id) for r in table.select("from_user_id").distinct().collect()}
    assert originals and checked >= 3
