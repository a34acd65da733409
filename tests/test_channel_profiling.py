"""A profiling run looks up the discovered channels and their linked chats, and nothing else."""

from chanscope.operators import privacy
from chanscope.plans import lake_jobs, runs
from chanscope.sources.tables import Tables


def test_only_discovered_channels_are_profiled(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "new_output_dir", lambda _, name: str(tmp_path / name))
    profiled = {r.id for r in runs.channel_profiling(spark, sf0001).collect()}
    t = Tables(spark, sf0001)
    events = lake_jobs.decode_discovery_events(spark, sf0001).where("access_hash is not null")
    named = {r.id for r in events.collect()}
    listed = {r.id: r.linked_chat_id for r in t.directory().collect()}
    assert profiled == named | {listed[i] for i in named if listed.get(i) in listed}

    before = {r.id: r for r in t.registry().collect()}
    after = {r.id: r for r in spark.read.parquet(str(tmp_path / "channel_profiling" / "channels_to_query")).collect()}
    others = before.keys() - profiled
    assert others and all(after[i].asDict() == before[i].asDict() for i in others)
    assert before.keys() | profiled <= after.keys()
    assert all(after[i].channel_last_queried_at for i in profiled)

    metadata = spark.read.parquet(str(tmp_path / "channel_profiling" / "channel_metadata"))
    assert {r.id for r in metadata.collect()} <= profiled


def test_nested_identifiers_are_pseudonymised(spark):
    df = spark.sql("""
        SELECT 7L AS id, named_struct('n', 1, 'members', array(named_struct('user_id', 7L, 'role', 'a'), NULL)) AS chat
        UNION ALL SELECT NULL, NULL
    """)
    first, second = privacy.pseudonymise(df, ["id", "chat.members.user_id"], "k").orderBy("id", ascending=False).collect()
    assert len(first.id) == 64 and first.chat.members[0].asDict() == {"user_id": first.id, "role": "a"}
    assert first.chat.n == 1 and first.chat.members[1] is None
    assert (second.id, second.chat) == (None, None)
