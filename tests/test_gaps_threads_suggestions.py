"""Collection gaps, reply threads and keyword suggestions, against SQL and worked cases."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chanscope.operators import collection, threads
from chanscope.operators.suggestions import words
from chanscope.plans import message_jobs
from oracle import assert_same

DAY = datetime(2024, 5, 1)
MESSAGES = "channel_id long, id int, reply_to_msg_id int, from_user_id long, date timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["collection_gaps", "reply_threads", "keyword_suggestions"])
def test_jobs_match_sql(spark, data_root, folder, job):
    df = getattr(message_jobs, job)(spark, os.path.join(data_root, folder))
    if job == "keyword_suggestions":  # logarithms differ in the last digits
        df = df.withColumn("score", F.round("score", 6))
    assert_same(df, os.path.join(data_root, folder), getattr(message_jobs, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("block", [2, 5, 100_000])
def test_gaps_up_to_the_cursor(spark, monkeypatch, block):
    monkeypatch.setattr(collection, "ID_BLOCK", block)
    rows = [(1, i, None, None, DAY + timedelta(days=i)) for i in (2, 3, 9)] + [(4, 1, None, None, DAY)]
    registry = spark.createDataFrame([(1, 7), (2, 5), (3, None), (4, 1), (5, 0)], "id long, last_queried_message_id int")
    found = collection.collection_gaps(spark.createDataFrame(rows, MESSAGES), registry).collect()
    day = {i: DAY + timedelta(days=i) for i in (2, 3, 9)}
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [(1, 1, 1, None, day[2]), (1, 4, 7, day[3], day[9]), (2, 1, 5, None, None)]


def test_threads_of_random_replies_and_a_long_chain(spark, tmp_path):
    chance = random.Random(4)
    rows = [(1, i, i - 1, i % 7, DAY) for i in range(2, 300)]  # replies whose root isn't captured
    rows += [(2, i, chance.choice([None, 0, i, i + 3, *range(max(1, i - 9), i)]), chance.choice([None, 1, 2, 3]), DAY) for i in range(1, 200) if i % 6]
    parent = {(c, i): up if up and 0 < up < i else None for c, i, up, _, _ in rows}
    expected = {}
    for c, i, _, user, _ in rows:
        top, depth = i, 0
        while parent.get((c, top)):
            top, depth = parent[c, top], depth + 1
        held = expected.setdefault((c, top), [0, set(), 0])
        held[0], held[2] = held[0] + 1, max(held[2], depth)
        held[1].update([user] if user is not None else [])
    found = threads.reply_threads(spark.createDataFrame(rows, MESSAGES), str(tmp_path)).collect()
    assert {(r.channel_id, r.root_message_id): (r.messages, r.posters, r.depth, r.root_captured) for r in found} == {
        key: (n, len(users), depth, key in parent) for key, (n, users, depth) in expected.items() if depth
    }
    assert max(r.depth for r in found) == 298


def test_words_leave_addresses_out(spark):
    text = "See HTTPS://t.me/abc or a/b, x-ray Ünï 42!"
    found = spark.createDataFrame([(text,), (None,)], "text string").select(words(F.col("text")).alias("w")).collect()
    assert [r.w for r in found] == [["see", "or", "x", "ray", "ünï", "42"], None]
