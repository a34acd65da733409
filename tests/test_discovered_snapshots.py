"""Snapshots of discovered channels against plain Python."""

import hashlib
import hmac
import json
import os
from datetime import datetime

import pytest

from chanscope.plans import runs
from oracle import duck

FIELDS = ["user_id", "username", "first_name", "last_name", "phone"]


def pseudonym(value):
    return None if value is None else hmac.new(b"test-key", str(value).encode(), hashlib.sha256).hexdigest()


def expected_profiles(root):
    con = duck(root)
    table = lambda sql: [dict(zip(r.columns, row, strict=True)) for r in [con.sql(sql)] for row in r.fetchall()]
    named = set()
    for r in table("SELECT value FROM topic_records WHERE topic = 'telegram.chans_to_query'"):
        try:
            event = json.loads(r["value"] or "")
        except ValueError:
            continue
        if isinstance(event, dict) and type(event.get("id")) is int:
            named.add(event["id"])
    open_ = {d["id"]: d for d in table("SELECT * FROM channel_directory WHERE NOT is_private")}
    chats = named & open_.keys()
    chats |= {open_[i]["linked_chat_id"] for i in chats} & open_.keys()
    latest, similar = {}, {i: set() for i in chats}
    for p in table("SELECT * FROM channel_participants"):
        facts = [p[c] for c in ("seen_at", *FIELDS[1:], "is_bot", "joined_at")]
        rank = [(v is not None, v) for v in facts]
        key = p["channel_id"], p["user_id"]
        if key not in latest or rank > latest[key][0]:
            latest[key] = rank, p
    people = {i: [] for i in chats}
    for (channel, _), (_, p) in latest.items():
        if channel in chats and open_[channel]["can_view_participants"]:
            people[channel].append((*(pseudonym(p[f]) for f in FIELDS), p["is_bot"]))
    for r in table("SELECT * FROM channel_recommendations"):
        if r["channel_id"] in chats:
            similar[r["channel_id"]].add(r["recommended_id"])
    return {
        i: (open_[i]["username"], open_[i]["title"], "owner_a", open_[i]["access_hash"], sorted(people[i], key=lambda p: p[0]), sorted(similar[i]))
        for i in chats
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_discovered_chats_are_profiled(spark, data_root, tmp_path, monkeypatch, folder):
    root = os.path.join(data_root, folder)
    monkeypatch.setattr(runs, "new_output_dir", lambda _, name: str(tmp_path / name))
    rows = runs.snapshot_discovered_channels(spark, root).collect()
    found = {r.channel_id: (r.username, r.title, r.data_owner, r.access_hash, [tuple(p) for p in r.participants], r.recommended_channels) for r in rows}
    assert len(rows) == len(found) and any(p for *_, p, _ in found.values()) and found == expected_profiles(root)

    before = {r.id: r.channel_last_queried_at for r in spark.read.parquet(f"{root}/channels_to_query.parquet").collect()}
    after = {r.id: r.channel_last_queried_at for r in spark.read.parquet(str(tmp_path / "snapshot_discovered_channels/channels_to_query")).collect()}
    assert after == {**before, **dict.fromkeys(found, datetime(2024, 7, 1))}
