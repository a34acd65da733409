"""A collection campaign against a plain-Python collector that serves one channel after the other."""

import json
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from chanscope.plans import runs
from chanscope.plans.common import DEFAULT_KEY, pseudonym_map_path
from chanscope.sources.tables import Tables
from oracle import duck

NOW = datetime(2024, 7, 1, tzinfo=timezone.utc)
LINK = re.compile(r"(?<![\w.\-])t\.me/([A-Za-z0-9_]+)", re.IGNORECASE)


def rows(con, sql):
    found = con.sql(sql)
    return [dict(zip(found.columns, r, strict=True)) for r in found.fetchall()]


def serve_all(root):
    """Take channels off a list one by one, read them, and put what they name on the list."""
    con = duck(root)
    reg = {r["id"]: r for r in rows(con, "SELECT * FROM channels_to_query")}
    directory = {r["id"]: r for r in rows(con, "SELECT * FROM channel_directory")}
    queue = {r["id"] for r in rows(con, "SELECT id FROM channels_to_requery")}
    newest = {}
    columns = [c for c in con.sql("SELECT * FROM channel_messages").columns if c not in ("channel_id", "id", "captured_at", "views")]
    least = lambda v: tuple((x is not None, x) for x in (v.values() if isinstance(v, dict) else [v])) if v is not None else ()
    for m in rows(con, "SELECT * FROM channel_messages"):
        rank = (m["captured_at"], m["views"] is not None, m["views"] or 0, [least(m[c]) for c in columns])
        key = m["channel_id"], m["id"]
        if key not in newest or rank > newest[key][0]:
            newest[key] = rank, m
    messages = defaultdict(list)
    for _, m in newest.values():
        messages[m["channel_id"]].append(m)
    recommended = defaultdict(set)
    for r in rows(con, "SELECT DISTINCT channel_id, recommended_id FROM channel_recommendations"):
        recommended[r["channel_id"]].add(r["recommended_id"])

    names, listed = {}, {}
    for r in sorted(reg.values(), key=lambda r: -r["id"]):
        names[(r["username"] or "").lower()] = r["id"]
    for d in sorted(directory.values(), key=lambda d: -d["id"]):
        if not d["is_private"]:
            listed[(d["username"] or "").lower()] = d["id"]

    def is_open(i):
        return i in directory and not directory[i]["is_private"]

    def due(i):
        last = reg[i]["messages_last_queried_at"] if i in reg else None
        return i in queue or last is None or last < NOW - timedelta(days=1)

    known, waiting, served, edges = set(reg), list(reg), set(), defaultdict(set)
    cursor = {i: reg[i]["last_queried_message_id"] or 0 for i in reg}
    while waiting:
        i = waiting.pop()
        cursor.setdefault(i, 0)
        if is_open(i) and due(i):
            served.add(i)
            mine = [m for m in messages[i] if m["date"] < NOW]
            last = max([cursor[i], *(m["id"] for m in mine)])
        else:
            mine, last = [m for m in messages[i] if i in reg and m["id"] <= cursor[i]], cursor[i]
        found = {("recommending", c) for c in recommended[i]}
        for m in mine:
            if not m["is_service"]:
                if m["fwd_from_channel_id"] is not None:
                    found.add(("forwarding", m["fwd_from_channel_id"]))
                for name in {n.lower() for n in LINK.findall(m["text"] or "")}:
                    target = names.get(name, listed.get(name))
                    if re.fullmatch("[a-z][a-z0-9_]{4,31}", name) and target is not None:
                        found.add(("linking", target))
        cursor[i] = last
        for kind, c in found:
            edges[c].add((kind, i))
            if c not in known and (kind != "forwarding" or is_open(c)):
                known.add(c)
                waiting.append(c)
    distance = {i: reg[i]["distance_from_core"] if i in reg else None for i in known}
    changed = True
    while changed:
        changed = False
        for c in known:
            offers = [distance[p] + 1 for _, p in edges[c] if distance[p] is not None]
            if offers and (distance[c] is None or min(offers) < distance[c]):
                distance[c], changed = min(offers), True
    return {
        i: (i not in reg, i in served, distance[i], *(len({p for k, p in edges[i] if k == kind}) for kind in ("forwarding", "linking", "recommending")),
            cursor[i], NOW if i in served else reg[i]["messages_last_queried_at"] if i in reg else None)
        for i in known
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_campaign_equals_serving_channels_one_by_one(spark, data_root, tmp_path, monkeypatch, folder):
    root = os.path.join(data_root, folder)
    monkeypatch.setattr(runs, "new_output_dir", lambda _, name: str(tmp_path / name))
    utc = lambda t: t and t.replace(tzinfo=timezone.utc)
    result = runs.collection_campaign(spark, root).collect()
    found = {
        r.id: (r.discovered, r.served, r.distance_from_core, r.nr_forwarding_channels, r.nr_linking_channels, r.nr_recommending_channels,
               r.last_queried_message_id, utc(r.messages_last_queried_at)) for r in result
    }
    expected = serve_all(root)
    assert len(found) == len(result) and found.keys() == expected.keys()
    assert {i: (found[i], expected[i]) for i in found if found[i] != expected[i]} == {}

    out, served = tmp_path / "collection_campaign", {r.id for r in result if r.served}
    assert served and any(r.discovered for r in result)
    assert not served & {r.id for r in spark.read.parquet(str(out / "channels_to_requery")).collect()}
    announced = [json.loads(r.value)["id"] for r in spark.read.text(str(out / "events/telegram.chans_to_query")).collect()]
    assert sorted(announced) == sorted(r.id for r in result if r.discovered)
    originals = {r.original for r in spark.read.parquet(pseudonym_map_path(spark, root, DEFAULT_KEY)).collect()}
    senders = {r.from_user_id for r in spark.read.parquet(str(out / "messages")).select("from_user_id").distinct().collect()}
    assert originals and not originals & senders
    assert spark.read.parquet(str(out / "channels_to_query")).count() == len(result)
    assert Tables(spark, root).registry().columns == spark.read.parquet(str(out / "channels_to_query")).columns
