"""Bus-record jobs against straightforward Python re-implementations over the same rows."""

import json
import re
from datetime import datetime, timezone

import pytest

from chanscope.plans import lake_jobs

INT_FIELDS = {"distance_from_core", "nr_forwarding_channels", "nr_recommending_channels", "nr_linking_channels"}
TEXT_FIELDS = ["username", "data_owner", "query_id", "search_keyword", "search_topic", "language_code", "producer"]
SAFE = re.compile(r"^[a-z][a-z0-9_]*$")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _parse(value):
    try:
        doc = json.loads(value)
    except (TypeError, ValueError):
        return None
    return doc


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _timestamp(text):
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _records(spark, root, topics):
    rows = spark.read.parquet(f"{root}/topic_records.parquet").where(f"topic in ({', '.join(repr(t) for t in topics)})").collect()
    return sorted(rows, key=lambda r: (r.ts, r.partition, r.offset))


def test_decode_discovery_events_like_python(spark, sf001):
    expected = {}
    for r in _records(spark, sf001, ["telegram.chans_to_query"]):
        doc = _parse(r.value)
        if not isinstance(doc, dict) or not _is_int(doc.get("id")) or not -(2**63) <= doc["id"] < 2**63:
            continue
        out = {"id": doc["id"]}
        h = doc.get("access_hash")
        out["access_hash"] = h if _is_int(h) and -(2**63) <= h < 2**63 else None
        for f in INT_FIELDS:
            v = doc.get(f)
            out[f] = 0 if v is None else (v if _is_int(v) and -(2**31) <= v < 2**31 else None)
        for f in TEXT_FIELDS:
            v = doc.get(f)
            out[f] = v if isinstance(v, str) else None
        d = doc.get("search_date")
        out["search_date"] = _timestamp(d) if isinstance(d, str) else None
        expected[(r.partition, r.offset)] = out
    got = {(r.partition, r.offset): r.asDict() for r in lake_jobs.decode_discovery_events(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert {f: got[k][f] for f in e} == e, k


def _ingest_in_python(rows):
    """Status per record and the accepted records per table, following the record order."""
    kinds, status, accepted = {}, {}, {}
    for r in rows:
        doc = _parse(r.value)
        key = (r.topic, r.partition, r.offset)
        if not isinstance(doc, dict):
            status[key] = ("rejected", None, "malformed")
            continue
        name = doc.get("table")
        if not isinstance(name, str):
            status[key] = ("rejected", None, "no_table")
            continue
        if not SAFE.match(name):
            status[key] = ("rejected", None, "unsafe_table")
            continue
        fields = {f: _kind(v) for f, v in doc.items() if v is not None and f != "table"}
        known = kinds.setdefault(name, {})
        if any(known.get(f, k) != k for f, k in fields.items()):
            status[key] = ("rejected", None, "type_conflict")
            continue
        for f, k in fields.items():
            known.setdefault(f, k)
        status[key] = ("accepted", name, None)
        accepted.setdefault(name, []).append((r, doc))
    return status, accepted, kinds


def test_lake_ingestion_status_like_python(spark, sf001):
    rows = _records(spark, sf001, ["collected_metadata", "collected_comments", "sync"])
    expected, _, _ = _ingest_in_python(rows)
    got = {(r.topic, r.partition, r.offset): (r.status, r.table_name, r.reason)
           for r in lake_jobs.lake_ingestion_stream(spark, sf001).collect()}
    assert got == expected


SIMPLE_TYPES = {"string": "string", "integer": "bigint", "fraction": "double", "boolean": "boolean"}


def test_evolving_table_fields_like_python(spark, sf001):
    rows = _records(spark, sf001, ["collected_metadata", "collected_comments", "sync"])
    _, accepted, kinds = _ingest_in_python(rows)
    expected = {}
    for r, doc in accepted["collected_comments"]:
        for f, v in doc.items():
            if f == "table" or v is None:
                continue
            first, n = expected.get(f, (r.ts, 0))
            expected[f] = (first, n + 1)
    got = {r.field_name: r for r in lake_jobs.append_evolving_table(spark, sf001).collect()}
    assert set(got) == set(expected)
    for f, (first, n) in expected.items():
        assert (got[f].first_ts, got[f].rows_with_field) == (first, n), f
        kind = kinds["collected_comments"][f]
        if kind in SIMPLE_TYPES:
            assert got[f].field_type == SIMPLE_TYPES[kind]
        else:
            assert got[f].field_type.startswith("struct<" if kind == "object" else "array<")


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_routing_counts_like_python(spark, data_root, root_name):
    root = f"{data_root}/{root_name}"
    rows = _records(spark, root, ["collected_metadata", "collected_comments", "sync"])
    expected = {}
    for r in rows:
        doc = _parse(r.value)
        name = doc.get("table") if isinstance(doc, dict) else None
        dest = name if isinstance(name, str) and SAFE.match(name) else None
        expected[dest] = expected.get(dest, 0) + 1
    got = {r.destination: r.records for r in lake_jobs.route_records_to_tables(spark, root).collect()}
    assert got == expected


def test_discovery_stream_like_python(spark, sf001, tmp_path):
    from chanscope.streaming import discovery_stream

    registry = {r.id: r for r in spark.read.parquet(f"{sf001}/channels_to_query.parquet").collect()}
    seen = {}
    for r in _records(spark, sf001, ["telegram.chans_to_query"]):
        doc = _parse(r.value)
        if not isinstance(doc, dict) or not _is_int(doc.get("id")) or not -(2**63) <= doc["id"] < 2**63:
            continue
        d = doc.get("distance_from_core")
        d = 0 if d is None else (d if _is_int(d) and -(2**31) <= d < 2**31 else None)
        h = doc.get("access_hash")
        h = h if _is_int(h) and -(2**63) <= h < 2**63 else None
        dist, first_hash = seen.get(doc["id"], (None, None))
        if d is not None:
            dist = d if dist is None else min(dist, d)
        if first_hash is None and h is not None:
            first_hash = h
        seen[doc["id"]] = (dist, first_hash)
    expected = {}
    for i, (dist, first_hash) in seen.items():
        if i in registry:
            stored = registry[i].distance_from_core
            best = min(x for x in (stored, dist) if x is not None) if (stored, dist) != (None, None) else None
            expected[i] = (False, registry[i].access_hash, best)
        elif first_hash is not None:
            expected[i] = (True, first_hash, dist)
    result = discovery_stream.run_discovery_stream(spark, sf001, str(tmp_path / "disc"))
    got = {r.id: (r.is_new, r.access_hash, r.distance_from_core) for r in result.collect()}
    assert got == expected
