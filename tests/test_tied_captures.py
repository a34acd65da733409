"""Captures of a message that tie on time and views: every job keeps the same one."""

from datetime import datetime
from itertools import combinations

import pytest

from chanscope.operators.messages import latest_versions

SCHEMA = (
    "channel_id long, id int, date timestamp, is_service boolean, content_type string, text string, fwd_from_channel_id long, "
    "views int, forwards int, web_page struct<page_id: long, title: string>, captured_at timestamp"
)
DAY = datetime(2024, 1, 1)
BASE = {
    "date": DAY, "is_service": False, "content_type": "photo", "text": "b", "fwd_from_channel_id": 5, "views": 1,
    "forwards": 5, "web_page": (5, "b"), "captured_at": DAY,
}
# For each column a value below that of BASE; the first one is null where nulls are allowed.
LESS = {
    "is_service": None, "content_type": "audio", "text": None, "fwd_from_channel_id": 4, "forwards": None, "web_page": (5, None), "views": None,
}
MORE = {"content_type": "video", "text": "b\U0001f600", "fwd_from_channel_id": 9, "forwards": 9, "web_page": (9, "z")}


@pytest.fixture(scope="module")
def tied(spark):
    """Made-up ties: the losing capture is less in one column and greater in all later ones."""
    names = [f.split()[0] for f in SCHEMA.split(", ") if not f.startswith("title")]
    rows = []
    for i, (column, value) in enumerate(LESS.items()):
        later = {c: v for c, v in MORE.items() if column != "views" and names.index(c) > names.index(column)}
        loser = {**BASE, **(MORE if column == "views" else later), column: value}
        both = [loser, BASE, loser, BASE]
        rows += [(1, i, *(r[c] for c in names[2:])) for r in (both if i % 2 else both[::-1])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("columns", [None, *([*c] for n in (1, 2) for c in combinations(["date", "is_service", "content_type", "text", "fwd_from_channel_id", "forwards", "web_page"], n))])
def test_the_same_capture_is_kept_whichever_columns_are_read(tied, columns):
    found = latest_versions(tied, columns, with_copies=True).collect()
    assert len(found) == len(LESS)
    for r in found:
        assert r.copies == 4
        assert {c: r[c] for c in r.asDict() if c in BASE} == {c: BASE[c] for c in r.asDict() if c in BASE}, r

