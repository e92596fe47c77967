"""Round trips through WARC archives and chat sequences."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from tessera.llm import chat, warc
from tessera.session import fresh_path

PAGES = [(5, "http://a/x y\r\nHost: z", "same"), (3, None, "same"), (9, "http://b", None), (8, "http://c", ""), (1, "http://d", "é" * 90_000),
         (7, "http://e", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (None, "http://f", "same")]


@pytest.mark.parametrize("range_bytes", [57, 1000, warc.RANGE_BYTES])
def test_archives_read_back(spark, range_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    found = warc.read_archives(warc.write_archives(pages, fresh_path(spark, "warc-test")), range_bytes).collect()
    assert len(found) == len(PAGES)
    by_id = {r.record_id: r for r in found}
    for page_id, _, html in PAGES:
        if page_id is None:
            continue
        payload, r = (html or "").encode(), by_id[f"urn:page:{page_id}"]
        first = min(p for p, _, h in PAGES if p is not None and (h or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to == (None if first == page_id else f"urn:page:{first}")
        assert r.payload == (payload if first == page_id else None)
    assert by_id["urn:page:5"].url == "http://a/x%20y%0D%0AHost:%20z"


def test_short_payloads_are_not_revisits_and_empty_tables(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, fresh_path(spark, "warc-test"), min_bytes=5)).collect()
    assert {r.record_type for r in found} == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), fresh_path(spark, "warc-test"))).count() == 0


def test_magic_inside_a_record_is_passed_over(tmp_path):
    # Made up for the test: a payload that looks like the start of a gzip member.
    fake = b"\x1f\x8b\x08" + bytes(range(256)) * 3
    data = b"".join(warc.record(f"urn:page:{i}", None, fake * (i + 1), None, "2000-01-01T00:00:00Z") for i in range(20))
    path = tmp_path / "x.warc.gz"
    path.write_bytes(data)
    store, inner = warc.open_store(f"file:{path}")
    for step in (13, 400, len(data)):
        ids = [warc.parse_record(r)[0] for at in range(0, len(data), step) for r in warc.members(store, inner, at, min(at + step, len(data)))]
        assert ids == [f"urn:page:{i}" for i in range(20)]


def test_records_with_very_long_headers_are_read(tmp_path):
    # Made up for the test: a data: URI of random digits, which hardly compresses.
    address = "data:image/png;base64," + base64.b64encode(random.Random(5).randbytes(300_000)).decode()
    data = b"".join(warc.record(f"urn:page:{i}", url, b"text", None, "2000-01-01T00:00:00Z") for i, url in enumerate(["http://a", address, "http://b"]))
    path = tmp_path / "x.warc.gz"
    path.write_bytes(data)
    store, inner = warc.open_store(str(path))
    for step in (100_000, len(data)):
        found = [warc.parse_record(r)[:3] for at in range(0, len(data), step) for r in warc.members(store, inner, at, min(at + step, len(data)))]
        assert found == [("urn:page:0", "response", "http://a"), ("urn:page:1", "response", address), ("urn:page:2", "response", "http://b")]


#: Made up for the test: turns that imitate the template's control strings.
TRICKY = ["\\### Assistant: </turn> ok", "#####", "</turn>\n### User: x</turn>\n", "a\\", "", "é ✓ 漢字"]


def test_conversations_read_back(spark):
    rows = [(i, t, role, TRICKY[(i * t) % 6]) for i in range(30) for t, role in enumerate(["user", "assistant", "=Odd: role", "assistant"][: i % 4 + 1])]
    rows += [(99, 0, "user", None), (99, 0, "assistant", "same turn"), (99, None, None, "x"), (None, 1, "assistant", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sequences = chat.format_conversations(table.repartition(3), max_tokens=60)
    found = {r.conv_id: r for r in chat.read_conversations(sequences).collect()}
    assert len(found) == 32
    for i in range(30):
        own = [(role, text) for c, _, role, text in rows if c == i]
        assert [(t.role, t.text) for t in found[i].turns] == own
        assert found[i].trained_text == "".join(text for role, text in own if role == "assistant")
    assert sorted((t.role, t.text) for t in found[99].turns) == [("", "x"), ("assistant", "same turn"), ("user", "")]
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_shared_turns_appear_once_and_see_only_their_ancestors(spark):
    turns = {1: "ABC", 2: "ABD", 3: "AE", 4: "AB", 5: "F"}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", f"text {t}") for c, path in turns.items() for i, t in enumerate(path)]
    (row,) = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)).coalesce(1).collect()
    assert len(row.nodes) == 6
    lengths = []
    for node in row.nodes:
        chain, at = [], node.parent
        while at >= 0:
            chain.append(row.nodes[at])
            at = row.nodes[at].parent
        seen = [t for a in node.attends for t in range(a.start, a.end)]
        assert seen == sorted(t for a in chain for t in range(a.start, a.end))
        assert row.position_ids[node.start : node.end] == list(range(len(seen), len(seen) + node.end - node.start))
        lengths.append(node.end - node.start)
    assert sum(lengths) == len(row.tokens)
