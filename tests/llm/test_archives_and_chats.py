"""Damaged archives and tool calls; all pages and turns are made up for the test."""

import base64
import gzip
import hashlib
import json
import random

import pytest

from gaugeworks.interim import shared_folder
from gaugeworks.llm import chat_format, web_archive
from gaugeworks.llm.chat_format import format_chats, place_calls
from gaugeworks.llm.web_archive import page_records, read_archive, read_archives, write_archives


def record(page, body, length=None):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page}>\r\nContent-Length: {len(body) if length is None else length}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_records_behind_damage_are_recovered():
    one, bad, two = record(1, b"one"), record(2, b"broken", 9000), record(3, b"three")
    found = list(read_archive(one + bad + b"\0junk" + two + two[:20]))
    assert [(r.payload, r.problem) for r in found if not r.problem] == [(b"one", None), (b"three", None)]
    gaps = [(r.offset, r.length) for r in found if r.problem]
    assert gaps == [(len(one), len(bad) + 5), (len(one + bad + two) + 5, 20)]


def test_compressed_members_behind_damage_are_recovered():
    members = [gzip.compress(record(k, b"x" * 500)) for k in range(3)]
    broken = members[1][:20] + b"\xff\xff" + members[1][22:]
    found = list(read_archive(members[0] + broken + members[2]))
    assert [r.fields.get("warc-record-id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>"]
    assert (found[1].offset, found[1].length) == (len(members[0]), len(broken))


def test_members_longer_than_one_read_and_damaged_sizes(spark):
    long = gzip.compress(record(1, bytes(range(256)) * 4000), 0)
    assert [(r.offset, r.length, r.problem) for r in read_archive(long + long)] == [(0, len(long), None), (len(long), len(long), None)]
    path = shared_folder(spark, "archive-test")
    odd = record(1, b"one").replace(b"Content-Length", b"X-Payload-Bytes: 3?\r\nContent-Length").decode()
    texts = [odd, record(2, b"two", "9" * 5000).decode(), record(3, b"three").decode()]
    spark.createDataFrame([("".join(texts),)], "value string").write.option("lineSep", "\n").text(path)
    found = [(r.record_id, r.payload_bytes, r.problem) for r in read_archives(spark, path).where("record_id is not null or problem = 'no length'").collect()]
    assert found == [("<urn:page:1>", 3, None), (None, None, "no length"), ("<urn:page:3>", 5, None)]


def test_pages_round_trip(spark):
    rows = [(1, "u", "same"), (2, "u\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n é"), (None, "u", "left out")]
    path = shared_folder(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, "2024-05-01T00:00:00Z")
    found = read_archives(spark, path)
    pages = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in page_records(found).collect())
    assert pages == [(1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (5, 15, "response", None)]
    assert {r.target for r in found.collect()} == {"u", "u%0A%0AX: y", None}
    empty = shared_folder(spark, "archive-test")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), empty, "2024-05-01T00:00:00Z")
    assert read_archives(spark, empty).count() == 0


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_records_equal_those_found_by_comparing_all_pages(spark, monkeypatch, least_bytes):
    """Most pages share one payload, some share another, and sizes fall into several kinds of file."""
    monkeypatch.setattr(web_archive, "FILES", ((40, 7), (400, 3), (1 << 31, 1)))
    texts = ["shared by most"] * 150 + ["pair é"] * 2 + ["tiny"] * 3 + [f"page {k} " * (k % 9) ** 2 for k in range(60)] + [None, ""]
    rows = [(7 * k % 1000, "u", text) for k, text in enumerate(texts)]
    path = shared_folder(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3), path, "2024-05-01T00:00:00Z", least_bytes)
    found = {r.page_id: tuple(r)[1:] for r in page_records(read_archives(spark, path)).collect()}
    expected = {}
    for page, _, text in rows:
        data = (text or "").encode()
        last = max(p for p, _, t in rows if (t or "") == (text or ""))
        again = last != page and len(data) >= least_bytes
        expected[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", last if again else None)
    assert found == expected


TURNS = "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, arguments string, needs array<string>"
SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"]}}


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 0, "user", 'say "hi"\n', None, None, None, None),
        (1, 1, "assistant", None, "late", "add", '{"b": 1.5, "a": 1}', ["early"]),
        (1, 2, "assistant", "", "early", "add", '{"a": "x"}', []),
        (1, 1, "tool", "4", "early", None, None, None),
        (1, 9, "tool", "5", "late", None, None, None),
        (1, 3, "tool", "6", "nobody", None, None, None),
        (1, 4, "assistant", "", "open", "add", "no json", None),
        (1, 5, "assistant", "", "x", "add", '{"a": 1}', ["y"]),
        (1, 5, "assistant", "", "y", "add", '{"a": 1, "c": 2}', ["x"]),
        (2, 0, None, None, None, None, None, None),
    ]
    found = format_chats(spark.createDataFrame(rows, TURNS), SCHEMAS).orderBy("conv_id", "position").collect()
    assert [(r.call_id, r.status) for r in found if r.conv_id == 1] == [
        (None, None),
        ("early", "a is no integer"),
        ("early", "ok"),
        ("late", "ok"),
        ("late", "ok"),
        ("nobody", "no call"),
        ("open", "no object"),
        ("x", "circular"),
        ("y", "circular"),
    ]
    assert found[3].message == '{"arguments":{"a":1,"b":1.5},"call_id":"late","content":"","role":"assistant","tool":"add"}'
    assert found[-1].message == '{"content":"","role":"user"}'
    for r in found:
        assert r.message == json.dumps(json.loads(r.message), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_places_follow_chains(spark):
    rows = [(1, "a", 1, ["b"]), (1, "b", 2, ["c", "zz"]), (1, "c", 5, []), (1, "x", 1, ["x"])]
    calls = spark.createDataFrame(rows, "conv_id bigint, call_id string, turn bigint, needs array<string>")
    assert sorted((r.call_id, r.depth, r.place) for r in place_calls(calls).collect()) == [("a", 2, 5), ("b", 1, 5), ("c", 0, 5)]


NESTED = {
    "book": {
        "properties": {
            "unit": {"type": "string", "enum": ["m", "mm"]},
            "where": {"type": "object", "properties": {"id": {"type": "integer"}, "name": {}}, "required": ["id"]},
            "times": {"type": "array", "items": {"type": "object", "properties": {"hour": {"type": "integer", "enum": [1, 2]}}, "required": ["hour"]}},
        }
    }
}


@pytest.mark.parametrize(
    "arguments,status",
    [
        ({"unit": "mm", "where": {"id": 1, "name": None}, "times": [{"hour": 2}, {"hour": 1}]}, "unanswered"),
        ({}, "unanswered"),
        ({"times": []}, "unanswered"),
        ({"unit": "km"}, "unit is not allowed"),
        ({"where": {"name": "x"}}, "missing where.id"),
        ({"where": {"id": "x"}}, "where.id is no integer"),
        ({"where": {"id": 1, "more": 1}}, "unknown name in where"),
        ({"where": [1]}, "where is no object"),
        ({"times": [{"hour": 1}, {}]}, "missing times[].hour"),
        ({"times": [{"hour": 1}, {"hour": 3}]}, "times[].hour is not allowed"),
        ({"times": [{"hour": 1}, "x"]}, "times[] is no object"),
        ({"other": 1}, "unknown name"),
    ],
)
def test_nested_arguments_are_checked(spark, arguments, status):
    row = (1, 0, "assistant", "", "c", "book", json.dumps(arguments), None)
    assert format_chats(spark.createDataFrame([row], TURNS), NESTED).first().status == status


def test_messages_equal_those_ordered_one_conversation_at_a_time(spark, monkeypatch):
    """Random turns with chains, circles, missing results and long conversations."""
    monkeypatch.setattr(chat_format, "STRETCH", 5)
    dice, rows = random.Random(4), []
    for conv in (None, 1, 2, 3):
        ids = [f"c{k}" for k in range(12)]
        for k in range(30):
            rows.append((conv, k, dice.choice(["user", "assistant"]), f"text {k}", None, None, None, None))
        for call in ids if conv else []:
            needs = dice.sample(ids, dice.choice([0, 0, 1, 2]))
            rows.append((conv, dice.randrange(30), "assistant", "", call, "add", json.dumps({"a": dice.randrange(9)}), needs))
            if dice.random() < 0.8:
                rows.append((conv, dice.randrange(30), "tool", f"result of {call}", call, None, None, None))
    expected = []
    for conv in (None, 1, 2, 3):
        own = [r for r in rows if r[0] == conv]
        calls = {r[4]: r for r in own if r[5]}
        placed = {}
        while True:
            ready = {c: r for c, r in calls.items() if c not in placed and all(n in placed for n in r[7])}
            if not ready:
                break
            placed |= {c: (max([r[1], *(placed[n][0] for n in r[7])]), 1 + max([-1, *(placed[n][1] for n in r[7])])) for c, r in ready.items()}
        order = []
        for r in own:
            place, depth = placed.get(r[4], (99, 0)) if r[4] else (r[1], 0)
            order.append((place, depth, r[4] or "", "result" if r[4] and not r[5] else "call", r[1], r[2], r[3]))
        expected += [(conv, k, r[5], r[2] or None, r[6]) for k, r in enumerate(sorted(order))]
    found = format_chats(spark.createDataFrame(rows, TURNS), SCHEMAS)
    found = [(r.conv_id, r.position, r.role, r.call_id, json.loads(r.message)["content"]) for r in found.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert format_chats(spark.createDataFrame([], TURNS), SCHEMAS).count() == 0
