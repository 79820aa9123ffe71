"""WARC archives: round trips, revisits, filters that spare payloads, archives from elsewhere."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import os

import pytest

from roomcast.context import fresh_path
from roomcast.llm import warc
from roomcast.llm.warc import Member, page_records, read_records, read_warc, write_warc

BIG = "<p>Straße</p>" * 100


def archive(records, zipped):
    """Records as other tools write them, without lengths in the gzip header."""
    out = b""
    for kind, body in records:
        one = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:x:{kind}>\r\nContent-Length: {len(body)}\r\n\r\n".encode()
        one += body + b"\r\n\r\n"
        out += gzip.compress(one) if zipped else one
    return out


def opened(data):
    return io.BufferedReader(io.BytesIO(data), 64)


@pytest.mark.parametrize("zipped", [False, True])
def test_archives_from_elsewhere(zipped):
    data = archive([("warcinfo", b"a: b\r\n"), ("resource", bytes(range(256)) * 300), ("metadata", b"")], zipped)
    rows = list(read_records(opened(data), zipped, {}))
    assert [(r["record_type"], len(r["payload"])) for r in rows] == [("warcinfo", 6), ("resource", 76800), ("metadata", 0)]
    wanted = {"record_type": frozenset(["metadata"])}
    assert [r["record_id"] for r in read_records(opened(data), zipped, wanted)] == ["<urn:x:metadata>"]
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(opened(archive([("resource", b"0123456789")], False)[:-12]), False, {}))


def test_filtered_payloads_are_not_inflated(monkeypatch):
    body = os.urandom(500_000)
    row = {"record_type": "response", "payload": body, "record_id": "<a>"}
    data = warc.gzip_member(warc.record_bytes(row)) * 3
    taken = []
    ended = Member.end
    monkeypatch.setattr(Member, "end", lambda self: taken.append(self.taken) or ended(self))
    assert list(read_records(opened(data), True, {"record_type": frozenset(["revisit"])})) == []
    assert len(taken) == 3 and max(taken) < 20_000
    assert [r["payload"] == body for r in read_records(opened(data), True, {})] == [True] * 3
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 3


def test_pages_round_trip(spark):
    rows = [
        (1, "http://a", BIG), (2, "http://b", BIG), (5, None, BIG), (3, "http://c\nX: y", "small"), (4, "u", "small"),
        (6, "u", None), (7, "u", ""), (8, "u", "x" * 3_000_000), (None, "u", BIG), (None, "u", "y" * 2000), (5, None, BIG),
    ]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    path = fresh_path(spark, "test-warc")
    write_warc(page_records(pages.repartition(3)), path)
    records = read_warc(spark, path)
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_length"], r["payload_digest"]) for r in records.collect()]

    def expected(page_id, html):
        data = (html or "").encode()
        revisit = html == BIG and page_id != 5
        return (
            None if page_id is None else f"<urn:page:{page_id}>", "revisit" if revisit else "response",
            "<urn:page:5>" if revisit else None, len(data), "sha1:" + hashlib.sha1(data).hexdigest(),
        )

    assert sorted(got, key=str) == sorted((expected(i, h) for i, _, h in rows), key=str)
    stored = read_warc(spark, path, record_type="response", record_id=["<urn:page:5>", "<urn:page:8>"])
    assert sorted(len(r["payload"]) for r in stored.collect()) == [len(BIG.encode())] * 2 + [3_000_000]
    assert {r["target_uri"] for r in records.where("record_id = '<urn:page:3>'").collect()} == {"http://c X: y"}


def test_loads_with_different_headers_combine(spark):
    path = fresh_path(spark, "test-warc")
    pages = spark.createDataFrame([(1, "a", BIG), (2, "b", BIG), (3, "c", None)], "page_id long, url string, html string")
    write_warc(page_records(pages), path)
    stored, revisits = (read_warc(spark, path, record_type=t) for t in ("response", "revisit"))
    both = stored.unionByName(revisits).collect()
    assert sorted((r["target_uri"], r["record_type"]) for r in both) == [("a", "revisit"), ("b", "response"), ("c", "response")]
    with pytest.raises(ValueError, match="host"):
        read_warc(spark, path, host="a")


def test_whole_job(spark, sf001):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    last = {data: i for i, data in sorted(pages.items())}
    expected = set()
    for i, data in pages.items():
        original = last[data] if len(data) >= 1000 and last[data] != i else None
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if original is not None else "response", original))
    rows = warc.run_warc(spark, sf001).collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected


def test_empty_table(spark):
    path = fresh_path(spark, "test-warc")
    write_warc(page_records(spark.createDataFrame([], "page_id long, url string, html string")), path)
    assert read_warc(spark, path).count() == 0


def test_stores_are_known_by_their_addresses():
    assert warc.store_address("s3a://bucket/key") == "s3://bucket/key" and warc.store_address("file:/a b") == "file:///a b"
    with pytest.raises(ValueError):
        warc.open_store("dbfs:/made/up")


def test_dates_are_universal_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stated = warc.page_records(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")).first().record_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    age = dt.datetime.now(dt.timezone.utc) - dt.datetime.fromisoformat(stated)
    assert abs(age.total_seconds()) < 600
