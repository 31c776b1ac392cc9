"""Pages written as WARC records and read back, against the rows they were made from."""

from __future__ import annotations

import glob
import gzip
import hashlib
from base64 import b32encode

import pytest

from churnscope.llm import web_archive as W

PAGES = "page_id long, url string, html string, digest string, length int"


@pytest.fixture
def rows():
    """Made-up pages: repeated ones, empty ones, odd addresses and a very long one."""
    texts = ["<p>one</p>", "<p>two\r\n\r\nContent-Length: 3</p>", "", None, "<p>é</p>", "<p>one</p>", "<p>one</p>", "x" * 3_000_000]
    urls = ["http://a.example/", None, "", "http://b.example/a b\nWARC-Type: other", "http://c.example/ü"]
    pages = [(i, urls[i % 5], texts[i % 8], "clash", 1) for i in range(60)]
    return [*pages, ((1 << 60) + 1, "http://d.example/", "<p>large id</p>", None, None), (None, None, "<p>no id</p>", None, None),
            (None, None, "<p>one</p>", None, None)]


def expected(rows, least=0):
    payloads = [(i, (html or "").encode()) for i, _, html, *_ in rows]
    originals = {}
    for i, payload in payloads:
        if i is not None and len(payload) >= least:
            originals[payload] = max(i, originals.get(payload, -1))
    out = []
    for i, payload in payloads:
        original = originals.get(payload, i)
        out.append((i, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == original else "revisit",
                    None if i == original else original))
    return sorted(out, key=str)


def test_round_trip(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    for least in (0, 6):
        folder = f"{tmp_path}/{least}"
        index = W.write_archives(pages, folder, least)
        records = W.read_records(index, folder).collect()
        assert sorted((tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
                       for r in records), key=str) == expected(rows, least)
        html = {i: text for i, _, text, *_ in rows}
        assert all(r.payload is None if r.record_type == "revisit" else r.page_id is None or r.payload == (html[r.page_id] or "").encode()
                   for r in records)


def test_selected_records_are_fetched_by_their_ranges(spark, rows, tmp_path):
    index = W.write_archives(spark.createDataFrame(rows, PAGES).coalesce(2), str(tmp_path))
    wanted = {3, 4, 17, 58}
    got = W.read_records(index.where(index.page_id.isin(*wanted)), str(tmp_path)).collect()
    assert {r.page_id for r in got} == wanted
    for r in index.collect():
        with open(f"{tmp_path}/{r.archive}", "rb") as file:
            file.seek(r.offset)
            assert gzip.decompress(file.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_archives_are_plain_gzip_files_of_whole_records(spark, rows, tmp_path):
    W.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path))
    (path,) = glob.glob(f"{tmp_path}/*.warc.gz")
    with gzip.open(path) as file:
        count = 0
        while line := file.readline():
            assert line == b"WARC/1.1\r\n"
            fields = dict(field.decode().rstrip("\r\n").split(": ", 1) for field in iter(file.readline, b"\r\n"))
            file.read(int(fields["Content-Length"]))
            assert file.read(4) == b"\r\n\r\n"
            count += 1
    assert count == len(rows)


def test_neighbours_share_a_read():
    near, far = ("a", 0, 10), ("a", 20 + W.GAP_BYTES, 5)
    assert list(W._reads([near, ("a", 10, 5), far, ("b", 0, W.READ_BYTES * 2), ("b", W.READ_BYTES * 2, 1)])) == [
        [near, ("a", 10, 5)], [far], [("b", 0, W.READ_BYTES * 2)], [("b", W.READ_BYTES * 2, 1)]]


def test_damage_is_noticed_and_empty_tables_work(spark, tmp_path):
    data = W.record(W.uuid.uuid4(), "2026-01-01T00:00:00Z", 1, None, b"abc", b32encode(hashlib.sha1(b"abd").digest()).decode(), None)
    with pytest.raises(ValueError, match="page 1"):
        W.parse(data)
    index = W.write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert W.read_records(index, str(tmp_path)).count() == 0
