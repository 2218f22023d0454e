"""Web archive: exact round trip, one stored copy of each payload, readable WARC files."""

import base64
import datetime as dt
import gzip
import hashlib

import pytest

from fieldpay.llm import web_archive
from tests.llm.samples import write_tables

# Made-up pages: equal bodies, an empty and a missing one, repeated rows, odd characters.
PAGES = [(5, "http://a.example/5", "<p>x</p>"), (3, "http://a.example/3", "<p>x</p>"), (9, None, "<p>é\r\n\r\n😀</p>"), (4, "http://b.example/\r\nX: y", None),
         (6, "http://b.example/6", ""), (7, "http://b.example/7", "z" * 300000), (7, "http://b.example/7", "z" * 300000), (None, "u", "<p>x</p>")]


def test_records_come_back_as_they_were(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = web_archive.archived_pages(spark, write_tables(spark, str(tmp_path), pages=pages)).collect()
    first = {"<p>x</p>": 3, "": 4, "z" * 300000: 7, PAGES[2][2]: 9}
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.refers_to or 0) for r in rows)
    want, seen = [], set()
    for page_id, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0])):
        data = (html or "").encode()
        want.append((page_id or 0, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), first[html or ""] if data in seen else 0))
        seen.add(data)
    assert got == sorted(want)
    assert all((r.refers_to is None) == (r.record_type == "response") for r in rows)


def test_payloads_are_stored_once_and_damage_is_found(spark, tmp_path):
    path = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    stored = spark.read.parquet(f"{path}/payloads")
    assert stored.count() == 4
    records = web_archive.read_archive(spark, path)
    web_archive.export_records(records.coalesce(1), str(tmp_path / "warc"))
    data = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    n = 0
    while data:  # each record ends where its own length says
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        length = int(fields[b"Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        data, n = rest[length + 4:], n + 1
    assert n == len(PAGES)
    damaged = str(tmp_path / "damaged")
    stored.selectExpr("digest", "cast('other' as binary) as payload").write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{damaged}/records")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, damaged).collect()


def test_an_empty_table(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), pages=spark.createDataFrame([], "page_id long, url string, html string"))
    assert web_archive.archived_pages(spark, folder).count() == 0


def test_exported_files_read_back_to_equal_records(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é\r\n\r\nx</p>"), (2, "http://b.example/", "<p>é\r\n\r\nx</p>"), (3, None, None), (4, "u", "long " * 100_000), (5, "v", "\r\n\r\n")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    records = web_archive.read_archive(spark, str(tmp_path / "archive"))
    want = {(r.header, bytes(r.payload)) for r in records.collect()}
    web_archive.export_records(records.coalesce(2), str(tmp_path / "files"))
    (tmp_path / "packed").mkdir()
    for f in (tmp_path / "files").glob("part-*"):  # each record of a compressed file is a member of its own
        parts = f.read_bytes().split(b"\r\n\r\nWARC/1.")
        members = [gzip.compress((b"WARC/1." if i else b"") + p + (b"\r\n\r\n" if i < len(parts) - 1 else b"")) for i, p in enumerate(parts)]
        (tmp_path / "packed" / f"{f.stem}.warc.gz").write_bytes(b"".join(members))
    for folder in ("files", "packed"):
        rows = web_archive.read_warc(spark, str(tmp_path / folder)).collect()
        assert all(r.complete for r in rows) and len(rows) == len(pages)
        assert {(r.header, bytes(r.payload)) for r in rows} == want


def test_dates_are_utc_in_any_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "a"))
        header = web_archive.read_archive(spark, str(tmp_path / "a")).first().header
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = dt.datetime.strptime(header.split("WARC-Date: ")[1][:20], "%Y-%m-%dT%H:%M:%SZ")
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - written) < dt.timedelta(minutes=10)
