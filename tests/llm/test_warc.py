"""WARC archives: pages written and read back, with payloads that imitate records."""

import hashlib
from pathlib import Path

import pytest

from cardsight.llm.warc import read_archives, write_archives

# Made-up payloads that contain what looks like the start of a record.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_round_trip_with_repeats_and_imitations(spark, scratch):
    html = [None, "", "short", "short", "long é " * 50, "long é " * 50, "long é " * 50, FAKE * 3, FAKE * 3, "x" * 200 + FAKE, "WARC/1.1\r\n", "\r\n\r\n"]
    rows = [(i, None if i == 3 else f"http://example.com/{i} a\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, f"{scratch}/warc")
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert sorted(got) == list(range(len(html)))
    first = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        original = first.setdefault(h, i) if len(data) >= 100 else i
        assert got[i].payload_bytes == len(data) and got[i].payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert got[i].record_type == ("response" if original == i else "revisit")
        assert got[i].refers_to == (None if original == i else f"urn:page:{original}")
        assert got[i].payload == (data if original == i else None)
    assert got[3].target_uri is None and got[1].target_uri == "http://example.com/1%20a%0A"
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []


def test_archive_beyond_the_size_of_one_value(spark, scratch):
    rows = [(i, f"http://example.com/{i}", f"{i} é\r\n{FAKE * (i % 3)}" + "y" * (i * 37 % 400)) for i in range(60)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    small = {"spark.sql.sources.binaryFile.maxLength": "1000", "spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        got = {r.record_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {k: r.payload.decode() for k, r in got.items()} == {f"urn:page:{i}": h for i, _, h in rows}
    [file] = Path(f"{scratch}/warc").glob("part-*")
    data = file.read_bytes()
    assert all(data[r.offset:].startswith(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <" + k.encode()) for k, r in got.items())


def test_damaged_archive_is_an_error(spark, scratch):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    file = Path(scratch, "whole")
    file.write_bytes(record * 40)
    assert sorted(r.offset for r in read_archives(spark, str(file)).collect()) == [i * len(record) for i in range(40)]
    for i, damaged in enumerate((record[:-1], b"x" + record, record + b"x", record.replace(b"3", b"4"), record + b"WARC/1.1\r\n")):
        file = Path(scratch, f"damaged{i}")
        file.write_bytes(damaged)
        with pytest.raises(Exception, match="an archive is damaged"):
            read_archives(spark, str(file)).collect()


def test_files_cut_elsewhere_between_building_and_reading_the_result(spark, scratch):
    rows = [(i, f"http://example.com/{i}", f"{i} " + FAKE * (i % 3) + "y" * (i * 37 % 400)) for i in range(300)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/warc")
    cuts = [{"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.leafNodeDefaultParallelism": "6"},
            {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.leafNodeDefaultParallelism": "2"}]
    before = {name: spark.conf.get(name, None) for name in cuts[0]}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        for name, value in cuts[0].items():
            spark.conf.set(name, value)
        records = read_archives(spark, f"{scratch}/warc")
        for name, value in cuts[1].items():
            spark.conf.set(name, value)
        assert sorted(int(r.record_id.split(":")[-1]) for r in records.collect()) == list(range(300))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
