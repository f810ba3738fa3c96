"""Web pages as WARC archives: writing with repeated payloads stored once, and reading back.

Writing: every task writes the records of its rows as one archive file through Spark's own
text writer, so any file system Spark knows will do and a lost task's file never shows.
Pages whose payload another page already has become `revisit` records without a body.

Reading: a page may itself contain text that looks like the start of a record. Tasks read
ranges of the files, cut at everything that could be a start, and name for each part the offset
where its successor would begin. From these numbers alone, pointer jumping from the start of
each file keeps the starts that the chain of records reaches. The parts are written once under
their place in the file, so an archive may have any size, and it does not matter how Spark would
cut the files on another reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.llm.joins import measured_side
from cardsight.session import run_folder

MAGIC = b"WARC/1.1\r\n"
#: Files are read in the parts between these; every record but a file's first has one before it.
CUT = b"\n" + MAGIC
#: Shorter payloads are stored again each time: a revisit record would not be smaller.
MIN_REVISIT_BYTES = 100

RECORD_TYPE = ("file string, offset long, record_id string, target_uri string, record_type string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary")
_ARROW_RECORD = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("target_uri", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload", pa.binary())])


#: The parts of a range of a file in order: how many bytes of the range lie before one, and the
#: length of the record that seems to begin with it, or -1.
_PART_TYPE = "file string, size long, range long, n long, before long, bytes long, record_bytes long, part binary"
_ARROW_PART = pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("size", "range", "n", "before", "bytes", "record_bytes")), ("part", pa.binary())])
#: With n = -1 the offset of a range's first part; else a part that is no record by itself, and the offset of the record it belongs to.
_PLACE_TYPE = "file string, range long, n long, offset long"
_ARROW_PLACE = pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("range", "n", "offset"))])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record per page into new archive files in the folder `path`.

    The record id is `urn:page:<key>`; `key` must be unique and not null. A null payload
    counts as empty, a null url leaves its field out. Of equal payloads of at least
    MIN_REVISIT_BYTES the page with the smallest key carries the body."""
    body = F.coalesce(F.col(html), F.lit(""))
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"),
                        F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    # A partial aggregate first, so a page copied a million times is a few rows when it moves.
    repeated = (page.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    page = page.join(measured_side(repeated), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("key"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "key", F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", _one_line(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(F.lit(MAGIC.decode()), head, F.lit("\r\n\r\n"), block, F.lit("\r\n"))
    page.select(record).write.option("lineSep", "\r\n").text(path)


def _one_line(url: Column) -> Column:
    """White space in a url in its escaped form, as a header field is one line."""
    for char in " \r\n\t":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder `path`, one row each, as RECORD_TYPE.

    The payload is the body behind the HTTP header, null for a revisit; `payload_bytes` is
    the full payload's length also there. Fields a record lacks are null. A file that does
    not begin with a record, or breaks off within one, raises an error."""
    meta = lambda name: F.col(f"_metadata.{name}")
    folder = f"{run_folder(spark, 'warc_parts')}/parts"
    (spark.read.option("lineSep", CUT.decode()).text(path)
     .select(meta("file_path").alias("file"), meta("file_size").alias("size"), meta("file_block_start").alias("range"), F.col("value").cast("binary").alias("part"))
     .mapInArrow(_measured_parts, _PART_TYPE).write.option("compression", "zstd").parquet(folder))
    parts = spark.read.schema(_PART_TYPE).parquet(folder)
    places = parts.drop("part").groupBy("file").applyInArrow(_follow, _PLACE_TYPE).checkpoint()
    first = places.where("n < 0").select("file", "range", F.col("offset").alias("first"))
    owned = places.where("n >= 0").withColumnRenamed("offset", "owner")
    placed = parts.join(measured_side(first), ["file", "range"]).join(measured_side(owned), ["file", "range", "n"], "left").select(
        "file", "owner", (F.col("first") + F.col("before")).alias("at"), "part")
    records = placed.where("owner is null").mapInArrow(_whole_records, RECORD_TYPE)
    if owned.isEmpty():
        return records
    pieces = placed.where("owner is not null")
    return records.unionByName(pieces.groupBy("file", "owner").applyInArrow(_joined_record, RECORD_TYPE))


def _measured_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every part with its number and place in its range, as the text reader gives them in order."""
    def rows() -> Iterator[dict]:
        last, n, before = None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                this = row["file"], row["range"]
                if this != last:
                    last, n, before = this, 0, 0
                begin = b"" if row["range"] == n == 0 else MAGIC
                # Bytes count from the magic, which the cut took, except in a file's first part.
                row |= {"n": n, "before": before - (len(MAGIC) if row["range"] == 0 < n else 0), "bytes": len(row["part"])}
                row["part"] = begin + row["part"]
                # The cut behind a part took the last byte of its record.
                row["record_bytes"] = _end(row["part"] + CUT[:1]) if row["part"].startswith(MAGIC) else -1
                yield row
                n, before = n + 1, before + row["bytes"] + len(CUT)
    return _batches(rows(), "part", _ARROW_PART)


def _follow(links: pa.Table) -> pa.Table:
    """Where the ranges of one file begin, and which parts in them are not a record each."""
    links = links.sort_by([("range", "ascending"), ("n", "ascending")])
    size, start, length = links["size"][0].as_py(), links["range"].to_numpy(), links["record_bytes"].to_numpy()
    begin = np.cumsum(links["bytes"].to_numpy() + len(CUT)) - links["bytes"].to_numpy() - len(CUT)
    at = np.append(0, begin[1:] - len(MAGIC))
    reached = reached_records(at, np.where(length < 0, -1, at + length), size)
    record = np.cumsum(reached) - 1
    shared = np.flatnonzero(np.bincount(record)[record] > 1)
    new = np.flatnonzero(np.append(True, np.diff(start) != 0))
    columns = [np.append(start[new], start[shared]), np.append(np.full(len(new), -1), links["n"].to_numpy()[shared]),
               np.append(np.where(begin[new] > 0, begin[new] - len(MAGIC), 0), at[reached][record[shared]])]
    return pa.table([pa.array([links["file"][0].as_py()] * len(columns[0]), pa.string()), *map(pa.array, columns)], schema=_ARROW_PLACE)


def reached_records(at: np.ndarray, successor: np.ndarray, size: int) -> np.ndarray:
    """Which of the ascending offsets `at` the chain of successors reaches from the file's start."""
    # Candidate i jumps to the candidate that begins where it ends; the end of the file (and,
    # for look-alikes, nowhere) is one more node, which leads to itself.
    n = len(at)
    jump = np.append(np.searchsorted(at, successor), n)
    jump[:n][np.append(at, -1)[jump[:n]] != successor] = n
    reached = np.zeros(n + 1, bool)
    reached[0] = True
    while True:  # each step doubles the distance jumped, so log2 of the records are enough
        further = reached.copy()
        further[jump[reached]] = True
        if (further == reached).all() and (jump == n).all():
            break
        reached, jump = further, jump[jump]
    if successor[reached[:n]][-1] != size:
        raise ValueError("an archive is damaged: its records do not lead from its start to its end")
    return reached[:n]


def _batches(rows: Iterator[dict], content: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 200 + len(row[content] or b"")
        if size > 1 << 24:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, size = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ({"file": row["file"], "offset": row["at"], **_record(row["part"] + CUT[:1])} for batch in batches for row in batch.to_pylist())
    return _batches(rows, "payload", _ARROW_RECORD)


def _joined_record(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("at")
    data = CUT[:1].join(pieces["part"].to_pylist()) + CUT[:1]
    return pa.Table.from_pylist([{"file": pieces["file"][0].as_py(), "offset": pieces["owner"][0].as_py(), **_record(data)}], _ARROW_RECORD)


def _end(data: bytes) -> int:
    """The length of the record that seems to begin `data`, or -1."""
    head = re.compile(rb"(?:[^\r\n]+\r\n)+\r\n").match(data)
    length = head and re.search(rb"\r\nContent-Length: *(\d{1,18})\r\n", head[0], re.I)
    return head.end() + int(length[1]) + 4 if length else -1


def _record(data: bytes) -> dict:
    head, end = re.compile(rb"(?:[^\r\n]+\r\n)+\r\n").match(data), _end(data)
    block = data[head.end():end - 4]
    field = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head[0].decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = block.partition(b"\r\n\r\n")
    full = re.search(rb"\r\nContent-Length: *(\d+)", http, re.I)
    revisit = field.get("warc-type") == "revisit"
    return {"record_id": field.get("warc-record-id", "").strip("<>") or None, "target_uri": field.get("warc-target-uri"),
            "record_type": field.get("warc-type"), "refers_to": field.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": field.get("warc-payload-digest"),
            "payload_bytes": int(full[1]) if revisit and full else len(payload), "payload": None if revisit else payload}
