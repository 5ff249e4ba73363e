"""Write pages to WARC archives and read records back.

Archives are gzip files of plain WARC 1.1 text, written and read by Spark, so they can
be in any store that Spark reaches. A payload may itself contain what looks like a
record. The reader therefore takes every ``WARC/1.`` at the start of a paragraph as a
candidate, notes where its successor would have to begin, and keeps only candidates
that the chain from the start of the file reaches."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordhoard.sources.workspace import checkpointed

BREAK = "\r\n\r\n"
_RECORD = "file string, at bigint, next bigint, type string, id string, refers_to string, bytes bigint, digest string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: 8 digits for each 40 bits."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", records_per_file: int = 1024) -> None:
    """Write one record per row to a new folder `path`. Of the rows with equal payloads,
    that with the smallest key is a response with the payload; the others are revisits
    that refer to it. Null payloads count as empty, and a null key has no part in the
    choice unless all are null. Rows that repeat the smallest key are all responses."""
    body = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("html"), base32_sha1(body.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("key").alias("first"))
    rows = rows.join(first, "digest")
    own = F.col("key").eqNullSafe(F.col("first"))

    def urn(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(own, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), urn("key")),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "")),
        F.when(~own, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
        F.when(~own, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("html").cast("string")),
        F.lit("Content-Type: text/html; charset=UTF-8"),
        F.concat(F.lit("Content-Length: "), F.when(own, F.octet_length("html")).otherwise(0).cast("string")),
    )
    record = F.concat(header, F.lit(BREAK), F.when(own, F.col("html")).otherwise(""))
    rows.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


class _Candidate:
    """What may be a record: its header, and the payload as far as it has been read."""

    def __init__(self, file: str, at: int, header: bytes, payload: bool) -> None:
        fields = dict(line.partition(b":")[::2] for line in header.split(b"\r\n")[1:])
        self.fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, v in fields.items()}
        size = self.fields.get(b"content-length", "")
        self.size = self.need = int(size) if size.isascii() and size.isdigit() else -1
        self.file, self.at, self.next = file, at, at + len(header) + len(BREAK) + self.size + len(BREAK)
        self.hash, self.parts = hashlib.sha1(), [] if payload else None

    def feed(self, data: bytes) -> None:
        data = data[: self.need]
        self.need -= len(data)
        self.hash.update(data)
        if self.parts is not None:
            self.parts.append(data)

    def row(self) -> tuple:
        kind, digest = self.fields.get(b"warc-type"), base64.b32encode(self.hash.digest()).decode()
        size = self.size
        if kind == "revisit":
            digest = self.fields.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
            full = self.fields.get(b"x-payload-length", "")
            size = int(full) if full.isascii() and full.isdigit() else None
        payload = None if self.parts is None else b"".join(self.parts)
        return self.file, self.at, self.next, kind, self.fields.get(b"warc-record-id"), self.fields.get(b"warc-refers-to"), size, digest, payload


def _candidates(payload: bool):
    """Every candidate with its successor's offset. Only one that begins where the record
    before it ends has its payload read, so false records in a payload cost no more than
    their headers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at, due, record = None, 0, 0, None
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != file:
                    file, at, due, record = name, 0, 0, None
                piece = value + BREAK.encode()
                if record:
                    record.feed(piece)
                skip = 2 if value.startswith(b"\r\n") else 0  # the end of a payload that closes with a line break
                if value.startswith(b"WARC/1.", skip):
                    c = _Candidate(file, at + skip, value[skip:], payload)
                    if c.size >= 0 and c.at == due:
                        record, due = c, c.next
                    elif c.size >= 0:
                        rows.append((c.file, c.at, c.next, *[None] * 6))
                if record and not record.need:
                    rows.append(record.row())
                    record = None
                at += len(piece)
            names = [x.split()[0] for x in _RECORD.split(", ")]
            kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.binary()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _follow(links: pa.Table) -> pa.Table:
    """Pointer jumping over one file's links: each round marks what the marked records
    point to and doubles how far every pointer goes."""
    links = links.sort_by("at")
    at, following = links["at"].to_numpy(), links["next"].to_numpy()
    jump = np.searchsorted(at, following)
    end = len(at)
    jump = np.append(np.where(np.append(at, -1)[jump] == following, jump, end), end)
    reached = np.append(at == 0, False)
    while (jump < end).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return links.filter(pa.array(reached[:end])).select(["file", "at"])


def reachable(links: DataFrame) -> DataFrame:
    """``file, at`` of the records on the chain ``at -> next`` from offset 0 of each
    file. A task holds two numbers for each record of a file."""
    return links.select("file", "at", "next").groupBy("file").applyInArrow(_follow, "file string, at bigint")


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """``file, at, type, id, refers_to, bytes, digest, payload`` of every record of the
    gzip archives in a folder. Size and digest of a response are those of the payload
    as read; a revisit has those of the payload it refers to. The payload itself is
    returned only if asked for. Text that no chain from a file's start reaches is not
    a record."""
    texts = spark.read.option("lineSep", BREAK).text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    found = checkpointed(texts.mapInArrow(_candidates(payload), _RECORD))
    return found.join(reachable(found), ["file", "at"], "left_semi").drop("next")
