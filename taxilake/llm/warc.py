"""Writes pages as WARC archives and makes such archives seekable.

Many archives are one gzip stream, so reading one record means inflating all
before it.  The normaliser inflates a stream once, rewrites every record as a
gzip member of its own, and writes an index of the members' offsets beside it.
Programs that read the old file read the new one just as well.

Tasks write files under names of their own and report them; only reported
files are read on.  A task that runs again after a lost executor leaves an
unreported file behind, never a double or half record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.staging import open_storage, shared_uri, staged
from taxilake.session import fresh_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, index string, records long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string,"
           " record_type string, refers_to long, payload binary")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {target}"] if url is not None else []),
            f"WARC-Payload-Digest: sha1:{digest(payload)}",
            *([f"WARC-Refers-To: {_name(first)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def inflated(source: BinaryIO, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    unzip, partial = zlib.decompressobj(31), False
    while data := source.read(size):
        while data:
            yield unzip.decompress(data, 16 * size)
            partial = not unzip.eof
            data = unzip.unconsumed_tail if partial else unzip.unused_data
            if not partial:
                unzip = zlib.decompressobj(31)
    if partial:
        yield unzip.flush()
        if not unzip.eof:
            raise ValueError("the archive is cut off")


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Whole WARC records of a content stream, one in memory at a time."""
    pieces, held = iter(pieces), bytearray()

    def more() -> None:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("the archive ends inside a record")
        held.extend(piece)

    for piece in pieces:
        held.extend(piece)
        while held:
            while (end := held.find(b"\r\n\r\n")) < 0:
                more()
            size = end + 8 + int(_fields(bytes(held[:end]))["content-length"])
            while len(held) < size:
                more()
            yield bytes(held[:size])
            del held[:size]


def _writer(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        path, count, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first", "revisit"))):
                if out is None:
                    raw = files.open_output_stream(f"{root}/{path.rpartition('/')[2]}", compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
                page, url, html, first, revisit = (v.as_py() for v in row)
                out.write(record(page, url, (html or "").encode(), first, revisit, date))
                count += 1
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "index": pa.array([None], pa.string()),
                                              "records": [count]})
    return run


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, *,
                   least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page, and return the files written.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one
    with the smallest ``page_id`` is stored; the others' records refer to it.
    ``html`` is the payload, in UTF-8; a null one is empty.  Pages without an
    id are always stored in full.  Rows that share an id are judged by their own
    payloads; those equal to the stored page's in id and payload are stored, too.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.where(F.octet_length(payload) >= least_revisit_bytes).select(
        "page_id", F.sha1(payload).alias("sha1"))
    firsts = known.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copies = staged(spark, known.join(firsts.where("n > 1"), "sha1").where("page_id != first")
                    .select(F.col("page_id").alias("copy"), "sha1", "first").distinct(), "page-copies")
    marked = pages.join(copies, (F.col("page_id") == F.col("copy")) & (F.sha1(payload) == F.col("sha1")), "left").withColumn(
        "revisit", F.col("first").isNotNull())
    uri = shared_uri(spark, folder)
    spark._jvm.org.apache.hadoop.fs.Path(uri).getFileSystem(
        spark._jsc.hadoopConfiguration()).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(uri))
    return staged(spark, marked.mapInArrow(_writer(uri, date), FILES), "archive-files")


def _normalised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column("path").to_pylist():
            target = f"{source.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.seekable.warc.gz"
            files, path = open_storage(target)
            offset, count = 0, 0
            with (files.open_input_stream(open_storage(source)[1], compression=None) as old,
                  files.open_output_stream(path, compression=None) as new,
                  files.open_output_stream(f"{path}.index", compression=None) as index):
                for entry in split_records(inflated(old)):
                    member = gzip.compress(entry, 6, mtime=0)
                    new.write(member)
                    name = _fields(entry[:entry.index(b"\r\n\r\n")])["warc-record-id"]
                    index.write(json.dumps({"record": name, "offset": offset, "length": len(member)})
                                .encode() + b"\n")
                    offset, count = offset + len(member), count + 1
            yield pa.RecordBatch.from_pydict(
                {"path": [target], "index": [f"{target}.index"], "records": [count]})


def _one_file_a_task(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()), "path")


def normalise_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Rewrite gzip archives record by record, each with an index beside it.

    ``files`` lists archives by ``path``; the same columns return for the new
    files, with ``index`` filled.  An index has a JSON line for each record:
    its id, and the offset and length of its gzip member.
    """
    return staged(spark, _one_file_a_task(files).mapInArrow(_normalised, FILES), "archive-files")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source, index in zip(*(batch.column(c).to_pylist() for c in ("path", "index"))):
            files, path = open_storage(source)
            with (files.open_input_file(path) as archive,
                  files.open_input_stream(open_storage(index)[1], compression=None) as lines):
                rows, held = [], 0
                for line in lines.read().splitlines():
                    place = json.loads(line)
                    archive.seek(place["offset"])
                    entry = gzip.decompress(archive.read(place["length"]))
                    rows.append(parsed(entry))
                    held += len(entry)
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)


def parsed(entry: bytes) -> tuple:
    """The RECORDS columns of one record; a response's digest is taken anew."""
    end = entry.index(b"\r\n\r\n")
    head, block = _fields(entry[:end]), entry[end + 4:-4]
    cut = block.index(b"\r\n\r\n")
    page, first = (int(name[0]) if (name := re.findall(r"(?<=:)-?\d+(?=>)", head.get(field, ""))) else None
                   for field in ("warc-record-id", "warc-refers-to"))
    response = head["warc-type"] == "response"
    payload = block[cut + 4:] if response else None
    said = head["warc-payload-digest"].removeprefix("sha1:")
    if response and digest(payload) != said:
        raise ValueError(f"record {head['warc-record-id']} is damaged")
    return (page, head.get("warc-target-uri"), int(_fields(block[:cut])["content-length"]), said,
            head["warc-type"], first, payload)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [part.split()[0] for part in RECORDS.split(", ")])


def read_archives(files: DataFrame) -> DataFrame:
    """The records of normalised archives, found through their indexes.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload), ``record_type``, ``refers_to`` and ``payload`` (null
    for revisits).  A damaged payload is an error.
    """
    return _one_file_a_task(files).mapInArrow(_read, RECORDS)


def archived(spark: SparkSession, pages: DataFrame, folder: str | None = None, **settings) -> DataFrame:
    """Write pages to archives, make these seekable, and read the records back."""
    folder = folder or fresh_dir(spark, "warc")
    return read_archives(normalise_archives(spark, write_archives(spark, pages, folder, **settings)))
