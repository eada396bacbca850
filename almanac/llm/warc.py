"""Web pages as WARC archives, read back through an index by byte range.

Writing gives the archive files and an index with one row per record: file, offset, length, URL and
digest. Every record is a gzip member of its own, so it can be read without the rest of its
file. Readers choose index rows first, by any condition; these are sorted by file and offset, and
neighbouring ranges are read with one request.

A page whose payload another page already has is written as a ``revisit`` that names the other.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tables import read
from almanac.session import new_work_folder

SMALLEST_REVISIT = 100
FILE_BYTES = 1 << 30
#: Ranges that are at most this far apart are read together, up to this much at once.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
TASK_BYTES = 1 << 24
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string, refers_to long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_CONTROL = re.compile("[\x00-\x20\x7f]")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, named as Spark names it."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)


def _id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed. With ``refers_to`` it is a revisit, without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += html
    else:
        fields |= {"WARC-Refers-To": _id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    head = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 5, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> tuple:
    """A record's page_id, URL, type, the page_id it refers to, size and digest of the page's
    payload, and the payload itself (None for a revisit)."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    known = _number(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], _number(fields.get("warc-refers-to"))
    if fields["warc-type"] == "revisit":
        return *known, int(_fields(http)["content-length"]), fields["warc-payload-digest"].partition(":")[2], None
    return *known, len(payload), sha256(payload).hexdigest(), payload


def _write(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None or offset >= file_bytes:
                        if out is not None:
                            out.close()
                        # A task that runs again writes files of its own; no index names the old ones.
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        system.create_dir(path)
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    refers_to = page["refers_to"]
                    member = record(page["page_id"], page["url"], page["payload"], page["digest"], refers_to, date)
                    out.write(member)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((name, offset, len(member), page["page_id"], page["url"], page["digest"], kind, refers_to))
                    offset += len(member)
                names = [field.split()[0] for field in _INDEX.split(", ")]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=_arrow(_INDEX))
        finally:
            if out is not None:
                out.close()

    return write


def _arrow(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def write_archives(pages: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url and html; other columns are not read)
    to WARC files in ``{folder}/archives``, and return their index, kept in ``{folder}/index``.

    Null html is an empty payload. Of pages with equal payloads of ``SMALLEST_REVISIT`` bytes or more, the one
    with the smallest page_id is a response and the others refer to it; rows that repeat that page_id are
    responses, too. Pages without a page_id refer to one that has one. An empty table gives no file.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= SMALLEST_REVISIT)
    copied = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copied.select("digest", "first").write.parquet(f"{folder}/copied")
    # Few payloads have copies. Spark broadcasts their digests if they are small, and else splits skewed ones.
    rows = pages.join(spark.read.parquet(f"{folder}/copied"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = rows.select("page_id", "url", "payload", "digest", refers_to)
    rows.mapInArrow(_write(f"{folder}/archives", date, file_bytes), _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs (first, last + 1) of records to read together."""
    first = 0
    for i in range(1, len(offsets) + 1):
        end = offsets[i - 1] + lengths[i - 1]
        if i == len(offsets) or not 0 <= offsets[i] - end <= GAP_BYTES or offsets[i] + lengths[i] - offsets[first] > READ_BYTES:
            yield first, i
            first = i


def _read(folder: str):
    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, file = None, None
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            edges = [i for i in range(len(files)) if i == 0 or files[i] != files[i - 1]]
            for a, b in zip(edges, [*edges[1:], len(files)], strict=True):
                if files[a] != name:
                    name, file = files[a], system.open_input_file(f"{path}/{files[a]}")
                for i, j in _ranges(offsets[a:b], lengths[a:b]):
                    start = offsets[a + i]
                    data = file.read_at(offsets[a + j - 1] + lengths[a + j - 1] - start, start)
                    found = [parse_record(data[offsets[k] - start : offsets[k] - start + lengths[k]]) for k in range(a + i, a + j)]
                    schema = _arrow(_RECORDS)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    return read_ranges


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index``, all or part of what :func:`write_archives` returned for ``folder``, lists:
    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``. Revisits have the size
    and digest of the page's payload, but not the payload."""
    place = ["file", "offset"]
    size = index.agg(F.sum("length")).first()[0] or 0
    chosen = index.select(*place, "length").repartitionByRange(1 + size // TASK_BYTES, *place).sortWithinPartitions(*place)
    return chosen.mapInArrow(_read(f"{folder}/archives"), _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    folder = new_work_folder(spark, "warc")
    index = write_archives(read(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
