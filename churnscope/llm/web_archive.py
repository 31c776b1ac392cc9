"""Web pages as WARC archives with an index, read back by byte ranges.

Every task writes its pages to an archive of its own, each record compressed by
itself, and returns one index row per record: archive, offset, length, address and
digest.  A page whose content another one also has becomes a short revisit record
that names it.

Readers start from the index.  The wanted records are sorted by archive and offset
and dealt out in ranges, and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.files import shared_address
from churnscope.operators.joins import checked_small
from churnscope.session import work_dir
from churnscope.sources.tables import read_table

GAP_BYTES = 1 << 18  # neighbours at most this far apart are fetched together
READ_BYTES = 1 << 23
TASK_BYTES = 1 << 28
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long, page_id long, url string, digest string"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _fields(pairs: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs.items() if value is not None).encode()


def _record_id(archive_run: uuid.UUID, page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(archive_run, str(page_id))}>"


def record(run: uuid.UUID, date: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without it."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = http if revisit else http + payload
    return b"WARC/1.1\r\n" + _fields({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(run, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(run, refers_to) if revisit else None,
        "Page-ID": page_id,
        "Page-Refers-To": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``_RECORDS`` from one uncompressed record; a damaged payload raises ``ValueError``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?m)^Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id, refers_to = (int(fields[name]) if name in fields else None for name in ("Page-ID", "Page-Refers-To"))
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, size, digest, payload


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add each page's content ``digest`` and, where it repeats another page's content, that page as ``refers_to``.

    Of pages with equal content of at least ``least_bytes`` bytes, the one with the
    largest page_id is the original.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", content.alias("payload"), F.sha1(content).alias("digest"))
    repeated = (pages.where(F.length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                .where("n > 1 and original is not null").select("digest", "original"))
    return (pages.join(checked_small(repeated), "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def _written(folder: str, run_id: str, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        archive = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            index = []
            columns = [batch.column(name) for name in ("page_id", "url", "payload", "digest", "refers_to")]
            for page_id, url, payload, sha1, original in zip(*columns, strict=True):
                page_id, url, payload, original = page_id.as_py(), url.as_py(), payload.as_py(), original.as_py()
                digest = b32encode(bytes.fromhex(sha1.as_py())).decode()
                data = gzip.compress(record(uuid.UUID(run_id), date, page_id, url, payload, digest, original), level, mtime=0)
                if out is None:
                    out = system.open_output_stream(f"{root}/{archive}", compression=None)
                out.write(data)
                index.append((archive, offset, len(data), page_id, url, digest))
                offset += len(data)
            if index:
                yield _batch(index, _INDEX)
        if out is not None:
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 6) -> DataFrame:
    """Write the pages (page_id, url, html) below ``folder`` and return the index of their records.

    The index is stored in ``folder/index``: archive, offset, length, page_id, url
    and digest.  A null html is an empty page.  A null url leaves its field out.
    Rows that repeat a page_id are written each; those with the original's id are
    all responses, as is a page without an id unless its content has an original.
    An archive that a lost task left behind isn't in the index.  Other columns are
    not read.
    """
    spark = pages.sparkSession
    address = shared_address(spark, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = with_originals(pages, least_bytes).mapInArrow(_written(address, str(uuid.uuid4()), date, level), _INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _reads(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of places (archive, offset, length), sorted, that one read fetches each."""
    part: list[tuple[str, int, int]] = []
    for archive, offset, length in places:
        if part and (archive != part[0][0] or offset > sum(part[-1][1:]) + GAP_BYTES or offset + length > part[0][1] + READ_BYTES):
            yield part
            part = []
        part.append((archive, offset, length))
    if part:
        yield part


def _fetched(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        opened = file = None
        for batch in batches:
            places = zip(*[batch.column(name).to_pylist() for name in ("archive", "offset", "length")], strict=True)
            for part in _reads(list(places)):
                archive, begin, _ = part[0]
                if archive != opened:
                    opened, file = archive, system.open_input_file(f"{root}/{archive}")
                file.seek(begin)
                data = file.read(sum(part[-1][1:]) - begin)
                yield _batch([parse(gzip.decompress(data[at - begin:at - begin + size])) for _, at, size in part], _RECORDS)
    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of any selection of index rows from the archives below ``folder``.

    Returns page_id, url, record_type, refers_to, and size, digest and bytes of the
    payload.  Size and digest of a revisit are those of the full payload, which
    only the page it refers to holds.  Payloads are checked against their digests.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("length")).first()[0] or 0
    # Two tasks for each core while these have a megabyte to read; no task with much more than TASK_BYTES.
    tasks = max(1, min(size >> 20, 2 * spark.sparkContext.defaultParallelism), size // TASK_BYTES)
    ranges = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(_fetched(shared_address(spark, folder)), _RECORDS)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and read every record back: size, digest, kind and original of each."""
    folder = work_dir(spark, "web-archive")
    index = write_archives(read_table(spark, base, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
