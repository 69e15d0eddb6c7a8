"""Web archives with an index, and reads of selected records by byte range.

Pages are written as WARC 1.1 files of separately compressed records. The
index comes first in every later use: it has file, offset, length, URL and
payload digest of each record. A reader selects index rows, sorts them by place, joins
neighbouring byte ranges into one read each and parses only those.

Each writing task makes a file with a name of its own and returns its index
rows. A task that is lost and run again leaves a file that no index row names.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize, work_dir

INDEX = (
    "page_id long, url string, payload_digest string, record_type string, refers_to long, "
    "file string, offset long, length long"
)
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = [x.split()[0] for x in INDEX.split(", ")]


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that only names the record with its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[str, bytes]:
    """Type and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    payload = rest[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")[2]
    return fields[b"WARC-Type"].decode(), payload


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder`` and return their index.

    Of the pages with the same payload of at least ``least_revisit`` bytes, the one with the
    smallest id is a response and the others are revisits of it. A null html is an
    empty payload. Rows with a null id are responses, and different pages with one id are judged one by one.
    """
    digest, size = F.sha2(F.coalesce("html", F.lit("")), 256), F.octet_length(F.coalesce("html", F.lit("")))
    pages = pages.select("page_id", "url", "html").withColumn("payload_digest", digest)
    long = pages.where(size >= least_revisit).select("page_id", "payload_digest")
    firsts = long.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = long.join(firsts.where("refers_to < last"), "payload_digest").where("page_id > refers_to")
    # An id can come with several pages, so the payload decides as well.
    pages = pages.join(revisits.distinct().select("page_id", "payload_digest", "refers_to"), ["page_id", "payload_digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for x in batch.to_pylist():
                    if out is None:
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = (x["html"] or "").encode()
                    kind = "response" if x["refers_to"] is None else "revisit"
                    data = gzip.compress(
                        record(x["page_id"], x["url"], payload, x["payload_digest"], x["refers_to"], date), 6, mtime=0
                    )
                    out.write(data)
                    place = {"record_type": kind, "file": f"{folder}/{name}", "offset": offset, "length": len(data)}
                    rows.append(x | place)
                    offset += len(data)
                if rows:
                    yield pa.RecordBatch.from_pylist([{c: r[c] for c in _COLUMNS} for r in rows], _schema())
        finally:
            if out is not None:
                out.close()

    return materialize(pages.mapInArrow(write, INDEX), "warc-index")


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(n, kinds[k]) for n, k in (x.split() for x in INDEX.split(", "))])


def read_records(selected: DataFrame, gap: int = 64 << 10, most: int = 8 << 20, task_bytes: int = 64 << 20) -> DataFrame:
    """Records of the ``selected`` index rows, as page_id, url, record_type, refers_to, payload_digest and payload.

    Ranges of one file that lie within ``gap`` bytes are read together, up to
    ``most`` bytes at once. Each task reads about ``task_bytes``, or less if there are idle cores. A revisit has an empty payload: its page's content is that of ``refers_to`` with the same digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(run: list[dict]) -> pa.RecordBatch:
            store, path = _opened(run[0]["file"])
            with store.open_input_file(path) as source:
                start = run[0]["offset"]
                data = source.read_at(max(r["offset"] + r["length"] for r in run) - start, start)
            found = [parsed(gzip.decompress(data[r["offset"] - start :][: r["length"]])) for r in run]
            return pa.RecordBatch.from_pydict(
                {
                    "page_id": pa.array([r["page_id"] for r in run], pa.int64()),
                    "url": pa.array([r["url"] for r in run], pa.string()),
                    "record_type": pa.array([kind for kind, _ in found], pa.string()),
                    "refers_to": pa.array([r["refers_to"] for r in run], pa.int64()),
                    "payload_digest": pa.array([r["payload_digest"] for r in run], pa.string()),
                    "payload": pa.array([payload for _, payload in found], pa.binary()),
                }
            )

        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                end = run and run[-1]["offset"] + run[-1]["length"]
                if run and (
                    row["file"] != run[0]["file"]
                    or row["offset"] > end + gap
                    or row["offset"] + row["length"] - run[0]["offset"] > most
                ):
                    yield emit(run)
                    run = []
                run.append(row)
        if run:
            yield emit(run)

    # Index rows are tiny, so the number of tasks follows the bytes that they stand for.
    size = selected.agg(F.sum("length")).first()[0] or 0
    cores = selected.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-size // task_bytes), min(cores, size // (1 << 20)))
    part = F.floor(F.col("offset") / F.lit(min(most, max(1, size // (4 * tasks)))))
    return selected.repartition(tasks, "file", part).sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, read every record back and describe each page's payload as found in the archives."""
    folder = folder or f"{work_dir(spark)}/marketlens/archives/{uuid.uuid4().hex}"
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    found = read_records(index).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
    )
    found = materialize(found, "warc-payloads")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = found.where("record_type = 'response'").select(columns)
    # Only revisits look for another record's payload, so that responses don't meet on a null key.
    full = responses.groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes")
    return responses.unionByName(revisits.join(full, ["refers_to", "payload_digest"], "left").select(columns))
