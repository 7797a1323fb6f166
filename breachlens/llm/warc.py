"""Write web pages to WARC archives and read them back.

Pages are sorted by id over all tasks. Each task writes its range as gzip members, one per record, and starts a new file
when the compressed size reaches the limit. A payload seen before under a smaller id becomes a revisit record. Headers,
record ids and digests are made from the content, so a rerun over the same ranges gives the same bytes.

Tasks write under temporary names of their own. The manifest, which Spark commits with the rows of successful tasks only,
says which files count; they then get their final names. A lost executor leaves at most a temporary file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.common import stored
from breachlens.session import new_run_dir
from breachlens.sources.tables import read_table

FILE_BYTES = 256 << 20
WARC_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_READERS = 10_000
ROWS_AT_ONCE, BYTES_AT_ONCE = 1000, 32 << 20
MANIFEST = "temporary string, name string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a local path or a URI, also in the form ``file:/path``."""
    local = path.startswith("file:/") and not path.startswith("file://")
    return fs.FileSystem.from_uri("file://" + path[5:] if local else path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, revisit: bool, refers_to: int | None) -> bytes:
    """One record. A revisit has no payload; its size and the ids of both pages stand in extension fields."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id, digest)}",
            f"WARC-Date: {WARC_DATE}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", f"Page-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
        if refers_to is not None:
            head.append(f"Page-Refers-To: {refers_to}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Roller:
    """Files of one task, each closed once its compressed size reaches the limit."""

    def __init__(self, folder: str, limit: int):
        self.system, self.folder = _file_system(folder)
        self.limit, self.part, self.attempt = limit, TaskContext.get().partitionId(), uuid.uuid4().hex
        self.stream, self.done = None, []

    def write(self, record: bytes) -> None:
        if self.stream is None:
            temporary = f"_temporary/{self.attempt}-{len(self.done):05d}"
            self.stream = self.system.open_output_stream(f"{self.folder}/{temporary}", compression=None)
            self.done.append([temporary, f"pages-{self.part:05d}-{len(self.done):05d}.warc.gz", 0, 0])
        member = gzip.compress(record, compresslevel=6, mtime=0)
        self.stream.write(member)
        self.done[-1][2] += 1
        self.done[-1][3] += len(member)
        if self.done[-1][3] >= self.limit:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of page_id, url and html to a new folder, and return the manifest.

    The manifest has name, records and bytes of each file. Of rows with equal payloads of at least
    ``least_revisit_bytes`` bytes, that with the smallest page_id is the response. Null html is an empty payload.
    Of repeated rows the first is the response and the others revisit it; a null page_id is the largest. No rows make
    no file.
    """
    spark = pages.sparkSession
    system, path = _file_system(folder)
    system.create_dir(f"{path}/_temporary", recursive=True)
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sums = pages.select("page_id", F.sha1(content).alias("sum"), F.octet_length(content).alias("size")).where(F.col("size") >= least_revisit_bytes)
    firsts = sums.groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(firsts, "sum").where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "sum", "first").distinct()
    # A revisit's note sorts before its page, so that the texts are moved only once.
    rows = (pages.select("page_id", F.lit(1).alias("kind"), "url", "html").unionByName(
        revisits.select("page_id", F.lit(0).alias("kind"), "sum", "first"), allowMissingColumns=True)
        .repartitionByRange(F.col("page_id").asc_nulls_last()).sortWithinPartitions(F.col("page_id").asc_nulls_last(), "kind"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, current, first_of, written = _Roller(folder, file_bytes), object(), {}, set()
        for batch in batches:
            for page_id, kind, url, html, sum_, first in batch.itertuples(index=False, name=None):
                page_id = None if pd.isna(page_id) else int(page_id)
                if page_id != current:
                    current, first_of, written = page_id, {}, set()
                if kind == 0:
                    first_of[sum_] = int(first)
                    continue
                payload = (html or "").encode("utf-8", "surrogatepass")
                sha1 = hashlib.sha1(payload)
                digest, hexed = base64.b32encode(sha1.digest()).decode(), sha1.hexdigest()
                again = hexed in written and len(payload) >= least_revisit_bytes
                revisit = again or hexed in first_of
                files.write(warc_record(page_id, url, payload, digest, revisit, first_of.get(hexed, page_id)))
                written.add(hexed)
        files.close()
        yield pd.DataFrame(files.done, columns=["temporary", "name", "records", "bytes"])

    made = stored(rows.select("page_id", "kind", "url", "html", "sum", "first").mapInPandas(write, MANIFEST), "archive-files")

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        for batch in batches:
            for temporary, name, size in batch[["temporary", "name", "bytes"]].itertuples(index=False, name=None):
                if system.get_file_info(f"{path}/{temporary}").type == fs.FileType.File:
                    system.move(f"{path}/{temporary}", f"{path}/{name}")
                elif system.get_file_info(f"{path}/{name}").size != size:
                    raise FileNotFoundError(f"{name} is neither under its temporary nor under its final name")
            yield batch[["name", "records", "bytes"]]

    made.mapInPandas(publish, "name string, records long, bytes long").write.parquet(f"{folder}/manifest")
    system.delete_dir(f"{path}/_temporary")
    return spark.read.schema("name string, records long, bytes long").parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[dict]:
    """Header fields, and the block as ``block``, of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields | {"block": stream.read(int(fields["Content-Length"]))}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files in the folder's manifest, one task per file.

    Digests and sizes of responses are taken from the payload itself, those of revisits from their headers. Revisits have a
    null payload, as have all records without ``payloads``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        number = lambda fields, name: int(fields[name]) if name in fields else None
        for name in (n for batch in batches for n in batch["name"]):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for f in _records(stream):
                    revisit = f["WARC-Type"] == "revisit"
                    payload = None if revisit else f["block"].partition(b"\r\n\r\n")[2]
                    rows.append((number(f, "Page-ID"), f.get("WARC-Target-URI"), f["WARC-Type"], number(f, "Page-Refers-To"),
                                 number(f, "Page-Payload-Length") if revisit else len(payload),
                                 f["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                                 payload if payloads else None))
                    size += len(payload or b"") if payloads else 0
                    if len(rows) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)

    files = spark.read.schema("name string").parquet(f"{folder}/manifest")
    # Names are small, so only a given number of partitions keeps Spark from putting them all in one task.
    return files.repartition(max(1, min(files.count(), MOST_READERS)), "name").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
    return found.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages under the shared folder and list what the archives hold."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
