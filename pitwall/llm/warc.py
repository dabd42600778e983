"""Web pages in ZIP-packaged WARC archives: written by tasks, read back by ranges.

Every archive is a ZIP file whose members are stored, not compressed: the records
(``archive/data.warc.gz``, each its own gzip member) and an index with the place of
every record (``indexes/index.cdxj``). A reader takes the ZIP directory from the end
of the file, then the index, and then any records by their byte range, without
unpacking the archive. Large archives are so read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices
from pitwall.llm.zip_directory import data_offset, read_directory
from pitwall.session import new_run_id, storage_root

#: Equal payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
#: Compressed records that one task reads in one range.
RANGE_BYTES = 4 << 20

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PIECE = 1 << 14
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[5:]}"
    return fs.FileSystem.from_uri(uri)


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record of an HTTP response, or a revisit record without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{_ID}{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": target or f"{_ID}{page_id}",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to:
        head |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def parse_record(data: bytes) -> tuple[str, str, str, str | None, int, str, bytes | None]:
    """Id, type, target, referred id, payload length and hexadecimal SHA-1, and the
    payload (None for a revisit) of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    name = lambda value: value.strip("<>").removeprefix(_ID) if value else None
    revisit = fields["warc-type"] == "revisit"
    return (name(fields["warc-record-id"]), fields["warc-type"], fields["warc-target-uri"], name(fields.get("warc-refers-to")),
            int(_fields(http)["content-length"]), base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
            None if revisit else payload)


def gzip_members(data: bytes) -> Iterator[bytes]:
    """What each of the gzip members lying end to end holds."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("a record ends before its gzip data does")
            piece = view[at:at + _PIECE]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


def with_revisits(pages: DataFrame, id_col: str = "page_id", text_col: str = "html") -> DataFrame:
    """Adds ``payload_digest`` and, for pages whose payload a page with a larger id has
    too, that largest id as ``refers_to``. Null payloads are empty."""
    pages = pages.withColumn("payload_digest", F.sha1(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    shared = (pages.where(F.octet_length(text_col) >= MIN_REVISIT_BYTES)
              .groupBy("payload_digest").agg(F.max(id_col).alias("latest"), F.count("*").alias("copies"))
              .where("copies > 1").select("payload_digest", "latest"))
    return (pages.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("latest") > F.col(id_col), F.col("latest"))).drop("latest"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES, captured: str | None = None) -> DataFrame:
    """Write every page as a WARC record under ``folder`` (a path or URI that all
    executors share) and return the ``path`` and number of ``records`` of each archive.

    A repeated task writes new files; only the files listed in the result count.
    """
    date = captured or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in text_slices(batches, "payload") for row in part.to_pylist())
        row = next(rows, None)
        while row:
            store, root = _store(folder)
            store.create_dir(root)
            name = f"pages-{uuid.uuid4().hex}.wacz"
            index, place = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row and place < archive_bytes:
                        record = gzip.compress(record_bytes(row["id"], row["url"], (row["payload"] or "").encode(),
                                                            row["payload_digest"], row["refers_to"], date), 6, mtime=0)
                        records.write(record)
                        entry = json.dumps({"id": row["id"], "filename": RECORDS, "offset": place, "length": len(record)})
                        index.append(f"{_ID}{row['id']} {date} {entry}\n")
                        place += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], names=["path", "records"])

    pages = with_revisits(pages.select(id_col, url_col, text_col), id_col, text_col)
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), F.col(text_col).alias("payload"),
                        "payload_digest", F.col("refers_to").cast("string").alias("refers_to"))
    return cut_lineage(rows.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives whose ``path`` is listed: ``id, record_type, target,
    refers_to, payload_bytes, payload_digest, payload``."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = _store(path)
            with store.open_input_file(name) as file:
                members = {m.name: m for m in read_directory(file, file.size())}
                if not all(members[m].stored for m in (RECORDS, INDEX)):
                    raise ValueError(f"{path}: records and index must be stored, not compressed")
                first = data_offset(file, members[RECORDS])
                file.seek(data_offset(file, members[INDEX]))
                lines = io.BytesIO(file.read(members[INDEX].size))
            starts, ends = [], []
            for entry in (json.loads(line[line.index(b"{"):]) for line in lines):
                if not starts or ends[-1] != first + entry["offset"] or ends[-1] - starts[-1] >= RANGE_BYTES:
                    starts.append(first + entry["offset"])
                    ends.append(starts[-1])
                ends[-1] += entry["length"]
            yield pa.record_batch([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                                   pa.array(ends, pa.int64())], names=["path", "first", "last"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, name = _store(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["first"])
                data = file.read(row["last"] - row["first"])
            records = [parse_record(record) for record in gzip_members(data)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*records, strict=True), kinds, strict=True)], names=names)

    names = ["id", "record_type", "target", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = archives.select("path").mapInArrow(locate, "path string, first long, last long")
    return ranges.repartition(tasks, "path", "first").mapInArrow(
        read, "id string, record_type string, target string, refers_to string, payload_bytes long, payload_digest string, "
              "payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table under the shared storage root and list what the archives
    hold. Digests of responses are taken from the payloads read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    archives = write_archives(pages, f"{storage_root(spark)}/archives-{new_run_id()}")
    return read_archives(archives).select(
        F.col("id").cast("bigint").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
