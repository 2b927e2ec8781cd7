"""Web pages as WARC archives, the same files for the same pages.

Pages are divided into ranges of their ids, and one task writes each range in order. A payload
that several pages share is stored once; the other pages' records refer to it. Tasks write
under temporary names. Only files of finished tasks are renamed, and the manifest, written
last, makes them readable.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.shared import stored

#: Bytes that a record's headers take besides its payload, roughly.
HEADERS = 700
#: Sampled pages for each range that is wanted.
SAMPLES = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE, FIRST_PAGE = "Page-Number", "Refers-To-Page-Number"
MANIFEST = "file string, part string, records bigint, bytes bigint"
RECORD = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    if re.match(r"[a-z][a-z0-9+.-]*:/", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    digest = base32_sha1(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        # Blanks and control characters would end or split the header line.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Profile": refers_to is not None and PROFILE,
        "WARC-Refers-To": refers_to is not None and record_id(refers_to, digest),
        FIRST_PAGE: refers_to,
        PAGE: page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None and value is not False]
    return b"".join([b"WARC/1.1\r\n", "".join(lines).encode("utf-8", "replace"), b"\r\n", block, b"\r\n\r\n"])


class ArchiveWriter:
    """Writes the sorted rows of ranges into gzip files, each record a member of its own."""

    def __init__(self, folder: str, parts: str, file_bytes: int, date: str):
        self.folder, self.parts, self.file_bytes, self.date = folder, parts, file_bytes, date

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(self.folder)
        number = count = size = out = name = part = None
        page, firsts = None, {}

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": name, "part": part, "records": count, "bytes": size}], MANIFEST_ARROW)

        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, firsts = row["page_id"], {}
                if row["first"] is not None:
                    firsts[row["content"]] = row["first"]
                    continue
                if out and (size >= self.file_bytes or row["range"] != last):
                    yield closed()
                    out = None
                if not out:
                    number = number + 1 if row["range"] == last else 0
                    last, count, size = row["range"], 0, 0
                    name = f"pages-{last:06d}-{number:05d}.warc.gz"
                    part = f"{self.parts}/{uuid.uuid4().hex}"
                    out = files.open_output_stream(f"{root}/{part}", compression=None)
                record = page_record(page, row["url"], row["html"], firsts.get(row["content"]), self.date)
                packed = gzip.compress(record, 6, mtime=0)
                out.write(packed)
                count, size = count + 1, size + len(packed)
        if out:
            yield closed()


MANIFEST_ARROW = pa.schema([("file", pa.string()), ("part", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def _publish(folder: str):
    """Gives finished parts their final names. A repeated task finds its files renamed."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if files.get_file_info(f"{root}/{row['part']}").type != fs.FileType.NotFound:
                    files.move(f"{root}/{row['part']}", f"{root}/{row['file']}")
            yield batch

    return move


def range_bounds(facts: DataFrame, range_bytes: int) -> np.ndarray:
    """Ids at which new ranges start, so that ranges hold about ``range_bytes`` of pages.

    They are read off a sample chosen by the ids' hash: the same pages give the same ranges,
    and the sample's size depends only on the number of ranges.
    """
    weight = F.col("size") + HEADERS
    rows, total = facts.agg(F.count("page_id"), F.sum(weight)).first()
    wanted = -(-(total or 0) // range_bytes)
    if wanted < 2:
        return np.array([], np.int64)
    share = min(1.0, SAMPLES * wanted / max(rows, 1))
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = facts.where(F.col("page_id").isNotNull() & chosen).groupBy("page_id").agg(F.sum(weight).alias("weight"))
    ids, weights = (c.to_numpy() for c in sample.orderBy("page_id").toArrow().columns)
    upto = weights.cumsum()
    places = np.searchsorted(upto, upto[-1:] * np.arange(1, wanted) / wanted) if len(ids) else []
    return np.unique(ids[places]) if len(ids) else np.array([], np.int64)


def _range_of(bounds: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right"), pa.int32())

    return place("page_id")


def write_archives(
    pages: DataFrame,
    folder: str,
    range_bytes: int = 64 << 20,
    file_bytes: int = 256 << 20,
    least_revisit: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a WARC record and return the manifest.

    ``folder`` must be new and reachable by all executors. A file is closed once it holds
    ``file_bytes`` compressed. Of pages with equal payloads of at least ``least_revisit`` bytes,
    the one with the smallest id is stored as response and the others revisit it. Null html is an
    empty payload. Rows that repeat the response's id and payload are responses too, and so are
    pages without an id. No pages give an empty manifest.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("content", F.unhex(F.sha2("html", 256)))
    facts = stored(rows.select("page_id", "content", F.length("html").alias("size")), "archived-pages")
    shared = facts.where(F.col("size") >= least_revisit).groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = stored(shared.where((F.col("n") > 1) & F.col("first").isNotNull()).drop("n"), "shared-payloads")
    # Only ids are joined, so a payload that a third of all pages share moves no page text.
    revisits = facts.join(shared, "content").where(F.col("page_id") > F.col("first")).select("page_id", "content", "first").distinct()
    bounds = range_bounds(facts, range_bytes)
    noted = rows.withColumn("first", F.lit(None).cast("bigint")).unionByName(revisits, allowMissingColumns=True)
    placed = noted.withColumn("range", _range_of(bounds)).repartitionById(len(bounds) + 1, F.col("range"))
    # What a page revisits stands in front of the page itself.
    ordered = placed.sortWithinPartitions("range", "page_id", F.col("first").asc_nulls_last(), "content", "url")
    files, root = file_system(folder)
    parts = f"_parts-{uuid.uuid4().hex}"
    files.create_dir(f"{root}/{parts}")
    written = stored(ordered.mapInArrow(ArchiveWriter(folder, parts, file_bytes, date), MANIFEST), "archive-parts")
    written.mapInArrow(_publish(folder), MANIFEST).drop("part").write.parquet(f"{folder}/manifest")
    # Parts that are still here were left by tasks that failed.
    files.delete_dir(f"{root}/{parts}")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a stream of uncompressed WARC."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{base32_sha1(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record of the files in the manifest: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` and ``refers_to``, with ``payload`` (null for revisits) on
    request. Damaged records and payloads that differ from their digest are errors."""
    schema = RECORD + (", payload binary" if payloads else "")
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()] + [pa.binary()] * payloads
        names = [field.split(" ")[0] for field in schema.split(", ")]
        for name in (value for batch in batches for value in batch["file"].to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                for fields, block in records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = fields["WARC-Type"] == "response"
                    if response and (len(payload), base32_sha1(payload)) != (size, digest):
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
                    row = (_number(fields.get(PAGE)), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, _number(fields.get(FIRST_PAGE)))
                    rows.append((*row, payload if response else None) if payloads else row)
                    held += len(payload) if payloads else 0
                    if len(rows) >= 10_000 or held >= 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    # One task for each range.
    return manifest.repartitionById(max(manifest.count(), 1), F.substring("file", 7, 6).cast("int")).mapInArrow(read, schema)
