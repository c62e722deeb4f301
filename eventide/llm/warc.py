"""Web archives: writes pages as WARC records, and reads archives back.

Long records are written in segments. Reading groups continuation records by
the record they continue, puts them in order, checks their total length, and
takes off the chunked transfer framing. Records are text that ends in an empty
line twice, so Spark's own text writer makes the files and commits them.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import ROWS, shared_folder

#: Characters in a segment and in a transfer chunk; records in a file, which bounds what a reader holds.
SEGMENT, CHUNK, RECORDS = 16_000, 4096, 10_000
#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 1000

HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "record_id string, record_type string, target_uri string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"


def record(fields: dict[str, object], block: str) -> str:
    """One record without the empty lines at its end; fields without a value are left out."""
    lines = [f"{name}: {re.sub('[\r\n]+', ' ', str(value))}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def page_records(record_id: str, url: str | None, payload: str, digest: str, refers_to: str | None) -> list[str]:
    """A response, in segments if it is long, or a revisit that has only the header of the response."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        return [record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD},
                       f"{HEAD}Content-Length: {len(payload.encode())}\r\n\r\n")]
    chunks = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    block = f"{HEAD}Transfer-Encoding: chunked\r\n\r\n" + "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks) + "0\r\n\r\n"
    if len(block) <= SEGMENT:
        return [record(fields, block)]
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    more = [{"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{n}>", "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n}
            for n in range(2, len(parts) + 1)]
    more[-1]["WARC-Segment-Total-Length"] = len(block.encode())
    return [record(fields | {"WARC-Segment-Number": 1}, parts[0]), *map(record, more, parts[1:])]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record for each row into gzipped WARC files in a new ``folder``.

    Of equal payloads of at least 1000 bytes, the row with the largest id is
    stored and the others revisit it. A record is named
    ``urn:page:<id>:<copy>``, so repeated rows have records of their own;
    revisits name ``urn:page:<id>``. Null payloads are written as empty.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), F.coalesce(pages[payload_col], F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("id", "digest")
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to").drop("least")
    revisits = large.join(stored, "digest").where("id < refers_to").select("id", "refers_to").distinct()
    named = rows.join(revisits, "id", "left").select(
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.monotonically_increasing_id()).alias("name"), "url", "payload", "digest",
        F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"))

    def write(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                columns = (c.to_pylist() for c in batch.slice(start, ROWS).columns)
                yield pa.RecordBatch.from_arrays([pa.array([r for row in zip(*columns, strict=True) for r in page_records(*row)], pa.string())], ["value"])

    named.mapInArrow(write, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS).text(folder)


def fields_of(lines: list[bytes]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def records_in(archive: io.BufferedIOBase):
    """(fields, block) of each record."""
    while first := archive.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {first[:40]!r}")
        fields = fields_of(list(iter(lambda: archive.readline().rstrip(b"\r\n"), b"")))
        block = archive.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"{fields.get('warc-record-id')} ends early")
        yield fields, block


def unchunked(body: bytes) -> bytes:
    """The payload that was sent in chunks."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def read_record(fields: dict[str, str], block: bytes) -> tuple:
    """A row of ``READ`` from a whole record."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = fields_of(head.split(b"\r\n")[1:])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    if fields["warc-type"] == "revisit":
        return bare("warc-record-id"), "revisit", fields.get("warc-target-uri"), int(http["content-length"]), digest, bare("warc-refers-to"), None
    payload = unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
    found = hashlib.sha1(payload).hexdigest()
    if digest and digest != found:
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't have its digest")
    return bare("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), len(payload), found, None, payload


def as_batches(rows, names: list[str], types: list[pa.DataType]):
    """Record batches of up to ``ROWS`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, target_uri, payload_bytes, payload_digest, refers_to, payload`` of every page in gzipped archives.

    A revisit has no payload of its own; its length and digest are those it
    was written with. Segments may lie in any files; a missing one, a wrong
    length or a wrong digest is an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    text, number, binary = pa.string(), pa.int64(), pa.binary()
    names = [f.split()[0] for f in READ.split(", ")]
    types = [text, text, text, number, text, text, binary]

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                yield from records_in(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))))

    def whole(batches):
        yield from as_batches((read_record(f, b) for f, b in records(batches) if "warc-segment-number" not in f), names, types)

    def segments(batches):
        rows = ((f.get("warc-segment-origin-id", f["warc-record-id"]), int(f["warc-segment-number"]), list(f.items()), b)
                for f, b in records(batches) if "warc-segment-number" in f)
        yield from as_batches(rows, ["origin", "number", "fields", "block"], [text, number, pa.map_(text, text), binary])

    def reassemble(batches):
        def joined(parts: list[dict]) -> tuple:
            fields, last = dict(parts[0]["fields"]), dict(parts[-1]["fields"])
            block = b"".join(p["block"] for p in parts)
            if [p["number"] for p in parts] != [*range(1, len(parts) + 1)] or len(block) != int(last.get("warc-segment-total-length", -1)):
                raise ValueError(f"{fields['warc-record-id']}: segments are missing")
            return read_record(fields, block)

        yield from as_batches((joined(parts.as_py()) for b in batches for parts in b.column(0)), names, types)

    parts = files.mapInArrow(segments, "origin string, number bigint, fields map<string,string>, block binary").groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "block", "fields")), lambda x, y: (x["number"] - y["number"]).cast("int")).alias("parts"))
    return files.mapInArrow(whole, READ).union(parts.select("parts").mapInArrow(reassemble, READ))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages are stored in the archives, and which only refer to an equal one?"""
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4()}"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    page = lambda name: F.expr(f"try_cast(nullif(split({name}, ':')[2], '') as bigint)")
    return read_archives(spark, folder).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
