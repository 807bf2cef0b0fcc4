"""Web archives: a writer with duplicate records and a reader that survives damage.

``write_archives`` stores one gzip member per record, as the WARC format asks,
through Spark's text writer, so archives can lie on any file system that Spark
reaches. ``read_archives`` checks every record. Where a check fails it looks
for the next place at which a whole record starts (a gzip member or a plain
version line), goes on from there, and reports the bytes between as a gap. Inside
a gzip member it looks for the next version line, so one bad record costs no other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import job_folder

#: Smaller payloads are stored again instead of being referred to.
LEAST_SHARED_BYTES = 100
#: Bounds the size of an archive file.
RECORDS_PER_FILE = 4000

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
WINDOW = 1 << 16
CUT_OFF = "cut off"

READ_SCHEMA = (
    "archive string, start long, end long, problem string, record_type string, record_id string, "
    "uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"
)


def mark_duplicates(pages: DataFrame, id_col: str, url_col: str, body_col: str) -> DataFrame:
    """Columns id, uri, payload, digest and refers_to, one row per page.

    ``refers_to`` is the smallest id with the same payload, null on that row
    itself and for payloads under ``LEAST_SHARED_BYTES``. Null bodies are
    empty payloads. Rows that repeat the smallest id are responses too.
    """
    payload = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    shared = (
        rows.where(F.length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    return rows.join(shared, "digest", "left").select(
        "id", "uri", "payload", "digest", F.when(F.col("first_id") != F.col("id"), F.col("first_id")).alias("refers_to")
    )


def record_bytes(record_id, uri, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record: a response with its HTTP head, or a revisit without the payload."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
        "WARC-Target-URI: " + re.sub(r"\s", "%20", uri or ""),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:record:{refers_to}>",
        ]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            member = gzip.compress(
                record_bytes(row["id"], row["uri"], row["payload"], row["digest"], row["refers_to"]), 5, mtime=0
            )
            # A member ends with its length, lowest byte first. An empty member follows where the last byte isn't zero.
            member += gzip.compress(b"", mtime=0) if member[-1] else b""
            out.append(member[:-1])
        yield pa.record_batch([pa.array(out, pa.binary())], ["member"])


def write_archives(records: DataFrame, path: str) -> None:
    """Writes the rows of ``mark_duplicates`` as archives into the folder ``path``.

    Every member ends with a zero byte, which the text writer adds as its
    line separator.
    """
    members = records.mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def _unzipped(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """What can be unpacked of the member at ``at``, the position after it, and what is wrong with it."""
    unzip, out, pos = zlib.decompressobj(31), [], at
    while not unzip.eof:
        if pos >= len(data):
            return b"".join(out), pos, CUT_OFF
        before = unzip.copy()
        try:
            out.append(unzip.decompress(data[pos : pos + WINDOW]))
        except zlib.error:
            # Byte by byte, the window gives all that comes before the damage.
            try:
                for k in range(pos, pos + WINDOW):
                    out.append(before.decompress(data[k : k + 1]))
            except zlib.error:
                pass
            return b"".join(out), pos, "bad gzip member"
        pos += WINDOW
    return b"".join(out), min(pos, len(data)) - len(unzip.unused_data), None


def _packed_end(data: memoryview, at: int, size: int) -> int:
    """Position up to which the member at ``at`` has to be read for its first ``size`` plain bytes."""
    unzip, step, made = zlib.decompressobj(31), WINDOW, 0
    while made < size:
        before = unzip.copy() if step > 1 else None
        try:
            new = len(unzip.decompress(data[at : at + step]))
        except zlib.error:
            new = size
        if step > 1 and made + new >= size:
            unzip, step = before, 1
            continue
        made, at = made + new, at + step
    return at


def _member(data: memoryview, at: int) -> tuple[list[dict], int, str | None]:
    """Records and inner gaps of the gzip member at ``at``, the position after them, and what is wrong with the rest.

    Where the packed bytes are damaged, only records that match their digest count as whole.
    """
    plain, end, damage = _unzipped(data, at)
    rows, inner, whole, problem = [], 0, 0, None
    while inner < len(plain):
        try:
            record, inner = _parsed(plain, inner, proven=damage not in (None, CUT_OFF))
        except ValueError as e:
            problem = problem or str(e)
            found = VERSION_LINE.search(plain, inner + 1)
            inner = found.start() if found else len(plain)
            continue
        rows += [{"problem": problem}, record] if problem else [record]
        whole, problem = inner, None
    if damage:
        return rows, _packed_end(data, at, whole), damage
    return rows + [{"problem": problem}] * bool(problem), end, None


def _parsed(data: bytes | memoryview, at: int, proven: bool = False) -> tuple[dict, int]:
    """The plain record at ``at`` and the position after it; raises ValueError if a check fails.

    ``proven`` records need a digest that can be checked.
    """
    head_end, size = -1, 1 << 12
    while head_end < 0:
        window = bytes(data[at : at + size])
        head_end = window.find(b"\r\n\r\n")
        if head_end < 0 and at + size >= len(data):
            raise ValueError("no header end")
        size *= 4
    lines = window[:head_end].decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/1."):
        raise ValueError("no version line")
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not re.fullmatch(r"[0-9]+", head.get("content-length", "")):
        raise ValueError("no length")
    start = at + head_end + 4
    end = start + int(head["content-length"])
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = bytes(data[start:end])
    algorithm, _, digest = head.get("warc-block-digest", "").partition(":")
    if algorithm in ("sha1", "sha256"):
        own_digest = hashlib.new(algorithm, block)
        if digest.lower() not in (own_digest.hexdigest(), base64.b32encode(own_digest.digest()).decode().lower()):
            raise ValueError("wrong digest")
    elif proven:
        raise ValueError("no digest")
    kind = head.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
    own = lambda name: re.sub(r"^<(?:urn:record:)?(.*)>$", r"\1", head[name]) if name in head else None
    declared = head.get("x-payload-length", "")
    return {
        "record_type": kind,
        "record_id": own("warc-record-id"),
        "uri": head.get("warc-target-uri"),
        "refers_to": own("warc-refers-to"),
        "payload": None if kind == "revisit" else payload,
        "payload_bytes": len(payload) if kind != "revisit" else int(declared) if declared.isdigit() else None,
        "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2]
        if kind == "revisit"
        else hashlib.sha256(payload).hexdigest(),
    }, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Records and gaps of one archive in order, each with its start and end.

    Those inside one gzip member have the start and end of what was read of it.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            if data[at : at + 2] == b"\x1f\x8b":
                rows, end, damage = _member(view, at)
            else:
                record, end = _parsed(view, at)
                rows, damage = [record], None
        except ValueError as e:
            rows, end, damage = [], at, str(e)
        if gap is not None and (rows or not damage):
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        for row in rows:
            yield row | {"start": at, "end": end}
        if damage:
            if gap is None:
                gap, problem = end, damage
            found = RECORD_START.search(data, max(end, at + 1))
            end = found.start() if found else len(data)
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every archive in the folder ``path``: whole records, and gaps with their problem.

    Record columns are null on gaps, ``problem`` is null on records. Empty
    files give no row. A revisit has no payload but names the record that has.
    """
    schema = pa.schema(
        [
            ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
            ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"archive": archive})
                    held += len(row.get("payload") or b"")
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every crawled page, reads the archives back and lists what each record holds."""
    path = job_folder(spark, "archives")
    write_archives(mark_duplicates(read_table(spark, folder, "pages"), "page_id", "url", "html"), path)
    records = read_archives(spark, path).where("problem is null")
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "archive",
        F.col("start").alias("archive_offset"),
    )
