"""Web archives: pages written as WARC records, and a reader that salvages damaged archives.

Each record is a gzip member of its own. The reader checks every member and
record. Where a check fails it looks for the next member or version line that
starts a valid record, goes on from there, and logs the bytes in between.
"""

from __future__ import annotations

import base64
import datetime as _dt
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse import fresh_folder

ARCHIVE_BYTES = 64 << 20
#: Parts a group of equal payloads is dealt into while its records look up the one they refer to.
PARTS = 256
GZIP, VERSION, BLANK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
ONCE = ("warc-type", "warc-record-id", "content-length")
LONGEST_HEADER = 1 << 16
CHUNK = 1 << 14
BATCH_BYTES = 8 << 20

READ = (
    "path string, member long, offset long, length long, reason string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload where `original` names the page that has it."""
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if original is not None else http + payload
    # A URI holds no white space or control characters.
    uri = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri or "about:blank",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + BLANK


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of `page_id`, `url`, `html` to archives in a new folder.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with
    the largest page_id is a response and the others revisit it; shorter
    payloads are always responses. A null html is an empty payload. Repeated
    rows are written as often as they occur; those with the largest page_id are
    all responses. Pages without an id refer to one with an id, if there is any.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS))
    slim = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = slim.select("*", F.sha1("payload").alias("digest"), part.alias("part"))
    # A payload that a large share of the pages has is dealt into parts, and so are the lookups of its original.
    originals = (
        rows.where(F.length("payload") >= revisit_from)
        .groupBy("digest", "part").agg(F.max("page_id").alias("original"))
        .groupBy("digest").agg(F.max("original").alias("original"), F.collect_set("part").alias("part"))
        .select("digest", "original", F.explode("part").alias("part"))
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    linked = rows.join(originals, ["digest", "part"], "left").select("page_id", "url", "payload", refers.alias("original"))
    date = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "original")]
            packed = [gzip_member(page_record(*(x.as_py() for x in row), date)) for row in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["member"])

    mean = rows.agg(F.avg(F.length("payload"))).first()[0] or 0
    # Spark's text writer puts bytes between rows; an empty gzip member there leaves the archive as it is.
    (
        linked.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1"))
        .option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 1024)))).text(folder)
    )


@dataclass
class Found:
    """A record, or the bytes of a gap with the reason why they were passed over."""

    offset: int
    length: int
    member: int | None = None
    reason: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


class Damaged(Exception):
    """Bytes that fail a check."""


def _record_at(data: bytes, at: int) -> Found:
    """The record whose version line stands at `at`."""
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    body = data.find(BLANK, at, at + LONGEST_HEADER) + len(BLANK)
    if body < len(BLANK):
        raise Damaged("header without end")
    lines = [x for x in data[at:body].decode("utf-8", errors="replace").split("\r\n")[1:] if x]
    names = [x.partition(":")[0].strip().lower() for x in lines]
    # A header cut off in the middle runs into the next record's.
    if any(":" not in x and not x[0].isspace() for x in lines) or any(names.count(n) > 1 for n in ONCE):
        raise Damaged("broken header")
    fields = {name: line.partition(":")[2].strip() for name, line in zip(names, lines, strict=True)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no content length")
    end = body + int(length)
    if data[end : end + len(BLANK)] != BLANK:
        raise Damaged("record does not end where its length says")
    block = data[body:end]

    def check(name: str, content: bytes) -> None:
        wanted = fields.get(name, "")
        if wanted.lower().startswith("sha1:") and wanted[5:].upper() != sha1_base32(content):
            raise Damaged(f"{name} does not match")

    check("warc-block-digest", block)
    found = Found(at, end + len(BLANK) - at, fields=fields)
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(BLANK)
    if fields.get("warc-type") == "revisit":
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        found.payload_bytes = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
        found.payload_digest = fields.get("warc-payload-digest", "").partition(":")[2].upper() or None
    else:
        check("warc-payload-digest", payload)
        found.payload, found.payload_bytes, found.payload_digest = payload, len(payload), sha1_base32(payload)
    return found


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at `at` holds, where it ends, and what is wrong with it."""
    unpacker, out, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(data):
            out.append(unpacker.decompress(data[end : end + CHUNK]))
            end += CHUNK
    except zlib.error:
        return b"".join(out), at, "gzip member fails its check"
    if not unpacker.eof:
        return b"".join(out), at, "gzip member is cut off"
    return b"".join(out), min(end, len(data)) - len(unpacker.unused_data), None


def _next_start(data: bytes, at: int, marks: tuple[bytes, ...]) -> int:
    return min((i for i in (data.find(m, at) for m in marks) if i >= 0), default=len(data))


def salvage(data: bytes, member: int | None = None) -> Iterator[Found]:
    """All valid records of an archive, plain or compressed, and the gaps between them.

    Offsets of records inside a compressed member count from the start of what
    it holds, and `member` says where it begins. Records of a damaged member
    that can still be read and pass their own checks are returned, and its bytes
    are logged as a gap. An empty archive has neither records nor gaps.
    """
    marks = (VERSION,) if member is not None else (GZIP, VERSION)
    at, gap, why = 0, None, ""
    while at < len(data):
        found: list[Found] = []
        if member is None and data.startswith(GZIP, at):
            content, end, wrong = _inflate(data, at)
            found = list(salvage(content, member=at))
            if wrong:
                found = [x for x in found if x.reason is None]
            elif content and not any(x.reason is None for x in found) and gap is not None:
                # A stray member inside a gap starts no record.
                found, wrong = [], "member without a record"
        else:
            try:
                found, wrong = [_record_at(data, at)], None
                found[0].member, end = member, at + found[0].length
            except Damaged as err:
                wrong = str(err)
        if wrong is None and gap is not None:
            yield Found(gap, at - gap, member, why)
            gap = None
        yield from found
        if wrong is None:
            at = end
        else:
            if gap is None:
                gap, why = at, wrong
            at = _next_start(data, at + 1, marks)
    if gap is not None:
        yield Found(gap, len(data) - gap, member, why)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder; a gap has a `reason`, and no other columns beyond its place.

    One task holds one archive, so archives should be written in files of bounded size.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            *((c, pa.string()) for c in ("path",)), *((c, pa.int64()) for c in ("member", "offset", "length")),
            *((c, pa.string()) for c in ("reason", "record_type", "record_id", "refers_to", "target_uri")),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path, content in zip(*(batch.column(c) for c in ("path", "content")), strict=True):
                rows, size = [], 0
                for x in salvage(content.as_py()):
                    rows.append({
                        "path": path.as_py(), "member": x.member, "offset": x.offset, "length": x.length, "reason": x.reason,
                        "record_type": x.fields.get("warc-type"), "record_id": x.fields.get("warc-record-id"),
                        "refers_to": x.fields.get("warc-refers-to"), "target_uri": x.fields.get("warc-target-uri"),
                        "payload_bytes": x.payload_bytes, "payload_digest": x.payload_digest,
                        "payload": x.payload if with_payload else None,
                    })
                    size += 512 + (len(x.payload or b"") if with_payload else 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, READ)


def page_of(record_id: str) -> F.Column:
    """The page id in a column of record ids as `page_record` writes them; null where there is none."""
    return F.expr(f"TRY_CAST(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1) AS BIGINT)")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read them back."""
    archives = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, with_payload=False).where("reason IS NULL").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "target_uri",
    )
