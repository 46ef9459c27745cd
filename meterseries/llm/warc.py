"""WARC archives: write pages as records, and read archives back even where they are damaged.

The writer gives every record a gzip member of its own, as crawlers do.  The
reader streams an archive and checks each record.  When a check fails it
searches on for the next gzip member or ``WARC/`` version line that starts a
sound record, goes on from there, and reports the bytes between as a gap.
Members may hold many records: they are unpacked piece by piece, and damage in
one costs only the records that it touches or that can't be unpacked after it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.workspace import new_location

ARCHIVE_BYTES = 64 << 20
REVISIT_MIN_BYTES = 100
CHUNK = 256 << 10
#: Packed bytes that are unpacked in one go.
PIECE = 16 << 10
#: A record larger than this is taken for damage.
MAX_RECORD = 1 << 30

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
_HEAD_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("archive string, offset long, page_id long, record_type string, refers_to long, url string, "
           "payload_bytes long, payload_digest string, payload binary, gap_bytes long, problem string")


# -- writing ---------------------------------------------------------------------------------------------------

def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the response's page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"X-Refers-To-Page-ID: {refers_to}",
                 f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>"]
    return "\r\n".join(head).encode() + _HEAD_END + block + _HEAD_END


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri) if "://" in uri or uri[:5] == "file:" else uri)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as ``.warc.gz`` archives below ``folder``; returns the archives: ``archive, records``.

    ``pages`` has ``page_id, url, html``.  Null html is an empty payload.
    Of the pages with the same payload of at least 100 bytes, the one with
    the smallest id is a response and the others are revisits of it.  Rows
    that repeat the response's id are responses too, and a null id is never
    referred to.

    Each task attempt writes files of its own names, and only the archives in
    the returned table count, so a task that is run again adds nothing twice.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (rows.where(F.octet_length("html") >= REVISIT_MIN_BYTES).groupBy(F.col("digest").alias("same"))
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1 and first_id is not null"))
    typed = rows.join(first, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(folder)
        system.create_dir(top, recursive=True)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() if c != "html" else batch.column(c) for c in batch.schema.names)):
                page_id, url, html, digest, refers_to = row
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(posixpath.join(top, name), compression=None)
                member = gzip.compress(record_bytes(page_id, url, html.as_py().encode(), digest, refers_to), 5, mtime=0)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [posixpath.join(folder, name)], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [posixpath.join(folder, name)], "records": [count]})

    return typed.mapInArrow(write, "archive string, records long")


# -- reading ---------------------------------------------------------------------------------------------------

class _Window:
    """A part of a stream that can be looked at before it is taken."""

    def __init__(self, stream):
        self.stream, self.data, self.start, self.done = stream, bytearray(), 0, False

    def fill(self, size: int) -> int:
        """Have ``size`` bytes at hand, or all that are left; returns how many there are."""
        while len(self.data) < size and not self.done:
            more = self.stream.read(max(CHUNK, size - len(self.data)))
            self.done = not more
            self.data += more
        return len(self.data)

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.\d", lines[0]):
        raise ValueError("no version line")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def _digests(head: dict[str, str], block: bytes) -> list[str]:
    """The block's digest in each way of writing it; empty if the headers name none that is known here."""
    name = head.get("warc-block-digest", "").partition(":")[0].lower()
    if name not in ("sha1", "sha256"):
        return []
    digest = hashlib.new(name, block)
    return [digest.hexdigest(), base64.b32encode(digest.digest()).decode().lower()]


def _checked(record: bytes | bytearray) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record at the start of ``record``; raises ValueError if a check fails."""
    end = record.find(_HEAD_END)
    if end < 0:
        raise ValueError("no end of headers")
    head = _parse(bytes(record[:end]))
    if not head.get("content-length", "").isascii() or not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    size = int(head["content-length"][:12])
    stop = end + 4 + size
    if bytes(record[stop:stop + 4]) != _HEAD_END:
        raise ValueError("record is cut short or has a wrong length")
    block = bytes(record[end + 4:stop])
    digests = _digests(head, block)
    if digests and head["warc-block-digest"].partition(":")[2].lower() not in digests:
        raise ValueError("wrong block digest")
    return head, block, stop + 4


def _before_damage(engine, piece: bytes) -> bytes:
    """What can be unpacked of a damaged piece: in small steps, then byte by byte."""
    content, at, step = b"", 0, 64
    while at < len(piece):
        before = engine.copy()
        try:
            content += engine.decompress(piece[at:at + step])
            at += step
        except zlib.error:
            if step == 1:
                break
            engine, step = before, 1
    return content


class _Unpacked:
    """The content of the gzip member at a window's start, as a stream.

    The window keeps the packed bytes until :meth:`settle` says that their
    content is done with, so a search can begin again behind a damaged place.
    ``marks`` pairs amounts of content with positions in the archive.
    """

    def __init__(self, window: _Window):
        self.window, self.engine, self.problem = window, zlib.decompressobj(31), None
        self.marks = [(0, window.start)]

    def read(self, size: int) -> bytes:
        made, at = self.marks[-1]
        while not self.engine.eof and self.problem is None:
            skip = at - self.window.start
            self.window.fill(skip + PIECE)
            piece = bytes(self.window.data[skip:skip + PIECE])
            if not piece:
                self.problem = "gzip member is cut short"
                break
            before = self.engine.copy()
            try:
                content = self.engine.decompress(piece, 4 * CHUNK)
                at += len(piece) - len(self.engine.unconsumed_tail) - len(self.engine.unused_data)
            except zlib.error as error:
                content, self.problem = _before_damage(before, piece), f"gzip: {error}"
            if content:
                self.marks.append((made + len(content), at))
                return content
        self.marks.append((made, at))
        return b""

    def settle(self, content: int) -> None:
        while len(self.marks) > 1 and self.marks[1][0] <= content:
            del self.marks[0]
        self.window.drop(self.marks[0][1] - self.window.start)

    def end_of(self, content: int) -> int:
        return next((at for made, at in self.marks if made >= content), self.marks[-1][1])


def _member(window: _Window) -> Iterator[tuple[int, dict[str, str] | None, bytes, int, str | None]]:
    """Records of the gzip member at the window's start, which is taken; raises ValueError where damage ends it.

    The window then stands behind the last sound record.  The last record
    waits for the member's checksum, unless it has a digest of its own.
    """
    at, member, last, damage = window.start, _Unpacked(window), None, None
    for place, head, block, lost, problem in read_records(member, packed=False):
        if last:
            yield last
            last = None
        if head is None:
            member.settle(place)
            damage = window.start, place + lost, problem
            continue
        if damage:
            yield damage[0], None, b"", member.end_of(damage[1]) - damage[0], damage[2]
            damage = None
        member.settle(place)
        last = at, head, block, 0, None
    if last and (member.problem is None or _digests(last[1], b"")):
        yield last
        member.settle(member.marks[-1][0])
    if member.problem or damage:
        raise ValueError(member.problem or damage[2])
    window.drop(member.marks[-1][1] - window.start)


def _plain(window: _Window) -> tuple[dict[str, str], bytes, int]:
    window.fill(CHUNK)
    if not re.match(rb"WARC/1\.\d\r\n", window.data):
        raise ValueError("no version line")
    end, seen = window.data.find(_HEAD_END), len(window.data)
    while end < 0 and seen < MAX_RECORD and window.fill(seen + CHUNK) > seen:  # headers are as long as their url
        end, seen = window.data.find(_HEAD_END, seen - 3), len(window.data)
    if end < 0:
        raise ValueError("no end of headers")
    length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d{1,10})[ \t]*\r\n", bytes(window.data[:end + 2]))
    if length and int(length[1]) <= MAX_RECORD:
        window.fill(end + 8 + int(length[1]))
    return _checked(window.data)


def read_records(stream, packed: bool = True) -> Iterator[tuple[int, dict[str, str] | None, bytes, int, str | None]]:
    """Records of one archive, plain or gzipped: ``offset, headers, block, gap_bytes, problem``.

    A damaged stretch gives one item without headers: where it starts, how
    many bytes it has, and which check failed first.  Reading goes on with
    the next sound record after it.  An empty archive gives nothing.  Records
    of a gzip member have the member's offset; a gap between them covers the
    packed bytes in which it lies.  ``packed=False`` looks for plain records only.
    """
    window, gap, problem = _Window(stream), None, None
    while window.fill(len(VERSION)):
        at = window.start
        try:
            if packed and window.data[:3] == MEMBER:
                for item in _member(window):
                    if gap is not None:
                        yield gap, None, b"", at - gap, problem
                        gap = None
                    yield item
                continue
            if window.data[:len(VERSION)] == VERSION:
                head, block, size = _plain(window)
            else:
                raise ValueError("no record starts here")
        except ValueError as error:
            if gap is None:
                gap, problem = window.start, str(error)
            window.drop(1)
            while True:  # on to the next place where a record may start
                near = [x for x in (window.data.find(MEMBER) if packed else -1, window.data.find(VERSION)) if x >= 0]
                if near:
                    window.drop(min(near))
                    break
                window.drop(max(0, len(window.data) - len(VERSION) + 1))
                if window.done:
                    window.drop(len(window.data))
                    break
                window.fill(len(window.data) + CHUNK)
            continue
        if gap is not None:
            yield gap, None, b"", at - gap, problem
            gap = None
        yield at, head, block, 0, None
        window.drop(size)
    if gap is not None:
        yield gap, None, b"", window.start - gap, problem


def _number(text: str | None) -> int | None:
    """The number in a header, if it is one that fits a long."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -1 << 63 <= number < 1 << 63 else None


def read_archives(archives: DataFrame, payloads: bool = True, complete: bool = False) -> DataFrame:
    """Read the archives named in column ``archive``; one row per record and per damaged gap.

    Columns: ``archive, offset, page_id, record_type, refers_to, url,
    payload_bytes, payload_digest, payload, gap_bytes, problem``.  Size and
    digest of a response are taken from the payload that was read; a revisit
    has those that it declares.  Rows with ``problem`` are quarantined gaps:
    their bytes are ``offset`` up to ``offset + gap_bytes`` of the archive.
    ``payloads=False`` leaves the payloads out.  With ``complete``, reading
    fails if an archive has another number of sound records than its column
    ``records`` says.  Archives are streamed, so their size doesn't matter.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("page_id", pa.int64()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                            ("gap_bytes", pa.int64()), ("problem", pa.string())])
        rows, held = [], 0
        for name, *written in (x for b in batches for x in zip(*(c.to_pylist() for c in b.columns))):
            system, path = _open(name)
            sound = 0
            with system.open_input_stream(path, compression=None) as stream:
                for offset, head, block, gap, problem in read_records(stream):
                    if head is None:
                        rows.append((name, offset, None, None, None, None, None, None, None, gap, problem))
                    else:
                        sound += 1
                        http, _, payload = block.partition(_HEAD_END)
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        if head.get("warc-type") == "revisit":
                            declared = re.search(rb"(?i)content-length:\s*(\d{1,18})", http)
                            size = int(declared[1]) if declared else None
                            digest = head.get("warc-payload-digest", "").rpartition(":")[2]
                        rows.append((name, offset, _number(head.get("x-page-id")), head.get("warc-type"),
                                     _number(head.get("x-refers-to-page-id")), head.get("warc-target-uri"),
                                     size, digest, payload if payloads else None, 0, None))
                        held += len(payload) if payloads else 0
                    if len(rows) >= 5000 or held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if complete and [sound] != written:
                raise ValueError(f"{name} has {sound} sound records, but {written[0]} were written")
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    return archives.select("archive", *["records"] * complete).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive all pages and read the archives back: how each page is stored, with its payload's size and digest."""
    folder = new_location(spark, "warc")
    written = folder + "-archives.parquet"
    write_archives(spark.read.parquet(f"{warehouse}/pages.parquet"), folder).write.parquet(written)
    archives = spark.read.parquet(written)
    spread = archives.repartition(max(1, spark.sparkContext.defaultParallelism), F.xxhash64("archive"))
    return read_archives(spread, payloads=False, complete=True).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
