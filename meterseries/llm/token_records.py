"""Token sequences in binary files of length-delimited records, with an index for shuffled reads.

A record file holds one frame for each document:

    length of the payload         8 bytes
    masked CRC-32 of the length   4 bytes
    payload
    masked CRC-32 of the payload  4 bytes

The payload is the document id (8 bytes), 1 or 0 for whether there is an id
(2 bytes), the bytes of each token id (2 bytes), and the token ids.  Ids take 2
bytes if the tokenizer has at most 65,536, or else 4.  All numbers are little-endian.
Checksums are masked (rotated, plus a constant), because a CRC of data that
holds its own CRC is weak.  Beside each file lies an index with the offset of
each frame (8 bytes each), so readers can pick records in any order.

Documents are in ascending order of their ids: first by file, then within it.
"""

from __future__ import annotations

import os
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, lists
from meterseries.llm.pieces import separators, word_codes
from meterseries.llm.words import SPACES, ranges, text_blocks
from meterseries.workspace import new_location

#: A record file is closed when it has this many bytes.
FILE_BYTES = 128 << 20
#: Words whose tokens a Python worker remembers.
KNOWN_WORDS = 1_000_000
#: Token that ends each document of the ready-made job.
END_ID = 2

_SPACE = separators(SPACES)
#: Kinds of bytes between which every word-level pattern cuts: 1 letters and digits, 2 sentence marks.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[b for b in range(128) if chr(b).isalnum()]] = 1
_KINDS[list(b".,;:!?")] = 2
_HEAD = struct.Struct("<QI")
_OWNER = struct.Struct("<qHH")
_CRC = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits, plus 0xa282ead8."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Encoder:
    """Token ids of whole texts.

    With ``by_word`` each distinct word is encoded once and remembered.  This
    gives the ids of the whole text for tokenizers that drop white space and
    never join letters with sentence marks; others need ``by_word=False``.
    """

    def __init__(self, tokenizer: str, by_word: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self.size = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 1
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a text column, and their number in each row."""
        if not self.by_word:
            found = self._encode([t or "" for t in texts.to_pylist()])
            return np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        words, codes, per_row = word_codes(texts, _SPACE, kinds=_KINDS)
        words = words.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self.known.update(zip(new, self._encode([w.decode() for w in new])))
        found = [self.known[w] for w in words]
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        flat = np.frombuffer(b"".join(found), "<u4")
        counts = sizes[codes]
        total = np.append(0, np.cumsum(counts))
        rows = np.append(0, np.cumsum(per_row))
        return flat[ranges((np.cumsum(sizes) - sizes)[codes], counts)], np.diff(total[rows])


_encoders: dict[tuple[int, bool], Encoder] = {}


def _encoder(tokenizer: str, by_word: bool) -> Encoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    key = (hash(tokenizer), by_word)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer, by_word)
    return _encoders[key]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri) if "://" in uri or uri[:5] == "file:" else uri)


class _Writer:
    """Record files of one task, each with its index."""

    def __init__(self, folder: str, part: int, file_bytes: int, width: int):
        self.width = width
        self.folder, self.part, self.file_bytes, self.number, self.out = folder, part, file_bytes, 0, None
        self.system, self.top = _open(folder)
        self.system.create_dir(self.top, recursive=True)

    def add(self, doc_id: int | None, ids: np.ndarray) -> tuple | None:
        """Write one record; returns the file's row for the table of files once it is full."""
        if self.out is None:
            self.name, self.offsets, self.size, self.tokens = uuid.uuid4().hex, [], 0, 0
            self.out = self.system.open_output_stream(posixpath.join(self.top, f"{self.name}.records"), compression=None)
        payload = _OWNER.pack(doc_id or 0, doc_id is not None, self.width) + ids.astype(f"<u{self.width}").tobytes()
        length = struct.pack("<Q", len(payload))
        frame = b"".join((length, _CRC.pack(masked_crc(length)), payload, _CRC.pack(masked_crc(payload))))
        self.out.write(frame)
        self.offsets.append(self.size)
        self.size, self.tokens = self.size + len(frame), self.tokens + len(ids)
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> tuple | None:
        if self.out is None:
            return None
        self.out.close()
        self.out = None
        with self.system.open_output_stream(posixpath.join(self.top, f"{self.name}.index"), compression=None) as index:
            index.write(np.array(self.offsets, "<u8").tobytes())
        self.number += 1
        return self.part, self.number, posixpath.join(self.folder, self.name), len(self.offsets), self.tokens


FILES = "part int, number int, file string, records long, tokens long"
_FILES = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("records", pa.int64()),
                    ("tokens", pa.int64())])


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, by_word: bool = True,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode ``doc_id, text`` and write record files below ``folder``; returns the files, in order.

    ``tokenizer`` is the content of a tokenizer file.  ``end_id`` is put after
    each document.  Null text is empty.  Rows that repeat a document are
    written as often as they come; rows without an id come first.  An empty
    table gives no files.

    The returned table is ``file, records, tokens, start``, with ``start`` the
    number of tokens in all files before it.  A task that is run again writes
    files of other names, and only those in the table count.
    """
    spark = docs.sparkSession
    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, done = _encoder(tokenizer, by_word), None, []
        for block in text_blocks(batches):
            out = out or _Writer(folder, TaskContext.get().partitionId(), file_bytes,
                                 2 if max(encode.size, (end_id or 0) + 1) <= 1 << 16 else 4)
            ids, counts = encode(block.column("text"))
            if end_id is not None:
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            ends = np.cumsum(counts)
            for doc_id, start, end in zip(block.column("doc_id").to_pylist(), (ends - counts).tolist(), ends.tolist()):
                done.append(out.add(doc_id, ids[start:end]))
        done = [row for row in [*done, out and out.close()] if row]
        if done:
            yield batch(_FILES, *zip(*done))

    table = new_location(spark, "record-files")
    rows.mapInArrow(write, FILES).write.parquet(table)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(FILES).parquet(table)  # one small row for each file
    return files.select("file", "records", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _read_frame(stream, where: str) -> tuple[int | None, np.ndarray] | None:
    """Document id and token ids of the next frame, with both checksums compared; None at the end of the file."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    length, crc = _HEAD.unpack(head)
    if crc != masked_crc(head[:8]):
        raise ValueError(f"damaged length in {where}")
    rest = stream.read(length + _CRC.size)
    if len(rest) < length + _CRC.size:
        raise ValueError(f"{where} ends within a record")
    payload = rest[:length]
    if _CRC.unpack(rest[length:])[0] != masked_crc(payload):
        raise ValueError(f"damaged record in {where}")
    doc_id, given, width = _OWNER.unpack_from(payload)
    return doc_id if given else None, np.frombuffer(payload, f"<u{width}", offset=_OWNER.size).astype("<u4")


RECORDS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>"
_RECORDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                      ("ids", pa.list_(pa.int64()))])


def _rows(found: list[tuple], with_ids: bool) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*found)
    sizes = np.array([len(x) for x in ids], np.int64)
    column = lists(np.concatenate(ids).astype(np.int64), sizes, pa.int64()) if with_ids else pa.nulls(len(ids), pa.list_(pa.int64()))
    return batch(_RECORDS, doc_ids, starts, sizes, [zlib.crc32(x) for x in ids], column)


def read_records(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """All records of the ``files`` that :func:`write_records` returned.

    ``doc_id, start, n_tokens, ids_crc32, ids``: ``start`` is the number of
    tokens before the document, ``ids_crc32`` the CRC-32 of its ids as 4-byte
    little-endian numbers.  ``with_ids=False`` leaves the ids null.  A wrong
    checksum, or another number of records than was written, is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, records, start in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            system, path = _open(f"{name}.records")
            found, held = [], 0
            with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
                while record := _read_frame(stream, name):
                    doc_id, ids = record
                    found.append((doc_id, start, ids))
                    start, held, records = start + len(ids), held + len(ids), records - 1
                    if held >= 1 << 20 or len(found) >= 10_000:
                        yield _rows(found, with_ids)
                        found, held = [], 0
            if records:
                raise ValueError(f"{name} lacks {records} records")
            if found:
                yield _rows(found, with_ids)

    return files.select("file", "records", "start").mapInArrow(read, RECORDS)


def read_shuffled(files: DataFrame, seed: int = 0) -> DataFrame:
    """All records once, in a random order that depends on ``seed`` alone: ``doc_id, ids``.

    Only the offsets are shuffled.  Tasks then fetch their records through
    the index, file by file for each batch of rows.
    """
    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, name in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            system, path = _open(f"{name}.index")
            with system.open_input_stream(path, compression=None) as stream:
                at = np.frombuffer(stream.read(), "<u8")
            for i in range(0, len(at), 100_000):
                part = at[i:i + 100_000]
                yield pa.RecordBatch.from_pydict({"place": pa.array(np.full(len(part), place)), "file": [name] * len(part),
                                                  "at": pa.array(part.astype(np.int64))})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])
        for b in batches:
            names, at = b.column("file").to_pylist(), b.column("at").to_pylist()
            found, stream, open_name = [None] * len(at), None, None
            for i in sorted(range(len(at)), key=lambda i: (names[i], at[i])):
                if names[i] != open_name:
                    if stream is not None:
                        stream.close()
                    system, path = _open(f"{names[i]}.records")
                    stream, open_name = system.open_input_file(path), names[i]
                stream.seek(at[i])
                found[i] = _read_frame(stream, open_name)
            if stream is not None:
                stream.close()
                ids = [x for _, x in found]
                yield batch(schema, [d for d, _ in found],
                            lists(np.concatenate(ids).astype(np.int64), np.array([len(x) for x in ids]), pa.int64()))

    turn = F.xxhash64(F.lit(seed), "place", "at")
    return (files.select("start", "file").mapInArrow(offsets, "place long, file string, at long")
            .repartitionByRange(turn).sortWithinPartitions(turn, "place", "at").select("file", "at")
            .mapInArrow(fetch, "doc_id long, ids array<long>"))


def tokenized_documents(spark: SparkSession, warehouse: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as record files and read them back: where each one's tokens lie, and their checksum.

    The default tokenizer is ``word_bpe_49k.json`` of the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = write_records(spark.read.parquet(f"{warehouse}/documents.parquet"), new_location(spark, "records"), tokenizer, END_ID)
    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism), F.xxhash64("file"))
    return read_records(spread, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
