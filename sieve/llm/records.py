"""Token ids in length-delimited binary record files with an offset index.

Each record is one document: the length of its payload as an unsigned 64-bit
integer, a masked checksum of those eight bytes, the payload, and a masked
checksum of the payload. The payload holds the document id and the token ids,
two bytes each where every id of the document allows it. All numbers are
little-endian. Masking a checksum keeps it distinct from one computed over data
that itself contains checksums. Beside each record file lies an index with the
offset of every record, so that a reader can fetch records in any order.

The format is a Spark data source, so Spark deals out the work, retries lost
tasks and commits: only files of successful tasks enter the table's listing.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from sieve.llm.documents import read_documents, whole_text
from sieve.llm.tokens import id_lists, library_encoder, text_blocks, vocabulary_file
from sieve.session import new_workspace

FORMAT = "token_records"
LISTING = "listing.json"
SCHEMA = "id bigint, start bigint, ids array<int>, ids_crc32 bigint"
HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
PAYLOAD = struct.Struct("<qBB")  # document id, whether there is one, bytes per token id
READ_BLOCK = 4_000_000
END_ID = 1


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record for a document."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = PAYLOAD.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + TAIL.pack(masked_checksum(length)) + payload + TAIL.pack(masked_checksum(payload))


def read_frame(stream) -> tuple[int | None, np.ndarray] | None:
    """The next record of a stream; None at its end, an error where it is damaged."""
    head = stream.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_checksum(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("a record's length is damaged")
    length = HEAD.unpack(head)[0]
    payload, tail = stream.read(length), stream.read(TAIL.size)
    if len(tail) < TAIL.size or masked_checksum(payload) != TAIL.unpack(tail)[0]:
        raise ValueError("a record's content is damaged")
    doc_id, known, width = PAYLOAD.unpack_from(payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=PAYLOAD.size)


@dataclass
class RecordFile(WriterCommitMessage, InputPartition):
    """One record file: its place in the table, its name, its records and token ids."""

    position: int
    name: str
    records: int
    tokens: int
    start: int = 0


class RecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool = False):
        self.path = path
        self.overwrite = overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> RecordFile:
        """Write one partition's (id, little-endian 32-bit ids) rows in their order."""
        files, folder = pafs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        position = TaskContext.get().partitionId()
        name = f"part-{position:06d}-{uuid.uuid4().hex}"
        offsets, offset, tokens = [], 0, 0
        with files.open_output_stream(f"{folder}/{name}.records") as out:
            for batch in iterator:
                for doc_id, ids in zip(batch.column(0), batch.column(1)):
                    values = np.frombuffer(ids.as_buffer(), "<u4")
                    record = frame(doc_id.as_py(), values)
                    out.write(record)
                    offsets.append(offset)
                    offset += len(record)
                    tokens += len(values)
        with files.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        return RecordFile(position, name, len(offsets), tokens)

    def commit(self, messages: list[RecordFile | None]) -> None:
        """List the files in order, each with the number of token ids before it.

        New files follow those already listed, or replace them when overwriting.
        """
        files, folder = pafs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        listed = files.get_file_info(f"{folder}/{LISTING}").type == pafs.FileType.File
        earlier = list_files(self.path) if listed and not self.overwrite else []
        listing = [vars(file) for file in earlier]
        start = sum(file.tokens for file in earlier)
        for file in sorted((m for m in messages if m), key=lambda m: m.position):
            listing.append(vars(file) | {"position": len(listing), "start": start})
            start += file.tokens
        with files.open_output_stream(f"{folder}/{LISTING}") as out:
            out.write(json.dumps(listing).encode())


class RecordReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[RecordFile]:
        return list_files(self.path)

    def read(self, partition: RecordFile) -> Iterator[pa.RecordBatch]:
        """Rows of SCHEMA, record by record, with checksums verified."""
        files, folder = pafs.FileSystem.from_uri(self.path)
        if not isinstance(partition, RecordFile):  # a table without files
            return
        start = partition.start
        with files.open_input_stream(f"{folder}/{partition.name}.records", buffer_size=1 << 20) as stream:
            rows: list[tuple[int | None, int, bytes]] = []
            size = 0
            while record := read_frame(stream):
                ids = record[1].astype("<u4").tobytes()
                rows.append((record[0], start, ids))
                start += len(record[1])
                size += len(ids)
                if size > READ_BLOCK:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    ids, starts, encoded = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(starts, pa.int64()),
            id_lists(list(encoded)),
            pa.array([zlib.crc32(e) for e in encoded], pa.int64()),
        ],
        names=["id", "start", "ids", "ids_crc32"],
    )


class TokenRecords(DataSource):
    """``spark.read`` and ``df.write`` with format ``token_records`` and a path."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RecordReader:
        return RecordReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> RecordWriter:
        return RecordWriter(self.options["path"], overwrite)


def list_files(path: str) -> list[RecordFile]:
    """The record files of a table in the order of their documents."""
    files, folder = pafs.FileSystem.from_uri(path)
    with files.open_input_stream(f"{folder}/{LISTING}") as stream:
        return [RecordFile(**entry) for entry in json.loads(stream.read())]


def fetch(path: str, file: RecordFile, numbers: list[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """Single records of a file in any order, found through its offset index."""
    files, folder = pafs.FileSystem.from_uri(path)
    with files.open_input_file(f"{folder}/{file.name}.index") as index:
        offsets = np.frombuffer(index.read(), "<u8")
    with files.open_input_file(f"{folder}/{file.name}.records") as stream:
        for number in numbers:
            stream.seek(int(offsets[number]))
            yield read_frame(stream)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """``id`` and ``ids`` (little-endian 32-bit integers, the end id last) per document."""
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part, texts in text_blocks(batch, 1):
                encoded = pa.array([ids + end for ids in encode(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), encoded], names=["id", "ids"])

    return docs.select(
        F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text")
    ).mapInArrow(run, "id bigint, ids binary")


def write_records(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write all documents as token records in ascending order of their ids.

    A table that is already there is continued.

    A NULL text is an empty one, of which only the end id is written; rows
    without an id come first; repeated rows are written as often as they occur.
    """
    docs.sparkSession.dataSource.register(TokenRecords)
    ordered = docs.select(id_col, text_col).orderBy(id_col)
    encode_documents(ordered, tokenizer_file, id_col, text_col).write.format(FORMAT).mode(
        "append"
    ).save(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, ids, ids_crc32`` per document; start counts the ids before it."""
    spark.dataSource.register(TokenRecords)
    return spark.read.format(FORMAT).load(path)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them as records, and report what the files hold."""
    path = f"{new_workspace(spark, 'records')}/tokens"
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    write_records(read_documents(spark, folder), path, vocabulary_file("word_bpe_49k.json"))
    return read_records(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )
