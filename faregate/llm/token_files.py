"""Token ids in binary files of bit-plane-shuffled, compressed blocks.

A file holds the ids of consecutive documents in blocks of ``BLOCK`` ids. The four bytes
of each 32-bit id are transposed into byte planes, so that the nearly constant high bytes
lie together, and every plane is compressed with Zstandard. Layout, little-endian:

    "TOKPLANE" | planes of block 0 | planes of block 1 | ... | directory | footer

The directory is a compressed array of int64: per document its id, whether that id is
null, and its number of tokens; then per block the byte offset of each of its four planes
and of its end. The footer has the compressed directory's size, the number of documents
and the number of tokens, as int64. A reader can fetch any block with one range read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.store import new_folder, open_store, stored
from faregate.llm.tokens import WordEncoder, kept
from faregate.llm.words import slices

MAGIC = b"TOKPLANE"
BLOCK = 1 << 16
FOOTER = 24


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of the ids, each compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(p.tobytes(), 1) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one block."""
    raw = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1)
    return np.ascontiguousarray(raw).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; holds at most one unfinished block and the directory in memory."""

    def __init__(self, out):
        self.out = out
        self.out.write(MAGIC)
        self.at = len(MAGIC)
        self.blocks: list[int] = []
        self.docs: list[np.ndarray] = []
        self.rest: list[np.ndarray] = []
        self.waiting = self.tokens = 0

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Appends documents: their ids, numbers of tokens, and all their tokens in a row."""
        known = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.docs.append(np.stack([doc_ids.fill_null(0).to_numpy().astype(np.int64), known, sizes], axis=1))
        self.rest.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        if self.waiting >= BLOCK:
            whole = np.concatenate(self.rest)
            full = len(whole) // BLOCK * BLOCK
            for i in range(0, full, BLOCK):
                self._block(whole[i : i + BLOCK])
            self.rest, self.waiting = [whole[full:]], len(whole) - full

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids):
            self.blocks.append(self.at)
            self.out.write(plane)
            self.at += len(plane)
        self.blocks.append(self.at)

    def close(self) -> tuple[int, int]:
        """Finishes the file; returns its numbers of documents and tokens."""
        if self.waiting:
            self._block(np.concatenate(self.rest))
        docs = np.concatenate(self.docs) if self.docs else np.empty((0, 3), np.int64)
        directory = zstandard.compress(np.concatenate([docs.ravel(), np.array(self.blocks, np.int64)]).tobytes())
        self.out.write(directory)
        self.out.write(np.array([len(directory), len(docs), self.tokens], np.int64).tobytes())
        self.out.close()
        return len(docs), self.tokens


class TokenFile:
    """Reads one file by range: ``docs`` is its document directory, ``read`` any range of ids."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        packed, n_docs, self.tokens = np.frombuffer(source.read_at(FOOTER, size - FOOTER), np.int64).tolist()
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        raw = np.frombuffer(zstandard.decompress(source.read_at(packed, size - FOOTER - packed)), np.int64)
        self.docs = raw[: 3 * n_docs].reshape(-1, 3)
        self.blocks = raw[3 * n_docs :].reshape(-1, 5)
        self._last: tuple[int, np.ndarray] | None = None

    def block(self, k: int) -> np.ndarray:
        if self._last is None or self._last[0] != k:
            at = self.blocks[k]
            raw = self.source.read_at(int(at[4] - at[0]), int(at[0]))
            cut = (at - at[0]).tolist()
            self._last = k, from_planes([raw[a:b] for a, b in zip(cut, cut[1:])])
        return self._last[1]

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted through the file."""
        if start >= stop:
            return np.empty(0, np.uint32)
        parts = [
            self.block(k)[max(0, start - k * BLOCK) : stop - k * BLOCK]
            for k in range(start // BLOCK, (stop - 1) // BLOCK + 1)
        ]
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and writes its ids to ``folder`` in ascending doc_id order.

    Every document ends with ``end_id``; a null or empty text has that id alone. Null doc_ids
    come first, and repeated ones lie side by side. Returns the file list: ``file`` in order,
    ``start`` (ids in the files before it), ``n_docs`` and ``n_tokens``. Each task writes one
    file under a name of its own, so that a repeated attempt never touches a finished file;
    only files in the list count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer, first = f"{uuid.uuid4().hex}.tok", None, None
        words = kept(WordEncoder, tokenizer)
        for batch in slices(batches):
            if writer is None:
                store, path = open_store(folder)
                writer, first = TokenFileWriter(store.open_output_stream(f"{path}/{name}")), batch.column(0)[0].as_py()
            ids, at = words.encode(batch.column(1))
            sizes = np.diff(at) + 1
            writer.add(batch.column(0), sizes, np.insert(ids, at[1:], end_id).astype(np.uint32))
        if writer is not None:
            n_docs, n_tokens = writer.close()
            row = {"file": [name], "first": [first], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), *((c, pa.int64()) for c in list(row)[1:])]))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "file string, first long, n_docs long, n_tokens long"), "token-files")
    # One row per file: few enough for the driver.
    rows = sorted(files.collect(), key=lambda r: (r["first"] is not None, r["first"]))
    starts = np.cumsum([0, *(r["n_tokens"] for r in rows)]).tolist()
    listed = [(r["file"], s, r["n_docs"], r["n_tokens"]) for r, s in zip(rows, starts)]
    return docs.sparkSession.createDataFrame(listed, "file string, start long, n_docs long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and the unsigned CRC-32 of its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    yield from _documents(TokenFile(source), start)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    tasks = max(1, files.count())
    return files.select("file", "start").repartition(tasks).mapInArrow(read, schema)


def _documents(tokens: TokenFile, start: int, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(tokens.docs[:, 2])
    for i in range(0, len(ends), rows):
        docs, stop = tokens.docs[i : i + rows], ends[i : i + rows]
        sums = [zlib.crc32(tokens.read(b - n, b)) for b, n in zip(stop.tolist(), docs[:, 2].tolist())]
        columns = [pa.array(docs[:, 0], mask=docs[:, 1].astype(bool)), pa.array(start + stop - docs[:, 2]), pa.array(docs[:, 2]), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes the token files of ``docs`` to a fresh shared folder and reads them back."""
    folder = new_folder(spark, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id), folder)
