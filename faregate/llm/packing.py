"""Packing of documents into token sequences of a fixed size by best-fit decreasing.

Documents longer than a sequence are cut into full pieces, with the remainder first, so
that only a document's first piece can be short. Pieces are placed from the longest to
the shortest, each into the open sequence with the least room that still takes it. A
segment tree over the possible amounts of remaining room finds that sequence in
logarithmic time.

Documents are tokenized once, and their pieces are spread at random over packing groups of
about ``group_documents`` first pieces in one shuffle, which also sorts them. A task then
places a group's pieces as they stream in. It holds open sequences only: full ones leave at
once, so a very long document needs no more memory than a short one. Every group sees the
same mix of lengths, so groups cost at most about one part-filled sequence each: well under
one in a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.tokens import ByteLevelEncoder, kept
from faregate.llm.words import slices

class RoomTree:
    """Counts open bins by remaining room; finds the least room that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, by: int = 1) -> None:
        i = room + self.leaves
        while i:
            self.count[i] += by
            i >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open bin has."""
        i = need + self.leaves
        if self.count[i]:
            return need
        while i > 1:
            if not i & 1 and self.count[i + 1]:
                i += 1
                while i < self.leaves:
                    i = 2 * i if self.count[2 * i] else 2 * i + 1
                return i - self.leaves
            i >>= 1
        return None


class BestFit:
    """Places sizes one after the other, each into the open bin with the least room for it."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.tree = RoomTree(capacity)
        self.open: dict[int, list[int]] = {}
        self.bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """The number of the bin and the offset in it. No size may exceed the capacity."""
        room = self.tree.tightest(size)
        if room is None:
            room, at = self.capacity, self.bins
            self.bins += 1
        else:
            at = self.open[room].pop()
            self.tree.add(room, -1)
        if room > size:
            self.open.setdefault(room - size, []).append(at)
            self.tree.add(room - size)
        return at, self.capacity - room


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids and its ``end_id``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before
    it), ``length`` and ``ids`` as little-endian bytes, two per id for a vocabulary that fits
    and four otherwise. A null or empty text is one piece holding ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(ByteLevelEncoder, tokenizer)
        for batch in slices(batches, max_bytes=2 << 20):
            found, at = encoder.encode(batch.column(1))
            ids = np.insert(found, at[1:], end_id).astype(id_type(encoder.vocabulary_size))
            sizes = np.diff(at) + 1
            n = -(-sizes // capacity)
            first = np.cumsum(n) - n
            owner = np.repeat(np.arange(len(n)), n)
            length = np.full(len(owner), capacity, np.int64)
            length[first] = sizes - (n - 1) * capacity
            begin = np.cumsum(length) - length
            piece = np.arange(len(owner)) - first[owner]
            limits = (np.append(begin, len(ids)) * ids.itemsize).astype(np.int32)
            data = pa.BinaryArray.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(limits), pa.py_buffer(ids)])
            columns = [batch.column(0).take(pa.array(owner)), *map(pa.array, (piece, begin - begin[first][owner], length)), data]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary")


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


SEQUENCE = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())]))),
    ]
)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, group_documents: int = 10_000) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most ``capacity``.

    One row per sequence: ``sequence_id``, ``n_tokens``, its ``ids`` as little-endian unsigned
    32-bit integers, and its ``pieces`` in the order of the ids. Each piece has its ``offset``
    and ``length`` in the sequence, its ``doc_id``, and its number ``piece`` and ``start`` in the
    document. Texts are taken whole, a null or empty one gives its ``end_id`` alone, repeated
    rows and null ids are packed like any other, and other columns are left out.
    """
    groups = max(1, -(-docs.count() // group_documents))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_type(kept(ByteLevelEncoder, tokenizer).vocabulary_size)
        group, fit, waiting, done = None, None, {}, []

        def close(number: int, parts: list[tuple[bytes, dict]]) -> None:
            ids = np.frombuffer(b"".join(p[0] for p in parts), kind)
            done.append((number * groups + group, len(ids), ids.astype("<u4").tobytes(), [p[1] for p in parts]))

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), SEQUENCE)], schema=SEQUENCE)
            done.clear()
            return batch

        def rest() -> Iterator[pa.RecordBatch]:
            while waiting:
                close(*waiting.popitem())
                if len(done) >= 1000 or not waiting:
                    yield taken()

        for batch in batches:
            for its_group, doc_id, piece, start, length, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if its_group != group:
                    yield from rest()
                    group, fit = its_group, BestFit(capacity)
                number, offset = fit.place(length)
                parts = waiting.setdefault(number, [])
                parts.append((ids, {"offset": offset, "length": length, "doc_id": doc_id, "piece": piece, "start": start}))
                if offset + length == capacity:
                    close(number, waiting.pop(number))
                if len(done) >= 1000:
                    yield taken()
        if done:
            yield taken()
        yield from rest()

    # Every piece of a document draws its own group.
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group")
    pieces = token_pieces(docs, tokenizer, capacity, end_id).select(drawn, "*").repartition(groups, "group")
    schema = "sequence_id long, n_tokens long, ids binary, pieces array<struct<offset: long, length: long, doc_id: long, piece: int, start: long>>"
    return pieces.sortWithinPartitions("group", F.desc("length"), "doc_id", "piece").mapInArrow(pack, schema)


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """The place of every piece in the sequences of ``pack_documents``, and ``ids_crc32`` over its ids there."""
    ids = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    return pieces.select("p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset")
