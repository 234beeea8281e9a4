"""Packing tokenised documents into training sequences: bounded-space online best fit."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.word_ids import word_ids

END = (0).to_bytes(4, "little")


class OpenBins:
    """At most ``most`` sequences that still take pieces.

    Bit f of ``free`` is set while some open sequence has f free places, so the
    tightest fit for a piece is the lowest set bit from its length on.
    """

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.free, self.open = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        own = self.by_free[free]
        sequence = own.pop()
        if not own:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The piece's sequence and its place there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            free, sequence = self.size, self.next
            self.next += 1
        if rest := free - length:
            self.by_free[rest].append(sequence)
            self.free |= 1 << rest
            self.open += 1
        return sequence, self.size - free


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, open_bins: int = 4096, with_ids: bool = False) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    Each document's token ids are followed by id 0. Only documents longer than
    ``size`` are cut, into pieces of that length. A sequence is filled from place
    0 without gaps and never holds more than ``size`` tokens. ``with_ids`` adds
    the ids of each piece, as little-endian unsigned 32-bit integers.

    Every task packs its own documents and keeps ``open_bins`` sequences open, so
    memory doesn't follow the data and a lost task can run again alone. A null
    text is empty and takes one token. Null and repeated ids are packed row by
    row, and other columns are ignored.
    """
    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    kinds = [pa.int32(), *[pa.int64()] * 5] + [pa.binary()] * with_ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_ids(tokenizer)
        bins = OpenBins(size, open_bins, TaskContext.get().partitionId() << 40)
        try:
            for batch in batches:
                rows = []
                for row, text in enumerate(batch.column(1)):
                    ids = tokens.of_text(text.as_py() or "") + END
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        rows.append((row, piece, at // 4, len(part) // 4, crc32(part), *bins.place(len(part) // 4), part)[:7 + with_ids])
                if rows:
                    row, *columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), *map(pa.array, columns, kinds)], names)
        finally:
            tokens.forget()
            pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text_")).mapInArrow(
        packed, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
                + ", ids binary" * with_ids)
