"""Packs tokenized documents into fixed-length training sequences.

``token_pieces`` measures every document in tokens and cuts only those that exceed a sequence;
``pack_pieces`` then places the pieces by the sum-of-squares rule: a piece goes where the squared
counts of open sequences, taken per number of free places, become smallest. That keeps sequences
of all remainders at hand, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed
from feedwright.llm.tokens import text_encoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces that one task packs. Each group leaves at most a few sequences part empty.
GROUP_PIECES = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row for each piece of each document: its place in the document, length and checksum.

    A document is its text's ids and then ``end_id``; a null or empty text is the end id alone. Only
    a document longer than ``capacity`` is cut, into pieces of that length; the first takes what is
    left over. ``ids_crc32`` covers the piece's ids as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def place_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece, placed in the given order."""
    open_count = np.zeros(capacity + 1, dtype=np.int64)  # by number of free places
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for row, length in enumerate(lengths.tolist()):
        # Moving a sequence from g to g - length free places changes the sum by 2 * (after - before) + 2,
        # opening one by 2 * after + 1; full and unopened sequences don't count.
        before = open_count[length:capacity]
        free = capacity
        if before.any():
            change = 2 * (open_count[: capacity - length] - before) + 2
            change[0] -= 1
            change[before == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * open_count[capacity - length] + 1:
                free = best + length
        if free == capacity:
            sequence[row], used = used, used + 1
        else:
            sequence[row] = waiting[free].pop()
            open_count[free] -= 1
        offset[row] = capacity - free
        if free > length:
            waiting[free - length].append(int(sequence[row]))
            open_count[free - length] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length``, ...) with ``sequence_id`` and ``offset`` added.

    Pieces are dealt evenly into groups of about ``group_pieces``, each packed in one task. Within a
    group those of an eighth of a sequence or more come first, longest first, then the short ones in
    mixed order, which fill the gaps. Every length must lie between 1 and ``capacity``. Pieces that
    repeat another's ``doc_id`` and ``piece`` are packed like any other. An empty table gives an empty one.
    """
    pieces = checkpointed(pieces)
    groups = -(-pieces.count() // group_pieces) or 1
    spread = F.xxhash64(F.monotonically_increasing_id())  # stable, as the pieces are stored
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        long = rows["length"].to_numpy() >= capacity // 8
        order = np.lexsort((rows["_spread"], np.where(long, -rows["length"], 0), ~long))
        rows = rows.iloc[order]
        sequence, offset = place_by_sum_of_squares(rows["length"].to_numpy(), capacity)
        group = int(rows["_group"].iloc[0])
        return rows.drop(columns=["_spread", "_group"]).assign(sequence_id=sequence * groups + group, offset=offset)

    return (
        pieces.withColumns({"_spread": spread, "_group": F.pmod(F.xxhash64(F.lit("group"), spread), F.lit(groups))})
        .groupBy("_group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )
