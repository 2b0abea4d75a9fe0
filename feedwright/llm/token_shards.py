"""Writes a corpus as binary token files and reads documents back by position.

A shard is two files. ``NNNNN.ids`` holds the token ids of its documents one after another, as
little-endian unsigned integers of 2 bytes (4 for large vocabularies). ``NNNNN.index`` holds the
document ids and the boundaries, Elias-Fano encoded: each boundary's low bits are packed side by
side, its high bits become one set bit each in a bitmap, about ``2 + log2(tokens / documents)`` bits
a document. A boundary is found again by selecting the n-th set bit, with no table of 64-bit offsets.
"""

from __future__ import annotations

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

from feedwright.llm.storage import checkpointed
from feedwright.llm.tokens import text_encoder

_HEADER = "<8sIIQQQ"
_MAGIC = b"TOKSHRD1"
_READ_TOKENS = 1 << 20


class EliasFano:
    """A sorted sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, universe: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.universe, self.low, self.high = count, universe, low, high
        ones = np.bitwise_count(high.view("<u8")).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])  # set bits before each word of the bitmap

    @staticmethod
    def low_width(count: int, universe: int) -> int:
        return max(0, (universe // max(count, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        """``values`` in ascending order, each at most ``universe``."""
        width = cls.low_width(len(values), universe)
        bits = (values[:, None] >> np.arange(width)) & 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        places = (values >> width) + np.arange(len(values))
        words = (len(values) + (universe >> width)) // 64 + 1
        high = np.zeros(words * 64, np.uint8)
        high[places] = 1
        return cls(len(values), universe, low, np.packbits(high, bitorder="little"))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The values at the given places of the sequence."""
        word = np.searchsorted(self._before, ranks, side="right") - 1
        inside = np.unpackbits(self.high.reshape(-1, 8)[word], axis=1, bitorder="little")
        nth = np.cumsum(inside, axis=1, dtype=np.uint8) <= (ranks - self._before[word])[:, None]
        place = word * 64 + nth.sum(axis=1)
        width = self.low_width(self.count, self.universe)
        at = ranks[:, None] * width + np.arange(width)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return ((place - ranks) << width) + (bits.astype(np.int64) << np.arange(width)).sum(axis=1)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shards: int) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return one row for each shard.

    ``path`` is a new folder that all executors share. A document is its text's ids and then
    ``end_id``; a null or empty text is the end id alone. Rows with equal ids are all kept, ordered by
    text; null ids come first. A task that runs again replaces its shard's files with equal ones.
    Columns: ``shard``, ``documents``, ``tokens``, ``start`` (tokens in all shards before it).
    """
    width = 2 if text_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encoder = TaskContext.get().partitionId(), text_encoder(tokenizer)
        system, folder = _open_folder(path)
        system.create_dir(folder, recursive=True)
        name, attempt = f"{folder}/{shard:05d}", uuid.uuid4().hex
        doc_ids, lengths = [], []
        with system.open_output_stream(f"{name}.ids.{attempt}") as out:
            for batch in batches:
                doc_ids.append(batch[0])
                for text in batch[1]:
                    ids = encoder.encode(text.as_py()) + end
                    lengths.append(len(ids) // 4)
                    out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
        if lengths:
            stops = np.cumsum(lengths)
            index = EliasFano.encode(stops, int(stops[-1]))
            known = pa.chunked_array(doc_ids)
            with system.open_output_stream(f"{name}.index.{attempt}") as out:
                out.write(struct.pack(_HEADER, _MAGIC, width, known.null_count, len(stops), int(stops[-1]), len(index.low)))
                out.write(known.fill_null(0).to_numpy().astype("<i8").tobytes())
                out.write(index.low.tobytes())
                out.write(index.high.tobytes())
            for kind in ("ids", "index"):
                system.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
            row = [[shard], [len(stops)], [int(stops[-1])]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in row], ["shard", "documents", "tokens"])
        else:
            system.delete_file(f"{name}.ids.{attempt}")

    written = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "shard long, documents long, tokens long")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return checkpointed(written).withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(spark: SparkSession, shards: DataFrame, path: str) -> DataFrame:
    """Every document as its files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``shards`` is what ``write_token_shards`` returned. ``start`` counts the tokens of all documents
    before; the checksum covers the ids as little-endian unsigned 32-bit integers, end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _open_folder(path)
        for batch in batches:
            for shard, shard_start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                with system.open_input_stream(f"{folder}/{shard:05d}.index") as file:
                    magic, width, nulls, count, total, low = struct.unpack(_HEADER, file.read(struct.calcsize(_HEADER)))
                    if magic != _MAGIC:
                        raise ValueError(f"{folder}/{shard:05d}.index is no shard index")
                    doc_ids = np.frombuffer(file.read(8 * count), "<i8")
                    low_bits = np.frombuffer(file.read(low), np.uint8)
                    index = EliasFano(count, total, low_bits, np.frombuffer(file.read(), np.uint8))
                with system.open_input_stream(f"{folder}/{shard:05d}.ids") as file:
                    for first in range(0, count, 4096):
                        ranks = np.arange(first, min(first + 4096, count))
                        stops = index.select(ranks)
                        starts = np.concatenate([index.select(ranks[:1] - 1) if first else [0], stops[:-1]])
                        sums = []
                        for length in (stops - starts).tolist():
                            crc = 0
                            while length:
                                take = min(length, _READ_TOKENS)
                                crc = zlib.crc32(np.frombuffer(file.read(take * width), f"<u{width}").astype("<u4"), crc)
                                length -= take
                            sums.append(crc)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids[ranks], pa.int64(), mask=ranks < nulls),
                                pa.array(starts + shard_start, pa.int64()),
                                pa.array(stops - starts, pa.int64()),
                                pa.array(sums, pa.int64()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    places = shards.select("shard", "start")
    return places.repartition(max(1, places.count()), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
