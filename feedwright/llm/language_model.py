"""Scores texts with a byte-level language model learned from the corpus by partial matching.

The model counts which byte follows each context of up to five bytes: a trie, held as tables of contexts
and counts that grow with the corpus. A byte not seen after the longest context is coded by an escape and
then after the next shorter one, where bytes seen after the longer context no longer count (exclusion).
With a fixed trie, a byte's probability depends on the five bytes before it only, so each distinct run of
six bytes is priced once.

To score, texts are dealt into blocks. A block asks for the prices of its own distinct runs and the counts of
its words; no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrow_text import WINDOW_BYTES, text_bytes, word_hashes
from feedwright.llm.storage import checkpointed

CONTEXT = 5
END = 0xFF  # closes every text; never part of UTF-8
_RUN, _WORD = 0, 1
BLOCK_BYTES = 16 << 20

#: What each distinct byte after a context gives from its count to the escape.
DISCOUNT = 0.5


def byte_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each byte and end mark of the texts with the five bytes before it as one number, in windows.

    Bytes before a text's start are zero. Comes with the number of symbols in earlier windows.
    """
    raw, offsets = text_bytes(texts)
    ends, at, done, place = offsets[1:], 0, 0, 0
    before = np.zeros(CONTEXT, np.uint8)
    border = np.array([END] + [0] * CONTEXT, np.uint8)
    while done < len(ends):
        stop = min(len(raw), at + WINDOW_BYTES)
        closed = int(np.searchsorted(ends, stop, side="right"))
        borders = np.repeat(ends[done:closed] - at, len(border))
        symbols = np.insert(raw[at:stop], borders, np.tile(border, closed - done))
        counted = np.insert(np.ones(stop - at, bool), borders, np.tile(border == END, closed - done))
        stream = np.concatenate([before, symbols]).astype(np.int64)
        runs = np.zeros(len(symbols), np.int64)
        for step in range(CONTEXT + 1):
            runs = (runs << 8) | stream[step : step + len(symbols)]
        runs = runs[counted]
        yield place, runs
        place, at, done = place + len(runs), stop, closed
        before = np.concatenate([before, symbols[-CONTEXT:]])[-CONTEXT:]


def _distinct(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often they occur, window by window."""
    keys, counts = [], []
    for part in parts:
        k, c = np.unique(part, return_counts=True)
        keys.append(k)
        counts.append(c)
    every, which = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_inverse=True)
    return every, np.bincount(which, np.concatenate([np.zeros(0), *counts]), len(every)).astype(np.int64)


def _counts(texts: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
    return [
        (_RUN, *_distinct(runs for _, runs in byte_runs(texts))),
        (_WORD, *_distinct([word_hashes(texts)[0].view(np.int64)])),
    ]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and words of each batch with their number in texts to learn from (0 if only others have them)."""
    for batch in batches:
        held_out = batch["held_out"]
        for learn in (True, False):
            texts = batch["text"].filter(pc.invert(held_out) if learn else held_out)
            for kind, keys, counts in _counts(texts):
                counts = counts if learn else np.zeros_like(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "count"]
                )


def _wanted(block: pa.Table) -> pa.Table:
    """The distinct runs and words of a block."""
    found = [_counts(batch["text"]) for batch in block.select(["text"]).to_batches()]
    kinds, keys = [], []
    for kind in (_RUN, _WORD):
        every = np.unique(np.concatenate([x[kind][1] for x in found]))
        keys.append(every)
        kinds.append(np.full(len(every), kind, np.int32))
    keys = np.concatenate(keys)
    number = np.full(len(keys), block["block"][0].as_py(), np.int64)
    return pa.table({"block": number, "kind": np.concatenate(kinds), "key": keys})


def _score(tokens: int, distinct: int, learned: int):
    """Adds up the prices of each text of a block."""

    def run(block: pa.Table, prices: pa.Table) -> pa.Table:
        known = []
        kinds, keys, values = (prices[c].to_numpy() for c in ("kind", "key", "value"))
        for kind in (_RUN, _WORD):
            mine = np.flatnonzero(kinds == kind)
            mine = mine[np.argsort(keys[mine])]
            known.append((keys[mine], values[mine]))
        (runs, run_prices), (words, word_counts) = known
        price = lambda count: np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))
        out = []
        for batch in block.to_batches():
            texts = batch["text"]
            _, offsets = text_bytes(texts)
            starts = offsets[:-1] + np.arange(len(texts))  # with one end mark for each earlier text
            score = np.zeros(len(texts))
            for place, found in byte_runs(texts):
                if not len(found):
                    continue
                first = int(np.searchsorted(starts, place, side="right")) - 1
                last = int(np.searchsorted(starts, place + len(found)))
                cuts = np.maximum(starts[first:last] - place, 0)
                score[first:last] += np.add.reduceat(run_prices[np.searchsorted(runs, found)], cuts)
            hashes, bounds = word_hashes(texts)
            counts = word_counts[np.searchsorted(words, hashes.view(np.int64))] if len(hashes) else np.zeros(0)
            sums, seen = (np.concatenate([[0], np.cumsum(x)]) for x in (price(counts), counts > 0))
            out.append(
                pa.table(
                    {
                        "doc_id": batch["doc_id"],
                        "held_out": batch["held_out"],
                        "n_tokens": np.diff(bounds) + 1,
                        "n_known": seen[bounds[1:]] - seen[bounds[:-1]] + int(learned > 0),
                        "train_tokens": np.full(len(texts), tokens, np.int64),
                        "base_score": sums[bounds[1:]] - sums[bounds[:-1]] + price(learned),
                        "score": score,
                    }
                )
            )
        return pa.concat_tables(out)

    return run


def _last_bytes(run: Column, count: int) -> Column:
    return run.bitwiseAND(F.lit((1 << 8 * count) - 1))


def run_prices(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of each run's last byte after the others.

    ``counts`` has every run to price as ``key`` and its ``count`` in the texts to learn from, or 0.
    """
    # Number of symbols seen after each context, by length of the context.
    seen = {CONTEXT: checkpointed(counts.where("count > 0").select("key", "count"))}
    for length in reversed(range(CONTEXT)):
        shorter = seen[length + 1].groupBy(_last_bytes(F.col("key"), length + 1).alias("key")).agg(F.sum("count").alias("count"))
        seen[length] = checkpointed(shorter)
    # Of each context: all symbols, the distinct ones, and how often those come after the next shorter context.
    contexts = {}
    for length, entries in seen.items():
        if length:
            below = seen[length - 1].select(F.col("key").alias("_below"), F.col("count").alias("lower"))
            entries = entries.join(below, _last_bytes(F.col("key"), length) == F.col("_below"))
        else:
            entries = entries.withColumn("lower", F.lit(0).cast("long"))
        contexts[length] = entries.groupBy(F.shiftright("key", 8).alias("context")).agg(
            F.sum("count").alias("all"), F.count(F.lit(1)).alias("distinct"), F.sum("lower").alias("lower")
        )
    direct = seen[CONTEXT].join(contexts[CONTEXT], F.shiftright("key", 8) == F.col("context")).select(
        "key", F.log10((F.col("count") - DISCOUNT) / F.col("all")).alias("value")
    )
    zero = F.lit(0).cast("long")
    rest = counts.where("count = 0").select("key", F.lit(0.0).alias("value"), F.lit(False).alias("found"), zero.alias("out_all"), zero.alias("out_distinct"))
    for length in reversed(range(CONTEXT + 1)):
        symbols = seen[length].select(F.col("key").alias("_symbol"), "count")
        left = F.col("all") - F.col("out_all")
        escape = F.when(left > 0, F.log10(DISCOUNT * (F.col("distinct") - F.col("out_distinct")) / left)).otherwise(0.0)
        step = F.when(F.col("found") | F.col("all").isNull(), 0.0).when(F.col("count").isNotNull(), F.log10((F.col("count") - DISCOUNT) / left)).otherwise(escape)
        rest = (
            rest.join(contexts[length], _last_bytes(F.shiftright("key", 8), length) == F.col("context"), "left")
            .join(symbols, _last_bytes(F.col("key"), length + 1) == F.col("_symbol"), "left")
            .select(
                "key",
                (F.col("value") + step).alias("value"),
                (F.col("found") | F.col("count").isNotNull()).alias("found"),
                F.coalesce("lower", zero).alias("out_all"),
                F.coalesce("distinct", zero).alias("out_distinct"),
            )
        )
    # A byte never seen at all takes an equal part of what the unseen ones share.
    unseen = F.log10(1 / (256 - F.col("out_distinct")).cast("double"))
    return direct.unionByName(rest.select("key", F.when(F.col("found"), F.col("value")).otherwise(F.col("value") + unseen).alias("value")))


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of every whole text; the model learns from rows where ``held_out`` is false or null.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those that occur in texts
    learned from), ``train_tokens`` (tokens learned from), ``base_score`` (log10 probability under smoothed word
    counts, for comparison) and ``score`` (log10 probability under the byte model, end included). Null texts
    count as empty. Words are compared as 64-bit hashes. Repeated rows get a row each.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    size = texts.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    blocks, learned = (size[0] or 0) // block_bytes + 1, size[1] or 0
    counts = texts.mapInArrow(_count, "kind int, key long, count long").groupBy("kind", "key").agg(F.sum("count").alias("count"))
    counts = checkpointed(counts)
    words = counts.where(f"kind = {_WORD}")
    total, distinct = words.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    tokens, distinct = (total or 0) + learned, (distinct or 0) + int(learned > 0)
    prices = run_prices(counts.where(f"kind = {_RUN}")).select(F.lit(_RUN).alias("kind"), "key", "value")
    prices = checkpointed(prices.unionByName(words.select("kind", "key", F.col("count").cast("double").alias("value"))))

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")
    wanted = dealt.groupBy("block").applyInArrow(_wanted, "block long, kind int, key long")
    priced = wanted.join(prices, ["kind", "key"]).select("block", "kind", "key", "value")
    return dealt.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(
        _score(tokens, distinct, learned),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
