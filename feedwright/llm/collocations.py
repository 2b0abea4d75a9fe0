"""Phrases whose words keep together, from compressed indexes of the corpus.

The corpus is cut into shards of one language, and each shard is stored as an FM-index over its words: the
word before each position, with positions in the order of the words that follow (the Burrows-Wheeler transform,
sorted up to the longest phrase wanted). In that order all occurrences of a phrase stand in one interval.
Sorting the transform links each position to the next one in the text, which gives both extensions of
every interval at once: a phrase and the word before it is one more word long, and what it then begins
with is an interval of the shorter length too.

Phrases are counted length by length. A shard extends only phrases whose two shorter parts are frequent in
the whole corpus, and its counts are summed over all shards by a 64-bit key of the phrase, by which phrases are
told apart. Which phrases are frequent reaches the shards as a bit table of fixed size. A wrong hit in it
costs time, never a count. At last, one of the shards that hold a frequent phrase spells it out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.arrow_text import mix
from feedwright.llm.byte_runs import byte_runs, separators
from feedwright.llm.storage import checkpointed, new_shared_dir

BETWEEN_WORDS = " \t"
BETWEEN_PIECES = ".,;:!?\n\x0b\x0c\r"

#: Text in one shard. Longer texts make shards of their own size.
SHARD_BYTES = 2 << 20

#: Bits of the table that tells frequent phrases (2 to the power of this): 8 MB.
TABLE_BITS = 26
_BUCKET_BITS = 32_768  # of one of Spark's bitmaps

SHARD_SCHEMA = "shard long, lang string, n long, words string, word_hashes binary, before binary"


#: Shards of one task have consecutive numbers from the task's partition times this.
SHARDS_OF_TASK = 1 << 20


def _shard(number: int, lang: str, texts: pa.Array, longest: int) -> pa.RecordBatch:
    """The FM-index of these texts. Word 0 stands between pieces."""
    runs = byte_runs(texts, separators(BETWEEN_WORDS + BETWEEN_PIECES))
    hashes, first, word = np.unique(runs.hashes, return_index=True, return_inverse=True)
    # A piece ends where a text does, or a mark stands between two words.
    marks = np.flatnonzero(separators(BETWEEN_PIECES)[runs.raw])
    piece = np.searchsorted(marks, runs.starts) + np.searchsorted(runs.offsets, runs.starts, side="right")
    gaps = np.flatnonzero(np.diff(piece)) + 1
    text = np.append(np.insert(word + 1, gaps, 0), 0)

    rank, width = text, 1
    while width < longest:  # sort by twice as many words each time
        pairs = rank * (len(text) + 1) + np.roll(rank, -width)
        _, rank = np.unique(pairs, return_inverse=True)
        width *= 2
    order = np.argsort(rank, kind="stable")
    return pa.RecordBatch.from_pydict({
        "shard": [number],
        "lang": [lang],
        "n": [len(word)],
        "words": pc.binary_join(pa.ListArray.from_arrays([0, len(first)], runs.strings(first).cast(pa.string())), " "),
        "word_hashes": [hashes.tobytes()],
        "before": [text[order - 1].astype("<i4").tobytes()],
    })


def _sharder(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        sizes: dict[str, int] = {}
        numbers = count(TaskContext.get().partitionId() * SHARDS_OF_TASK)

        def finish(lang: str) -> pa.RecordBatch:
            sizes.pop(lang)
            return _shard(next(numbers), lang, pa.concat_arrays(held.pop(lang)), longest)

        for batch in (b.slice(start, 500) for b in batches for start in range(0, len(b), 500)):  # copies stay small
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.large_string())
                ends = np.cumsum(np.array(pc.binary_length(texts), dtype=np.int64))
                start = 0
                while start < len(texts):
                    taken = int(ends[start - 1]) if start else 0
                    room = SHARD_BYTES - sizes.get(lang, 0)
                    stop = min(len(texts), int(np.searchsorted(ends, taken + room)) + 1)
                    held.setdefault(lang, []).append(texts.slice(start, stop - start))
                    sizes[lang] = sizes.get(lang, 0) + int(ends[stop - 1]) - taken
                    if sizes[lang] >= SHARD_BYTES or sum(sizes.values()) >= 2 * SHARD_BYTES:
                        yield finish(max(sizes, key=sizes.get))
                    start = stop
        for lang in list(held):
            yield finish(lang)

    return build


def _language_key(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


class _Shard:
    """One shard, read back: all positions in the order of their words, each linked to the one after it."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        stored = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), dtype=kind)
        self.lang = batch["lang"][row].as_py()
        self._words = pc.split_pattern(batch["words"].slice(row, 1), " ").values if "words" in batch.schema.names else None
        before = stored("before", "<i4")
        size = np.uint64(len(before))
        word, after = np.divmod(np.sort(before * size + np.arange(size, dtype=np.uint64)), size)
        self.word, self.after = word.astype(np.int32), after.astype(np.int32)
        self.own = np.append(np.uint64(0), stored("word_hashes", "<u8") + _language_key(self.lang))[self.word]

    def phrases(self, longest: int, frequent: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the key of the phrase at each position, and where both its parts are frequent."""
        keys, whole = mix(self.own), self.word > 0
        yield keys, whole
        for _ in range(1, longest):
            whole = whole & _in_table(frequent, keys)
            keys, whole = mix(self.own + np.uint64(3) * keys[self.after]), whole & whole[self.after]
            yield keys, whole

    def text(self, at: np.ndarray, length: int) -> pa.Array:
        parts = []
        for _ in range(length):
            parts.append(self._words.take(pa.array(self.word[at] - 1)))
            at = self.after[at]
        return pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]


def _counter(length: int, frequent: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts each shard's phrases of ``length`` words that can be frequent."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                number = batch["shard"][row].as_py()
                *_, (keys, whole) = _Shard(batch, row).phrases(length, frequent and frequent.value)
                found, counts = np.unique(keys[whole], return_counts=True)
                for start in range(0, len(found), 100_000):
                    part = found[start : start + 100_000].view(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"key": part, "count": counts[start : start + 100_000], "turn": number ^ _turn(part)}
                    )

    return count_phrases


def _turn(key: np.ndarray | Column) -> np.ndarray | Column:
    """Bits that a phrase's key flips in the numbers of shards.

    The least flipped number names the shard that spells the phrase, so that the work is dealt over all
    shards. Few bits are enough for that and compress well.
    """
    if isinstance(key, Column):
        return F.shiftleft(key.bitwiseAND(F.lit(0xFFF)), 20).bitwiseOR(F.shiftright(key, 12).bitwiseAND(F.lit(0xF)))
    return (key & 0xFFF) << 20 | (key >> 12) & 0xF


def _speller(longest: int, frequent: Broadcast) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The text of the phrases that fall to one shard."""

    def spell(shards: pa.Table, phrases: pa.Table) -> pa.Table:
        shard = _Shard(shards.combine_chunks().to_batches()[0], 0)
        lengths, wanted, counts = (np.asarray(phrases[name]) for name in ("length", "key", "count"))
        parts = []
        for length, (keys, whole) in enumerate(shard.phrases(longest, frequent.value), 1):
            own = np.flatnonzero(lengths == length)
            own = own[np.argsort(wanted[own])]
            at = np.flatnonzero(whole & _in_table(frequent.value, keys)) if len(own) else own
            found = keys[at].view(np.int64)
            places = np.minimum(np.searchsorted(wanted[own], found), len(own) - 1)
            held = np.flatnonzero(wanted[own][places] == found)
            places, first = np.unique(places[held], return_index=True)
            text = shard.text(at[held[first]], length)
            parts.append(pa.table({
                "lang": pa.repeat(shard.lang, len(text)),
                "length": np.full(len(text), length, dtype=np.int32),
                "phrase": text,
                "count": counts[own[places]],
            }))
        return pa.concat_tables(parts)

    return spell


def _spelt(shards: DataFrame, phrases: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """Each of ``phrases`` (``length``, ``key``, ``count``, ``turn``) as text, from one of the shards that hold it."""
    phrases = phrases.select(F.col("turn").bitwiseXOR(_turn(F.col("key"))).alias("shard"), "length", "key", "count")
    stored = shards.select("shard", "lang", "words", "word_hashes", "before").join(phrases.select("shard").distinct(), "shard", "left_semi")
    return stored.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(
        _speller(longest, frequent), "lang string, length int, phrase string, count long"
    )


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys & np.uint64((1 << TABLE_BITS) - 1)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _add_to_table(table: np.ndarray, phrases: DataFrame) -> None:
    """Sets a bit for each phrase's key. At most 2 ** ``TABLE_BITS`` bits come back, however many phrases there are."""
    place = F.col("key").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    rows = phrases.select((place / _BUCKET_BITS).cast("int").alias("bucket"), (place % _BUCKET_BITS).alias("bit"))
    for bucket, bits in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        table[bucket * _BUCKET_BITS // 8 : (bucket + 1) * _BUCKET_BITS // 8] |= np.frombuffer(bits, dtype=np.uint8)


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times or more, and the number of words, by language.

    Columns: ``lang`` (null: ``und``), ``length``, ``phrase``, ``count``; and ``lang``, ``n``.
    """
    spark = docs.sparkSession
    path = new_shared_dir(spark, "phrase-index")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_sharder(longest), SHARD_SCHEMA).write.parquet(path)
    shards, levels = spark.read.parquet(path), []
    table, frequent = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8), None
    for length in range(1, longest + 1):
        stored = shards.select("shard", "lang", "word_hashes", "before")
        local = stored.mapInArrow(_counter(length, frequent), "key long, count long, turn long")
        counts = local.groupBy("key").agg(F.sum("count").alias("count"), F.min("turn").alias("turn"))
        levels.append(checkpointed(counts.where(F.col("count") >= least).withColumn("length", F.lit(length))))
        _add_to_table(table, levels[-1])
        if frequent:
            frequent.unpersist()
        frequent = spark.sparkContext.broadcast(table)
    counted = _spelt(shards, reduce(DataFrame.unionAll, levels), longest, frequent)
    return checkpointed(counted), shards.groupBy("lang").agg(F.sum("n").alias("n"))


def _words_of(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, share: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts belong together.

    A phrase found ``a`` times is cut in two at every place, into parts found ``l`` and ``r`` times. The cut with
    the lowest 2,000,000 a / (l + r) gives its score. Phrases are left out if a longer one has them in it
    and is found in at least ``share`` percent of their places. Null texts count as empty, documents without a
    language as ``und``; repeated rows count each time. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words in the language), ``score``.
    """
    counts, total = phrase_counts(docs, least, longest)
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("times"))
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ", -1).alias("words"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    left = part.withColumnsRenamed({"part": "left", "times": "l"})
    right = part.withColumnsRenamed({"part": "right", "times": "r"})
    cuts = cuts.withColumns({"left": _words_of(F.lit(1), F.col("cut")), "right": _words_of(F.col("cut") + 1, F.col("length"))})
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    # Decimals, as the product can pass 64 bits.
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    spans = [(at, size) for size in range(2, longest) for at in range(1, longest - size + 2)]
    inner = F.array(*(F.when(F.col("length") >= at + size - 1, _words_of(F.lit(at), F.lit(size))) for at, size in spans))
    held = phrases.select("lang", "length", "a", F.explode(inner).alias("phrase")) if spans else None
    if held is not None:
        longer = held.where("phrase IS NOT NULL AND length > size(split(phrase, ' ', -1))")
        longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        scored = scored.join(longer, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))
        )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
