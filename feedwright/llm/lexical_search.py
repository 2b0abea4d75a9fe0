"""Ranked search over an index that is layered by document length.

A document's score for a query sums, over the query's terms, the term's weight times an impact that depends
only on how often the document holds the term (``tf``) and on the document's length class ``m``. So each
block of the index groups its documents by equal ``m`` into strata, and keeps each term's postings by
stratum and falling ``tf``:

* an impact is computed once for each (stratum, tf), not for each document;
* the first entry of a term in a stratum bounds what the term can add there, and the sum of these bounds
  limits the scores of the whole stratum. Strata are visited from the highest limit down, until the
  next one stays below the scores already found.

The index is a table with one row for each block of documents, written once and read by every group of
queries. Terms are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedwright.llm.byte_runs import byte_runs, separators
from feedwright.llm.storage import bounded_batches, checkpointed, new_shared_dir

#: Letters, digits and all characters outside ASCII make terms; these are the others.
BETWEEN_TERMS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Text in one block of the index; a longer document makes a block of its own.
BLOCK_BYTES = 4 << 20

#: Characters of query text that are searched together and sent to all tasks. A longer query goes alone.
GROUP_CHARS = 4_000_000

INDEX_SCHEMA = (
    "terms binary, df binary, ids array<long>, m binary, entry_of_term binary, entry_stratum binary, "
    "entry_tf binary, docs_of_entry binary, docs binary"
)


@dataclass(frozen=True)
class SearchIndex:
    """A stored index: its folder, the documents with at least one term, and all their terms."""

    path: str
    documents: int
    terms: int


def term_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TERM)), F.lit(0)).cast("long")


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys begins."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _index_block(ids: pa.Array, texts: pa.Array, documents: int, terms: int) -> dict | None:
    runs = byte_runs(texts, separators(BETWEEN_TERMS))
    lengths = np.diff(runs.bounds())
    held = np.flatnonzero(lengths)
    if not len(held):
        return None
    # Python's integers, as products can pass 64 bits in very large corpora.
    classes = {int(n): 75 + 25 * int(n) * documents // terms for n in np.unique(lengths[held])}
    m = np.array([classes[int(n)] for n in lengths[held]], dtype=np.int64)
    order = np.argsort(m, kind="stable")
    number = np.zeros(len(lengths), dtype=np.int64)
    number[held[order]] = np.arange(len(held))
    m = m[order]
    strata = np.cumsum(np.concatenate([[0], np.diff(m) != 0])) if len(m) else m

    words, term = np.unique(runs.hashes, return_inverse=True)
    postings = np.sort(term * len(held) + np.repeat(number, lengths))
    first = _run_starts(postings)
    tf = np.diff(np.append(first, len(postings)))
    term, doc = np.divmod(postings[first], len(held))
    stratum = strata[doc]
    order = np.lexsort((doc, -tf, stratum, term))
    term, stratum, tf, doc = term[order], stratum[order], tf[order], doc[order]
    entry = _run_starts(term, stratum, tf)
    pack = lambda values, kind="<i4": np.ascontiguousarray(values, dtype=kind).tobytes()
    return {
        "terms": pack(words, "<u8"),
        "df": pack(np.bincount(term, minlength=len(words))),
        "ids": ids.take(pa.array(held[np.argsort(number[held])])),
        "m": pack(m, "<i8"),
        "entry_of_term": pack(np.searchsorted(term[entry], np.arange(len(words) + 1))),
        "entry_stratum": pack(stratum[entry]),
        "entry_tf": pack(tf[entry]),
        "docs_of_entry": pack(np.append(entry, len(doc))),
        "docs": pack(doc),
    }


def _indexer(documents: int, terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
        held, size = [], 0
        for batch in batches:
            sizes = np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0), dtype=np.int64))
            start = 0
            while start < len(batch):
                before = int(sizes[start - 1]) if start else 0
                stop = max(start + (not size), int(np.searchsorted(sizes, before + BLOCK_BYTES - size, side="right")))
                if stop > start:
                    held.append(batch.slice(start, stop - start))
                    size += int(sizes[stop - 1]) - before
                if stop < len(batch):
                    yield _joined(held)
                    held, size = [], 0
                start = stop
        if held:
            yield _joined(held)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            block = _index_block(ids, texts, documents, terms)
            if block:
                columns = {k: [v] if isinstance(v, bytes) else pa.ListArray.from_arrays([0, len(v)], v) for k, v in block.items()}
                yield pa.RecordBatch.from_pydict(columns)

    return build


def _joined(batches: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(batches)
    texts = table["text"].cast(pa.large_string()).combine_chunks()
    ids = table["doc_id"].combine_chunks()
    return tuple(c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (ids, texts))


def build_index(docs: DataFrame) -> SearchIndex:
    """Index the terms of every document's whole text; one without terms is in no result."""
    spark = docs.sparkSession
    lengths = docs.select(term_count(F.col("text")).alias("n")).where("n > 0")
    documents, terms = lengths.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    path = new_shared_dir(spark, "search-index")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with bounded_batches(spark):
        # A row group of its own for each block: neither writers nor readers hold several blocks at once.
        rows.mapInArrow(_indexer(documents, terms), INDEX_SCHEMA).write.option("parquet.block.row.count.limit", 1).parquet(path)
    return SearchIndex(path, documents, terms)


@dataclass
class _Query:
    """One query's distinct terms, with how often it holds each and, later, their weights."""

    number: int
    terms: np.ndarray
    repeats: np.ndarray


def _query(number: int, text: str | None) -> _Query:
    hashes = byte_runs(pa.array([text], pa.large_string()), separators(BETWEEN_TERMS)).hashes
    return _Query(number, *np.unique(hashes, return_counts=True))


def _groups(queries: Iterable[Row]) -> Iterator[list[Row]]:
    group, size = [], 0
    for row in queries:
        if group and size + len(row["text"] or "") > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(row["text"] or "") + 100
    if group:
        yield group


def _array(block: dict, name: str, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(block[name], dtype=kind)


def _document_counts(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                places, found = _places(_array(block, "terms", "<u8"), wanted)
                total[found] += _array(block, "df")[places]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held), "df": pa.array(total[held])})

    return count


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``terms`` of the wanted ones that it holds, and their numbers among those wanted."""
    places = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    found = np.flatnonzero(terms[places] == wanted)
    return places[found], found


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one range after the other."""
    sizes = stops - starts
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Block:
    """One block of the index, ready for search."""

    def __init__(self, block: dict) -> None:
        self.terms = _array(block, "terms", "<u8")
        self.m = _array(block, "m", "<i8")
        self.entry_of_term = _array(block, "entry_of_term").astype(np.int64)
        self.stratum = _array(block, "entry_stratum")
        self.docs_of_entry = _array(block, "docs_of_entry").astype(np.int64)
        self.docs = _array(block, "docs")
        self.first_doc = np.append(_run_starts(self.m), len(self.m))
        tf = _array(block, "entry_tf").astype(np.int64)
        self.impact = 1_000_000_000 * tf // (1000 * tf + 12 * self.m[self.first_doc[:-1]][self.stratum])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that can be among the highest-scoring, their scores, and the best scores seen so far.

        ``best`` holds the highest scores found elsewhere, as many as results are wanted.
        """
        places, found = _places(self.terms, terms)
        begin, end = self.entry_of_term[places], self.entry_of_term[places + 1]
        entries = _ranges(begin, end)
        gain = self.impact[entries] * np.repeat(weights[found], end - begin)
        stratum = self.stratum[entries]
        leads = _run_starts(np.repeat(found, end - begin), stratum) if len(entries) else entries
        limits = np.zeros(len(self.first_doc) - 1, dtype=np.int64)
        np.add.at(limits, stratum[leads], gain[leads])

        order = np.argsort(-limits, kind="stable")
        sizes = np.cumsum(np.diff(self.first_doc)[order])
        scores, done, many, hits = np.zeros(len(self.m), dtype=np.int64), 0, 4 * len(best), []
        while done < len(order) and limits[order[done]] >= max(best.min(), 1):
            visit = order[done : max(done + 1, int(np.searchsorted(sizes, many, side="right")))]
            chosen = np.zeros(len(limits), dtype=bool)
            chosen[visit[limits[visit] >= max(best.min(), 1)]] = True
            mine = np.flatnonzero(chosen[stratum])
            starts, stops = self.docs_of_entry[entries[mine]], self.docs_of_entry[entries[mine] + 1]
            docs = self.docs[_ranges(starts, stops)]
            np.add.at(scores, docs, np.repeat(gain[mine], stops - starts))
            seen = _ranges(self.first_doc[:-1][chosen], self.first_doc[1:][chosen])
            seen = seen[scores[seen] >= max(best.min(), 1)]
            hits.append(seen)
            best = np.sort(np.concatenate([best, scores[seen]]))[-len(best) :]
            done, many = done + len(visit), 4 * many
        docs = np.concatenate(hits) if hits else np.zeros(0, dtype=np.int64)
        docs = docs[scores[docs] >= max(best.min(), 1)]
        return docs, scores[docs], best


def _searcher(group: list[tuple[int, np.ndarray, np.ndarray]], top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: np.zeros(top, dtype=np.int64) for number, _, _ in group}
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1)
                block = _Block({n: own[n][0].as_py() for n in own.schema.names if n != "ids"})
                ids = own["ids"][0].values
                for number, terms, weights in group:
                    docs, scores, best[number] = block.search(terms, weights, best[number])
                    if len(docs):
                        yield pa.RecordBatch.from_pydict(
                            {"_query": np.full(len(docs), number), "doc_id": ids.take(pa.array(docs)), "score": scores}
                        )

    return search


def _search_group(spark: SparkSession, index: SearchIndex, queries: list[_Query], top: int) -> DataFrame:
    wanted = np.unique(np.concatenate([q.terms for q in queries]))
    stored = spark.read.parquet(index.path)
    counts = stored.select("terms", "df").mapInArrow(_document_counts(wanted), "term long, df long")
    df = np.zeros(len(wanted), dtype=np.int64)
    with bounded_batches(spark):
        for term, count in counts.groupBy("term").agg(F.sum("df")).collect():  # one row for each term of the group
            df[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)
    group = [(q.number, q.terms, q.repeats * weight[np.searchsorted(wanted, q.terms)]) for q in queries if len(q.terms)]
    return stored.mapInArrow(_searcher(group, top), "_query long, doc_id long, score long")


def search(index: SearchIndex, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents for each row of ``queries`` (``item_id``, ``text``).

    Queries are read in groups of bounded size. Each repeated row and each row with a repeated or null
    ``item_id`` is a query of its own; one without terms has no results. Equal scores rank by ``doc_id``,
    null last. Columns: ``item_id``, ``rank``, ``doc_id``, ``score``.
    """
    spark = queries.sparkSession
    item = StructField("item_id", queries.schema["item_id"].dataType)
    found, number = [], 0
    for rows in _groups(queries.select("item_id", "text").toLocalIterator()):
        group = [_query(number + i, row["text"]) for i, row in enumerate(rows)]
        names = spark.createDataFrame(
            [(q.number, row["item_id"]) for q, row in zip(group, rows)],
            StructType.fromDDL("_query long").add(item),
        )
        number += len(rows)
        if any(len(q.terms) for q in group):
            hits = _search_group(spark, index, group, top)
            rank = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
            ranked = hits.withColumn("rank", rank).where(F.col("rank") <= top)
            with bounded_batches(spark):
                found.append(checkpointed(ranked.join(F.broadcast(names), "_query").select("item_id", "rank", "doc_id", "score")))
    empty = spark.createDataFrame([], StructType([item]).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    return reduce(DataFrame.unionAll, found) if found else empty
