"""Finds all documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Two sets that similar differ in few elements. The universe of shingles is split into segments, more of
them for larger sets, and a set is looked up by what it holds in a segment: by the pigeonhole principle,
sets that differ in fewer elements than they have filled segments hold the same in one of them. Each set
uses only as many segments as that takes, those with the rarest contents first. Where a set fills too few,
its segments' contents with one element removed are indexed too, as such a segment takes two differences
to hide. Every pair found is verified on the whole sets.

Equal sets are one node of the graph, however many documents hold them. Nodes that share a signature are
compared with a few pivots first. Once links connect them, no more pairs among them are needed, and only
pairs between parts that are still separate are compared in full. So large groups of near copies cost
about as much as small ones, and no link between different parts is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrow_text import mix, shingle_sets, sorted_distinct
from feedwright.llm.components import connected_components
from feedwright.llm.storage import BROADCAST_ROWS, checkpointed

#: Signatures known to be frequent, which sets avoid if they can. The bound costs time at most, never links.
FREQUENT_SIGNATURES = 1 << 16

_BAND = 4  # sizes of one band differ by up to this factor
_PARITY_CELLS = 512  # at least; sets of more elements have more
_PIVOTS = 8


def _elements(shingles: np.ndarray) -> np.ndarray:
    """What each shingle adds to the hash of a set or segment."""
    return mix(shingles + np.uint64(1))


def _segments(shingles: np.ndarray, elements: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the filled segments start in a sorted set, and their signatures."""
    count = np.uint64(max(1, _BAND ** (band + 1) * 45 // 100))
    segment = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    return starts, np.add.reduceat(elements, starts)


def _bands(size: int, similarity: float) -> list[int]:
    """The bands in which a set meets sets of its own and of smaller size."""
    band = int(math.log(size, _BAND) + 1e-9)
    return [band, band - 1] if band and size * similarity < _BAND**band else [band]


def signatures(
    shingles: np.ndarray, similarity: float, often: tuple[np.ndarray, np.ndarray], elements: np.ndarray | None = None
) -> np.ndarray:
    """Signatures of a sorted set, of which it shares one with every set of at least that similarity.

    ``often`` holds frequent signatures, sorted, and how frequent each is. ``elements`` saves time where
    the shingles' hashes are known.
    """
    elements = _elements(shingles) if elements is None else elements
    found = []
    most = math.floor(len(shingles) * (1 - similarity) / similarity + 1e-9)  # differences to hide at most
    for band in _bands(len(shingles), similarity):
        starts, contents = _segments(shingles, elements, band)
        sizes = np.diff(np.append(starts, len(shingles)))
        salt = np.uint64(2 * band)
        exact = mix(contents + salt)
        if len(exact) > most + 1:
            known, rank = often
            place = np.minimum(np.searchsorted(known, exact), max(len(known) - 1, 0))
            cost = np.where(known[place] == exact, rank[place], 0) if len(known) else np.zeros(len(exact))
            exact = exact[np.lexsort((exact, -sizes, cost))[: most + 1]]
        elif len(exact) <= most:
            owner = np.repeat(np.arange(len(starts)), sizes)
            several = sizes[owner] > 1
            found.append(mix((contents[owner] - elements)[several] + salt))
            if len(exact) + np.count_nonzero(sizes > 1) <= most:
                found.append(mix(shingles + salt + np.uint64(1)))
        found.append(exact)
    return sorted_distinct(np.concatenate(found))


def _node(elements: np.ndarray) -> int:
    """One 64-bit number for a set."""
    return int(mix(np.add.reduce(elements) + np.array([len(elements)], np.uint64)).view(np.int64)[0])


def _parities(shingles: np.ndarray, similarity: float) -> list[list[int]]:
    """Whether an odd number of elements falls into each of many cells, for each band in which the set meets others.

    Every difference between two sets changes one bit. There are about as many cells as elements, so that
    sets with little in common differ in most of them.
    """
    found = []
    for band in _bands(len(shingles), similarity):
        cells = max(_PARITY_CELLS, _BAND ** (band + 1))
        bits = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
        found.append(np.packbits(bits.astype(np.uint8)).view(np.int64).tolist())
    return found


def _describe(width: int, similarity: float):
    """Each document's node, size and parities; and with a batch's first row, the signatures found in it repeatedly."""
    nothing = (np.zeros(0, np.uint64), np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], {}
            for shingles in shingle_sets(batch["text"], width):
                if not len(shingles):
                    rows.append((None, 0, None))
                    continue
                elements = _elements(shingles)
                node = _node(elements)
                rows.append((node, len(shingles), _parities(shingles, similarity)))
                if node not in seen:
                    seen[node] = np.concatenate([
                        mix(_segments(shingles, elements, band)[1] + np.uint64(2 * band)) for band in _bands(len(shingles), similarity)
                    ])
            if not rows:
                continue
            every, counts = np.unique(np.concatenate([*seen.values(), nothing[0]]), return_counts=True)
            often = [[(int(s), int(c)) for s, c in zip(every[counts > 1].view(np.int64), counts[counts > 1])]]
            node, size, parity = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(node, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(parity, pa.list_(pa.list_(pa.int64()))),
                    pa.array(
                        [[{"signature": s, "count": c} for s, c in x] for x in often] + [None] * (len(rows) - 1),
                        pa.list_(pa.struct([("signature", pa.int64()), ("count", pa.int64())])),
                    ),
                ],
                ["doc_id", "node", "size", "parity", "often"],
            )

    return run


def _sign(width: int, similarity: float, often):
    """``part`` and ``node``, once for each node of a batch.

    ``part`` is the signature; for one known to be frequent, it is the node, and ``frequent`` is the signature.
    So no task gets all rows of a frequent signature. 48 bits of a signature go on: few enough to move cheaply, and
    a clash costs a comparison only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = often.value
        for batch in batches:
            seen = {}
            for shingles in shingle_sets(batch["text"], width):
                elements = _elements(shingles)
                if len(shingles) and (node := _node(elements)) not in seen:
                    seen[node] = signatures(shingles, similarity, known, elements)
            if seen:
                found = np.concatenate(list(seen.values()))
                nodes = np.repeat(np.array(list(seen), np.int64), [len(s) for s in seen.values()])
                often_found = np.isin(found, known[0])
                found = (found >> np.uint64(16)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(often_found, nodes, found)), pa.array(nodes), pa.array(found, mask=~often_found)],
                    ["part", "node", "frequent"],
                )

    return run


def _with_node(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_node(_elements(s)) if len(s) else None for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch["text"]], ["node", "text"])

    return run


def _similar(width: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["one"], width), shingle_sets(batch["other"], width)):
                both = np.sort(np.concatenate([x, y]))
                same = np.count_nonzero(both[1:] == both[:-1])
                keep.append(same >= similarity * (len(both) - same) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _may_link(similarity: float) -> Column:
    """Whether the sizes and parities of two nodes allow the similarity."""
    one, other = (F.get(f"{end}_parity", 0) for end in ("a", "b"))
    # The larger set can be of the next band, whose cells are more.
    same = F.when(F.size(one) > F.size(other), F.get("a_parity", 1)).otherwise(one), F.when(F.size(other) > F.size(one), F.get("b_parity", 1)).otherwise(other)
    changed = F.zip_with(*same, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differences = F.coalesce(F.aggregate(changed, F.lit(0), lambda total, bits: total + F.coalesce(bits, F.lit(0))), F.lit(0))
    most = (F.col("a_size") + F.col("b_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size") - 1e-6) & (differences <= most)


def near_copy_groups(docs: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    A text's set holds its distinct runs of ``width`` words (A-Z lower-cased); a text with fewer words is
    one such run. Documents link if their sets' Jaccard similarity is at least ``similarity``, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null, empty and blank texts have an
    empty set and link with nothing. Rows that repeat a ``doc_id`` each follow their own text. Sets and
    signatures are compared as 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    kinds = "doc_id long, node long, size long, parity array<array<long>>, often array<struct<signature: long, count: long>>"
    described = checkpointed(texts.mapInArrow(_describe(width, similarity), kinds))
    often = (
        described.select(F.inline("often"))
        .groupBy("signature").agg(F.sum("count").alias("count")).where("count >= 8")
        .orderBy(F.desc("count"), "signature").limit(FREQUENT_SIGNATURES).collect()
    )
    often = sorted((s % (1 << 64), int(math.log2(c))) for s, c in often)
    known = spark.sparkContext.broadcast((np.array([s for s, _ in often], np.uint64), np.array([c for _, c in often])))
    signed = texts.mapInArrow(_sign(width, similarity, known), "part long, node long, frequent long")
    # Frequent signatures are shared for certain; of the others, those with one node only go.
    ends = signed.selectExpr("*", "min(node) over (partition by part) as low", "max(node) over (partition by part) as high")
    buckets = checkpointed(
        ends.where("frequent is not null or low < high").select(F.coalesce("frequent", "part").alias("signature"), "node").distinct()
    )
    nodes = checkpointed(
        described.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.max("parity").alias("parity"))
    )

    def with_ends(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            traits = nodes.select(F.col("node").alias(end), F.col("size").alias(f"{end}_size"), F.col("parity").alias(f"{end}_parity"))
            pairs = pairs.join(traits, end)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = checkpointed(pairs.select("a", "b"))
        wanted = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("doc_id").distinct())
        few = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
        sets = texts.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi").mapInArrow(_with_node(width), "node long, text string")
        one, other = (sets.select(F.col("node").alias(n), F.col("text").alias(s)) for n, s in (("a", "one"), ("b", "other")))
        return checkpointed(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_similar(width, similarity), "a long, b long"))

    def separate(links: DataFrame) -> DataFrame:
        """The buckets that hold nodes of several parts, with each node's part; pairs on their own are settled."""
        placed = crowded.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return checkpointed(placed.join(several.select("signature"), "signature"))

    pivots = buckets.groupBy("signature").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("nodes"))
    starred = checkpointed(buckets.join(pivots, "signature"))
    crowded = starred.where("nodes > 2").select("signature", "node")
    stars = starred.where("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = verified(with_ends(stars).where(_may_link(similarity)))

    apart = separate(links)
    pivots = apart.groupBy("signature").agg(F.count(F.lit(1)).alias("nodes"), F.array(*(
        F.min_by(F.struct("node", "root"), F.xxhash64(F.lit(i), "node")) for i in range(_PIVOTS)
    )).alias("pivots")).where(f"nodes > {_PIVOTS}")
    stars = apart.join(pivots, "signature").select("node", "root", F.explode_outer("pivots").alias("pivot")).where("root <> pivot.root")
    stars = stars.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
    links = checkpointed(links.unionByName(verified(with_ends(stars).where(_may_link(similarity)))).distinct())

    apart = separate(links).join(nodes.drop("doc_id"), "node")
    one, other = (apart.select("signature", *(F.col(c).alias(f"{end}_{c}") for c in ("node", "root", "size", "parity"))) for end in ("a", "b"))
    rest = one.join(other, (one["signature"] == other["signature"]) & (F.col("a_root") < F.col("b_root")) & _may_link(similarity))
    links = links.unionByName(verified(rest.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()))

    placed = nodes.select("node", "doc_id").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = placed.join(least, "root").select("node", "component_id")
    return described.join(of_node, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
