"""Document quality from the text and from where it was found.

A random forest learns from labelled documents what a text's traits say of its quality. Sites are then
judged by the evidence of all their documents, at two levels: the host (``source``) and its sections
(``lang`` within the source). Each level is an empirical Bayes estimate: a sparse section leans on its
host, a sparse host on the corpus, by as much as sites of this corpus resemble each other.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed, join_dimension
from feedwright.llm.text import whole_text, words

TRAITS = ("marks_per_word", "capital_share", "word_length", "distinct_share", "log_words")
_MARKS = "#*$%&|<>!?=_~^{}[]\\\\/"

#: Labelled documents to learn from at most; the smallest hashed ids are taken.
MAX_LABELLED = 50_000


@dataclass(frozen=True)
class QualityModel:
    """A classifier of traits (none if the labels show one quality only) and the sites' shares of good texts."""

    forest: RandomForestClassificationModel | None
    good_share: float
    sites: DataFrame


def with_traits(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each of ``TRAITS``; null texts count as empty."""
    text = whole_text(F.col("text"))
    chars = F.greatest(F.length(text), F.lit(1))
    count = F.greatest(F.size("_words"), F.lit(1))
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumns(
            {
                "marks_per_word": (F.length(text) - F.length(F.translate(text, _MARKS, ""))) / count,
                "capital_share": (F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))) / chars,
                "word_length": F.length(F.array_join("_words", "")) / count,
                "distinct_share": F.size(F.array_distinct("_words")) / count,
                "log_words": F.log1p(F.size("_words").cast("double")),
            }
        )
        .drop("_words")
    )


def _with_evidence(traits: DataFrame, forest: RandomForestClassificationModel | None, good_share: float) -> DataFrame:
    """``traits`` with ``evidence``: how the text changes the log-odds of good quality."""
    if forest is None:
        return traits.withColumn("evidence", F.lit(0.0))
    chance = F.least(F.greatest(vector_to_array("_chances")[1], F.lit(0.001)), F.lit(0.999))
    judged = forest.transform(VectorAssembler(inputCols=list(TRAITS), outputCol="_traits").transform(traits))
    prior = math.log(good_share / (1 - good_share))
    return judged.withColumn("evidence", F.log(chance / (1 - chance)) - prior).drop("_traits", "_chances")


def _chance(evidence: Column, good_share: Column) -> Column:
    return 1 / (1 + F.exp(-evidence) * (1 - good_share) / good_share)


def _shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """``groups`` (``good`` expected among ``documents``) with ``share``, drawn towards the parent's.

    How many documents the parent's share counts for follows from the method of moments: few if the
    groups differ more than chance explains, many if they don't.
    """
    groups = checkpointed(groups.withColumn("_parent", parent))
    chance = F.col("_parent") * (1 - F.col("_parent"))
    spread = F.pow(F.col("good") / F.col("documents") - F.col("_parent"), 2)
    between = F.greatest(
        (F.sum(F.col("documents") * spread) - F.sum(chance)) / F.sum("documents"), F.avg(chance) / 10_000
    )
    weight = groups.agg((F.avg(chance) / between).alias("_weight"))
    return groups.join(F.broadcast(weight)).withColumn(  # one row
        "share", (F.col("good") + F.col("_weight") * F.col("_parent")) / (F.col("documents") + F.col("_weight"))
    ).drop("_weight", "_parent")


def fit_quality(traits: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) and judge the sites of all rows of ``traits``.

    ``traits`` has ``doc_id``, ``source``, ``lang`` and the traits. Null labels are left out. Without any
    label there is no evidence, and every document gets an even chance.
    """
    chosen = labels.where("quality is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = checkpointed(traits.join(chosen.select("doc_id", "quality"), "doc_id").select("quality", *TRAITS))
    counts = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") != 1)).first()
    good_share = (counts[0] + 1) / (counts[0] + counts[1] + 2)
    forest = None
    if counts[0] and counts[1]:
        learner = RandomForestClassifier(
            labelCol="quality", featuresCol="_traits", probabilityCol="_chances", rawPredictionCol="", predictionCol="",
            numTrees=20, maxDepth=8, maxBins=128, minInstancesPerNode=3, featureSubsetStrategy="3", seed=1,
        )
        forest = learner.fit(VectorAssembler(inputCols=list(TRAITS), outputCol="_traits").transform(known))
    judged = _with_evidence(traits, forest, good_share)
    chance = _chance(F.col("evidence"), F.lit(good_share))
    sections = checkpointed(judged.groupBy("source", "lang").agg(F.sum(chance).alias("good"), F.count(F.lit(1)).alias("documents")))
    corpus = sections.agg(((F.sum("good") + good_share) / (F.sum("documents") + 1)).alias("_corpus"))
    hosts = sections.groupBy("source").agg(F.sum("good").alias("good"), F.sum("documents").alias("documents"))
    hosts = _shrunk(hosts.join(F.broadcast(corpus)), F.col("_corpus"))  # one row
    hosts = hosts.select("source", F.col("share").alias("host_share"))
    sites = _shrunk(join_dimension(sections, hosts, ["source"], spread="lang"), F.col("host_share"))
    return QualityModel(forest, good_share, sites.select("source", "lang", "host_share", F.col("share").alias("site_share")))


def score_quality(traits: DataFrame, model: QualityModel) -> DataFrame:
    """``traits`` with ``evidence``, ``host_share``, ``site_share``, ``quality_chance`` and ``kept`` (an even chance or more)."""
    judged = _with_evidence(traits, model.forest, model.good_share)
    return (
        join_dimension(judged, model.sites, ["source", "lang"], spread="doc_id")
        .withColumn("quality_chance", _chance(F.col("evidence"), F.col("site_share")))
        .withColumn("kept", F.col("quality_chance") >= 0.5)
        .drop(*TRAITS)
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and the scores of every document.

    Nulls in ``source`` and ``lang`` form sites of their own; repeated rows get a row each.
    """
    traits = checkpointed(with_traits(docs.select("doc_id", "source", "lang", "text")).drop("text"))
    return score_quality(traits, fit_quality(traits, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns as they were."""
    own = docs.select("doc_id", "source", "lang", "text", F.struct(*docs.columns).alias("_row"))
    model = fit_quality(checkpointed(with_traits(own.drop("_row")).drop("text")), labels)
    return score_quality(with_traits(own), model).where("kept").select("_row.*")
