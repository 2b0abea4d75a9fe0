"""Shared folders and checkpoints for multi-step jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of at most so many short rows is sent to all executors; a longer one is joined by shuffle.
BROADCAST_ROWS = 200_000

#: Bytes of rows that go to a Python worker at once while ``bounded_batches`` holds.
BATCH_BYTES = 16 << 20

#: Parts into which each key is dealt where a dimension is joined by shuffle.
SALTS = 64


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors share.

    Where ``spark.checkpoint.dir`` is unset, a folder in the warehouse serves.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return context.getCheckpointDir()


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``BATCH_BYTES``, however large each row is.

    The session's own limit fits short rows; several tasks with long ones need much memory under it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_dimension(facts: DataFrame, dimension: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """``facts`` with the other columns of ``dimension``, which has one short row for each key; null equals null.

    A dimension of up to ``BROADCAST_ROWS`` rows is sent to all executors. A longer one meets the facts in
    a shuffle, where each key is dealt over ``SALTS`` parts by the fact column ``spread``, so that a key
    with a large share of the rows doesn't land in one task. Facts without a match drop out.
    """
    dimension = checkpointed(dimension.withColumnsRenamed({k: f"_key_{k}" for k in keys}))
    few = dimension.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    same = F.lit(True)
    for key in keys:
        same = same & facts[key].eqNullSafe(dimension[f"_key_{key}"])
    if few:
        joined = facts.join(F.broadcast(dimension), same)
    else:
        dealt = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = facts.join(dealt, same & (F.pmod(F.hash(facts[spread]), F.lit(SALTS)) == dealt["_salt"])).drop("_salt")
    return joined.drop(*(f"_key_{k}" for k in keys))
