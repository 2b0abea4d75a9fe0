"""Write-once, versioned Parquet table storage with catalog registration.

Two kinds of table:

* **Appended** tables (streaming outputs) hold one partition directory per micro-batch,
  ``batch_id=<n>``. A partition is written once: a replayed micro-batch (``foreachBatch`` is
  at-least-once) finds the committed partition and writes nothing, so appends are idempotent
  without deleting anything.
* **Replaced** tables (batch-defined outputs such as gold KPIs) hold one directory per refresh,
  ``version=<n>``; readers take the newest committed version. Earlier versions stay readable
  until an operator prunes them.

A partition or version is written beside its place, in a hidden folder, and moved there once Spark's job
commit wrote its ``_SUCCESS`` marker, so a job that is stopped leaves nothing that readers or streams
see. What stands in its place without that marker is set aside first. The store never removes files. Each table is also registered in the session catalog as an external
Parquet table in database ``<environment>_<layer>`` (or ``<layer>``), so it can be queried by name.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "version"
ROWS_FILE = "_rows"  # in each partition and version: how many rows were written
LAYERS = ("bronze", "silver", "gold")


class HadoopFiles:
    """Small file-system helper over Hadoop's FileSystem API (local disk, HDFS, object stores)."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_once(self, path: str, text: str) -> bool:
        """Create ``path`` with ``text``; False (and no change) when it already exists."""
        p, fs = self._path(path)
        if fs.exists(p):
            return False
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def move(self, path: str, target: str) -> None:
        """Rename ``path`` to ``target``, which must not exist."""
        source, fs = self._path(path)
        if fs.exists(self._path(target)[0]) or not fs.rename(source, self._path(target)[0]):
            raise FileExistsError(f"{path} can't be moved to {target}")

    def qualify(self, path: str) -> str:
        p, fs = self._path(path)
        return str(fs.makeQualified(p).toString())


_NUMBERED = re.compile(r"^(?P<name>[a-z_]+)=(?P<n>\d+)$")


def numbered_dirs(files: HadoopFiles, path: str, name: str, committed: bool = True) -> list[int]:
    """Sorted numbers of the ``name=<n>`` subdirectories (committed ones only, by default)."""
    out = []
    for d in files.list_dirs(path):
        m = _NUMBERED.match(d)
        if m and m.group("name") == name:
            if not committed or files.exists(f"{path}/{d}/_SUCCESS"):
                out.append(int(m.group("n")))
    return sorted(out)


class TableStore:
    """Tables of one environment under a root folder: ``<root>/<database>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, environment: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.environment = environment
        self.files = HadoopFiles(spark)
        self._rows: dict[str, int] = {}  # of folders that never change

    # -- naming ----------------------------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.environment}_{layer}" if self.environment else layer

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.database(layer)}/{table}"

    def state_path(self, *parts: str) -> str:
        """Folder for progress and learned schemas of this environment, outside all input folders."""
        env = self.environment or "default"
        return "/".join([self.root, "_state", env, *parts])

    def write_once(self, df: DataFrame, target: str, *partition_by: str) -> bool:
        """Write ``df`` as folder ``target`` unless that is already committed; all of it appears at once."""
        if self.files.exists(f"{target}/_SUCCESS"):
            return False
        folder, name = target.rsplit("/", 1)
        # Spark takes only names without "=" for hidden.
        staging = f"{folder}/_writing-{name.replace('=', '-')}-{uuid.uuid4().hex}"
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(staging)
        self.files.write_text_once(f"{staging}/{ROWS_FILE}", str(written.get["rows"]))
        if self.files.exists(target):
            self.files.move(target, staging.replace("/_writing-", "/_incomplete-"))
        self.files.move(staging, target)
        return True

    # -- appended tables -------------------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str, batch_id: int) -> bool:
        """Write ``df`` as partition ``batch_id`` unless that partition is already committed."""
        target = f"{self.path(layer, table)}/{BATCH_COLUMN}={batch_id}"
        return self.write_once(df, target)

    def batches(self, layer: str, table: str) -> list[int]:
        return numbered_dirs(self.files, self.path(layer, table), BATCH_COLUMN)

    def read_appended(
        self,
        layer: str,
        table: str,
        schema: StructType,
        keep_batch: bool = False,
        exclude_batch: int | None = None,
    ) -> DataFrame:
        """All committed partitions, read with ``schema`` (columns missing from old files are NULL)."""
        path = self.path(layer, table)
        batches = [b for b in self.batches(layer, table) if b != exclude_batch]
        full = StructType(list(schema.fields)).add(BATCH_COLUMN, IntegerType())
        if not batches:
            df = self.spark.createDataFrame([], full)
        else:
            paths = [f"{path}/{BATCH_COLUMN}={b}" for b in batches]
            df = self.spark.read.schema(full).option("basePath", path).parquet(*paths)
        return df if keep_batch else df.drop(BATCH_COLUMN)

    def read_batch(self, layer: str, table: str, schema: StructType, batch_id: int) -> DataFrame:
        """One committed partition of an appended table."""
        return self.spark.read.schema(schema).parquet(f"{self.path(layer, table)}/{BATCH_COLUMN}={batch_id}")

    # -- replaced tables -------------------------------------------------------------------------
    def versions(self, layer: str, table: str) -> list[int]:
        return numbered_dirs(self.files, self.path(layer, table), VERSION_COLUMN)

    def replace(self, df: DataFrame, layer: str, table: str, version: int) -> bool:
        """Write ``df`` as version ``version`` unless that version is already committed."""
        target = f"{self.path(layer, table)}/{VERSION_COLUMN}={version}"
        return self.write_once(df, target)

    def read_latest(self, layer: str, table: str, schema: StructType | None = None, before: int | None = None) -> DataFrame | None:
        """Newest committed version (optionally older than ``before``); None when there is none."""
        versions = [v for v in self.versions(layer, table) if before is None or v < before]
        if not versions:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path(layer, table)}/{VERSION_COLUMN}={versions[-1]}")

    def next_version(self, layer: str, table: str) -> int:
        versions = numbered_dirs(self.files, self.path(layer, table), VERSION_COLUMN, committed=False)
        return (versions[-1] + 1) if versions else 1

    def row_count(self, layer: str, table: str) -> int:
        """Rows of a stored table, from the counts kept when they were written; no data is read."""
        path, versions = self.path(layer, table), self.versions(layer, table)
        parts = [f"{VERSION_COLUMN}={versions[-1]}"] if versions else [f"{BATCH_COLUMN}={b}" for b in self.batches(layer, table)]
        for part in parts:
            if f"{path}/{part}" not in self._rows:
                self._rows[f"{path}/{part}"] = int(self.files.read_text(f"{path}/{part}/{ROWS_FILE}"))
        return sum(self._rows[f"{path}/{part}"] for part in parts)

    # -- catalog ---------------------------------------------------------------------------------
    def create_databases(self) -> list[str]:
        names = []
        for layer in LAYERS:
            db = self.database(layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}'")
            names.append(db)
        return names

    def register(self, layer: str, table: str, df: DataFrame, paths: list[str] | None = None) -> str:
        """Point catalog table ``<database>.<table>`` at the stored data (metadata only).

        With ``paths`` (a table stored as several folders, such as hash buckets from different
        versions) the name is a view over exactly those folders.
        """
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}'")
        name = f"{db}.{table}"
        if self.spark.catalog.tableExists(name):
            kind = "VIEW" if self.spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {name}")
        if paths is not None:
            cols = ", ".join(f"`{c}`" for c in df.columns)
            parts = [f"SELECT {cols} FROM parquet.`{p}`" for p in paths] or [f"SELECT {cols} FROM (SELECT 1) WHERE false"]
            self.spark.sql(f"CREATE VIEW {name} AS " + " UNION ALL ".join(parts))
            return name
        versions = self.versions(layer, table)
        if versions:
            location = f"{self.path(layer, table)}/{VERSION_COLUMN}={versions[-1]}"
            self.spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
        else:
            schema = StructType(list(df.schema.fields)).add(BATCH_COLUMN, IntegerType())
            self.files.mkdirs(self.path(layer, table))
            self.spark.catalog.createTable(name, path=self.path(layer, table), source="parquet", schema=schema)
        return name
