"""Header-bound CSV reading with a learned, widening schema, file lineage and rescued data.

Spark's CSV reader binds columns by *position*: two files headed ``a,b`` and ``b,a,c`` read
together silently swap values. This source binds by *name* instead:

1. Every new file is checked on the executors (spread over tasks by ``mapInPandas``): its header
   line is read, and a compressed file is read through, as a damaged one shows only there. A file
   that can't be read gets an error instead of a header and stops nothing.
2. Files with equally many columns are read together as text, by position.
3. Each row's values are then bound by the names in its own file's header, whatever their case. The
   result has the *learned* columns
   (declared columns first, then every other header name in order of first appearance) followed by
   the landing columns ``file_name``, ``file_path``, ``file_timestamp`` and ``_rescued_data``.

The learned column list is stored as versioned JSON files in a schema folder outside the input
folder; it only ever grows. ``_rescued_data`` keeps what has no column of its own: the raw line of
any row whose field count does not fit its file's header (Spark's PERMISSIVE mode with a
corrupt-record column), else, as JSON, the values of columns that a header names a second time, leaves
without a name, or calls like a landing column.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from feedwright.sources.store import HadoopFiles

RESCUED = "_rescued_data"
LINEAGE_COLUMNS = ("file_name", "file_path", "file_timestamp", RESCUED)
HEADER_SCHEMA = "path string, header array<string>, error string"
MAX_HEADER_CHARS = 1 << 20
# Never found in feed text; makes the parser report unquoted empty fields as NULL.
NULL_SENTINEL = "\u0000"

#: File endings that name a compression, as Spark's readers know them.
COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_MAGIC = {"gzip": b"\x1f\x8b", "bz2": b"BZh", "zstd": b"\x28\xb5\x2f\xfd"}


@dataclass(frozen=True)
class CsvOptions:
    """CSV dialect of the landing files: RFC 4180 quoting, empty unquoted field = NULL."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    multi_line: bool = False
    encoding: str = "UTF-8"

    def reader_options(self) -> dict[str, str]:
        return {
            "header": "true",
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multi_line).lower(),
            "encoding": self.encoding,
            # An unquoted empty field is NULL; a quoted empty field ("") is the empty string.
            "nullValue": NULL_SENTINEL,
            "emptyValue": "",
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": RESCUED,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


def _open_binary(path: str) -> pa.NativeFile:
    """Open a file by its Hadoop path, taken as written: ``#``, ``?`` and ``%`` are parts of names."""
    scheme, authority, name = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(/.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        return pafs.LocalFileSystem().open_input_stream(name, compression=None)
    store, root = pafs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority or ''}/")
    return store.open_input_stream(f"{root.rstrip('/')}{name}", compression=None)


def read_header(path: str, options: CsvOptions = CsvOptions()) -> list[str]:
    """Column names in a CSV file's first line; empty for an empty file.

    A compressed file is read to its end, so that one cut short raises an error. So does a file whose
    compression doesn't follow from its ending, as Spark would take its bytes for text.
    """
    ending = next((e for e in COMPRESSIONS if path.endswith(e)), None)
    with _open_binary(path) as file:
        start = file.read(4)
    packed = next((name for name, magic in _MAGIC.items() if start.startswith(magic)), None)
    if start and packed != COMPRESSIONS.get(ending):
        raise ValueError(f"compression {packed or 'none'} in a file with the ending {ending or 'of a plain file'}")
    with _open_binary(path) as file:
        stream = pa.CompressedInputStream(file, packed) if packed else file
        text = io.TextIOWrapper(stream, encoding=options.encoding, errors="replace", newline="")
        first = text.readline(MAX_HEADER_CHARS + 1)
        if len(first) > MAX_HEADER_CHARS:
            raise ValueError(f"header of over {MAX_HEADER_CHARS} characters")
        while packed and text.buffer.read(1 << 20):
            pass
    first = first.lstrip("\ufeff").rstrip("\r\n")
    if not first:
        return []
    return next(csv.reader([first], delimiter=options.delimiter, quotechar=options.quote))


def _checked(path: str, options: CsvOptions) -> tuple[str, list[str] | None, str | None]:
    try:
        return path, read_header(path, options), None
    except (OSError, EOFError, ValueError, csv.Error) as error:  # what reading and parsing one file raises
        return path, None, f"{type(error).__name__}: {error}"


def check_files(paths: DataFrame, options: CsvOptions = CsvOptions()) -> DataFrame:
    """(path, header, error) for every file of a one-column ``path`` DataFrame, read on the executors."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame([_checked(p, options) for p in pdf["path"]], columns=["path", "header", "error"])

    return paths.select("path").mapInPandas(check, HEADER_SCHEMA)


def merge_columns(known: Sequence[str], headers: Iterable[Sequence[str]]) -> list[str]:
    """``known`` followed by every new header name in order of first appearance; case makes no difference."""
    out: dict[str, str] = {}
    for name in [*known, *(name for header in headers for name in header)]:
        if name and name.lower() not in LINEAGE_COLUMNS:
            out.setdefault(name.lower(), name)
    return list(out.values())


@dataclass
class LearnedSchema:
    """Versioned list of learned column names in ``location`` (``schema-<n>.json`` files)."""

    files: HadoopFiles
    location: str
    declared: tuple[str, ...] = field(default_factory=tuple)

    def _versions(self) -> list[int]:
        out = []
        for name in self.files.list_files(self.location):
            if name.startswith("schema-") and name.endswith(".json"):
                out.append(int(name[len("schema-") : -len(".json")]))
        return sorted(out)

    def columns(self) -> list[str]:
        versions = self._versions()
        if not versions:
            return list(self.declared)
        stored = json.loads(self.files.read_text(f"{self.location}/schema-{versions[-1]:06d}.json"))["columns"]
        return merge_columns(self.declared, [stored])

    def widen(self, headers: Iterable[Sequence[str]]) -> list[str]:
        """Add new header names; writes a new version only when the list grows."""
        current = self.columns()
        merged = merge_columns(current, headers)
        versions = self._versions()
        if merged != current or not versions:
            self.files.mkdirs(self.location)
            n = (versions[-1] + 1) if versions else 1
            self.files.write_text_once(f"{self.location}/schema-{n:06d}.json", json.dumps({"columns": merged}))
        return merged


def bronze_schema(columns: Sequence[str]) -> StructType:
    """Text columns, then the landing columns."""
    fields = [StructField(c, StringType()) for c in columns]
    fields += [
        StructField("file_name", StringType()),
        StructField("file_path", StringType()),
        StructField("file_timestamp", TimestampType()),
        StructField(RESCUED, StringType()),
    ]
    return StructType(fields)


def _literal(path: str) -> str:
    """A path whose brackets, stars and the like name one file, not a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _bound(header: Sequence[str], columns: Sequence[str]) -> tuple[dict[str, int], list[int]]:
    """The place in the header that gives each column's value, and the places that have no column."""
    places: dict[str, int] = {}
    for place, name in enumerate(header):
        places.setdefault(name.lower(), place)
    taken = {name: places[name.lower()] for name in columns if name.lower() in places}
    return taken, sorted(set(range(len(header))) - set(taken.values()))


def _file_key(path: str) -> str:
    """A path as in ``_metadata.file_path``: local ones have one slash after ``file:``, elsewhere none or three."""
    return re.sub(r"^(file:/+|/+)", "file:/", path)


def read_by_header(
    spark: SparkSession,
    files: Sequence[tuple[str, Sequence[str]]],
    columns: Sequence[str],
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read (path, header) files as text, binding by header name, with lineage columns.

    Files with an empty header hold no data and are skipped. Columns absent from a file's header
    are NULL for its rows. Files with equally many columns are read together, however their headers
    order them, so the number of scans stays small with any number of headers.
    """
    widths: dict[int, dict[str, tuple[str, list[int | None], list[tuple[str, int]]]]] = {}
    for path, header in files:
        if header:
            taken, surplus = _bound(header, columns)
            named = [(f"{header[i]} [{i + 1}]", i) for i in surplus]
            widths.setdefault(len(header), {})[_file_key(path)] = (path, [taken.get(c) for c in columns], named)
    frames = []
    for width, bound in widths.items():
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(width)]).add(RESCUED, StringType())
        lines = spark.read.schema(schema).options(**options.reader_options()).csv([_literal(path) for path, *_ in bound.values()])
        # Spark gives locations as web addresses (a%20b.csv); names are kept as written, decoded once a file.
        found = [(url, unquote(url)) for url in map(_file_key, lines.inputFiles())]
        places = spark.createDataFrame(
            [(url, path.rsplit("/", 1)[1], path, *bound[path][1:]) for url, path in found],
            "_url string, file_name string, file_path string, _places array<int>, _surplus array<struct<name: string, place: int>>",
        )
        lines = lines.select(F.array(*(f"_{i}" for i in range(width))).alias("_values"), RESCUED, F.col("_metadata.file_path").alias("_url"))
        rows = lines.join(F.broadcast(places), "_url", "left")
        unbound = F.raise_error(F.concat(F.lit("no header is known for "), "_url")).cast("array<int>")
        place = F.coalesce("_places", unbound)
        rescued = F.col(RESCUED)
        if any(surplus for *_, surplus in bound.values()):
            values = F.transform("_surplus", lambda s: F.struct(s["name"].alias("key"), F.get("_values", s["place"]).alias("value")))
            named_values = F.map_from_entries(F.filter(values, lambda v: v["value"].isNotNull()))
            rescued = F.coalesce(rescued, F.nullif(F.to_json(named_values), F.lit("{}")))
        frames.append(
            rows.select(
                *(F.get("_values", F.get(place, F.lit(i))).alias(c) for i, c in enumerate(columns)),
                "file_name",
                "file_path",
                F.current_timestamp().alias("file_timestamp"),
                rescued.alias(RESCUED),
            )
        )
    return reduce(DataFrame.unionAll, frames) if frames else spark.createDataFrame([], bronze_schema(columns))
