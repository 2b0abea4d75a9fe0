"""Secrets in texts: assigned values, access keys, long hexadecimal strings, and other random strings.

A vocabulary learned from ordinary text has long tokens for words and names but none for random
characters, so a random string falls into tokens of one or two characters. That finds secrets of any
format. Strings that are random by design but no secret are left out: digests of known lengths, UUIDs,
numbers and dates, and names put together from words and numbers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.tokens import BYTE_LEVEL_SPLIT

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: At most so many characters per token make a string random. Random letters and digits have 1.1 to 1.7, names over 2.
CHARS_PER_TOKEN = 1.8

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})|sha(?:256|384|512)-[A-Za-z0-9+/]+=*")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_NUMBER = re.compile(r"[0-9TZ+/_=-]+")
_NAME = re.compile(r"(?:[+/_=-]|[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])|(?<![0-9])[0-9]{1,8}(?![0-9]))+")
_OF_TWO_KINDS = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?=.*[a-z])(?=.*[A-Z])")

SPANS = "array<struct<kind: string, start: long, end: long>>"


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether the string needs many tokens for its length and is no digest, identifier, number or name."""
    if not _OF_TWO_KINDS.match(string) or any(p.fullmatch(string) for p in (_DIGEST, _UUID, _NUMBER, _NAME)):
        return False
    return len(string) <= CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string))


def secret_spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in one text, in code points, in order of start and kind.

    Spans of different kinds can overlap, but random strings are only looked for outside the others.
    """
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    order = lambda span: (span[1], KINDS.index(span[0]))
    found.sort(key=order)
    added, known, reached = [], iter([*found, ("", len(text) + 1, 0)]), 0
    following = next(known)
    for match in _CANDIDATE.finditer(text):
        while following[1] < match.end():
            reached, following = max(reached, following[2]), next(known)
        if reached <= match.start() and is_random(match[0], vocabulary):
            added.append(("random", *match.span()))
    return sorted(found + added, key=order)


def _scanner(vocabulary_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(vocabulary_path)
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py() or "", vocabulary)]
                for text in batch["text"]
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    return scan


def find_secrets(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end) of every row of ``docs``; none for null and empty texts.

    ``vocabulary_path`` is a file of ``tiktoken`` ranks, present on all machines. Repeated rows and null
    ids keep a row each. Other columns are left behind.
    """
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, secrets {SPANS}"
    return rows.mapInArrow(_scanner(vocabulary_path), schema)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
