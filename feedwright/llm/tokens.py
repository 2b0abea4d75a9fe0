"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split that a ByteLevel pre-tokenizer makes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CUT = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it prints, else one from 256 up."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(256 + n): b for n, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as merge ranks, if the tokenizer is plain byte-level BPE whose ids follow its merges."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not spec.get("normalizer")
    )
    if not plain:
        return None
    vocabulary, letters = model["vocab"], _byte_letters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(set(merged)) or any(vocabulary.get(c, merged[0]) >= merged[0] for c in letters):
        return None
    wanted = {vocabulary[c] for c in letters} | set(merged)
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if i in wanted}


class _Pieces(dict):
    """Ids of text pieces as bytes, encoded when first asked for; those not asked for lately go."""

    def __init__(self, encoding: tiktoken.Encoding, before: str) -> None:
        self._encode, self._before, self._older = encoding.encode_ordinary, before, {}

    def __missing__(self, piece: str) -> bytes:
        value = self._older.get(piece)
        if value is None:
            value = np.array(self._encode(self._before + piece), dtype="<u4").tobytes()
        if len(piece) <= TextEncoder.KEPT_CHARS:
            self[piece] = value
        return value

    def age(self) -> None:
        if len(self) > TextEncoder.KEPT_PIECES:
            self._older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them.

    Byte-level BPE never joins characters across a single space that stands between two others.
    With such a tokenizer, texts are cut there, each piece is merged once by ``tiktoken`` under the
    file's own merges, and looked up afterwards: the same ids at a tenth of the time. Any other
    tokenizer, and texts that spell out a special token, go through ``tokenizers`` whole.
    """

    KEPT_PIECES = 400_000
    KEPT_CHARS = 40

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        ranks = _merge_ranks(spec)
        self._first = self._later = None
        if ranks:
            encoding = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
            self._first, self._later = _Pieces(encoding, ""), _Pieces(encoding, " ")

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for null and empty texts."""
        if not text:
            return b""
        if self._later is None or self._added and self._added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        for kept in (self._first, self._later):
            kept.age()
        first, *later = _CUT.split(text) if _TWO_SPACES.search(text) else text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and file."""
    return TextEncoder(path)
