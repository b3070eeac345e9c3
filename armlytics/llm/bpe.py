"""Exact byte-level BPE by dynamic programming over prefixes.

For each prefix of a piece of text there is exactly one token that can end its
encoding: the one that BPE leaves intact behind the last token of what stands
before it. Storing that token per prefix encodes a text from left to right,
lets more text be appended at no extra cost, and re-encodes an edited text only
near the edit.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from armlytics.llm.text import text_column

#: How text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S)(?= )")
#: Entries kept per worker process in each table of encoded stretches, prefixes and token pairs.
MAX_KEPT = 200_000
#: Stretches and prefixes up to this many bytes are kept for later texts.
MAX_KEPT_BYTES = 32


class Vocabulary:
    """Tokens by rank, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._encoders: dict[str, TextEncoder] = {}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Read a rank file: a token in base64 and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)})

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks,)

    def encoder(self, pattern: str) -> TextEncoder:
        """The encoder of this process for texts cut by ``pattern``, kept from one task to the next."""
        if pattern not in self._encoders:
            self._encoders[pattern] = TextEncoder(self, pattern)
        return self._encoders[pattern]

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ranks))

    def _merged(self, text: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank until none can be joined."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while True:
            joins = [(self.ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.ranks]
            if not joins:
                return parts
            _, i = min(joins)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, first: bytes, second: bytes) -> bool:
        """True if BPE leaves the border between the two tokens as it is."""
        known = self._follows.get((first, second))
        if known is None:
            known = first + second not in self.ranks and self._merged(first + second) == [first, second]
            if len(self._follows) >= MAX_KEPT:
                self._follows.clear()
            self._follows[first, second] = known
        return known

    def last_token(self, text: bytes, end: int, last: list[bytes]) -> bytes:
        """The last token of ``text[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = text[start:end]
            if token in self.ranks and (start == 0 or self.follows(last[start], token)):
                return token
        raise ValueError(f"the vocabulary cannot encode {text[:end]!r}")


class PrefixEncoding:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b"") -> None:
        self.vocabulary, self.text, self.last = vocabulary, b"", [b""]
        self.append(text)

    def append(self, more: bytes) -> None:
        self.text += more
        for end in range(len(self.last), len(self.text) + 1):
            self.last.append(self.vocabulary.last_token(self.text, end, self.last))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``text[start:stop]``; returns how many prefixes had to be encoded anew.

        Behind the edit, encoding stops once as many prefixes in a row as the
        longest token has bytes end in the same token as before.
        """
        old, shift, same = self.last, len(new) - (stop - start), 0
        self.text = self.text[:start] + new + self.text[stop:]
        self.last = old[: start + 1]
        for end in range(start + 1, len(self.text) + 1):
            self.last.append(self.vocabulary.last_token(self.text, end, self.last))
            beyond = end - len(new) - start
            same = same + 1 if beyond > 0 and self.last[end] == old[end - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift + 1 :]
                return end - start
        return len(self.text) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.text)
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


class _OpenEnd(Exception):
    """A stretch of text ends in white space, which may belong to a piece with what follows."""


class TextEncoder(dict):
    """Packed ids of each stretch of text between two spaces, computed when first asked for.

    Ids are little-endian unsigned 32-bit integers. What was computed for one
    stretch helps later ones: pieces share the encoding of common prefixes.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in vocabulary.ranks.items()}
        self.tokens = {packed: token for token, packed in self.packed.items()}
        self.prefixes: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        # A space behind a visible character always starts a new piece; behind white space it may not.
        first, *rest = text.split(" ")
        if not rest:
            return self._pieces(first)
        last = rest.pop()
        try:
            if not first or first[-1].isspace():
                raise _OpenEnd
            return self._pieces(first) + b"".join(map(self.__getitem__, rest)) + self._pieces(" " + last)
        except _OpenEnd:
            return b"".join([self._pieces(stretch) for stretch in _CUT.split(text)])

    def __missing__(self, stretch: str) -> bytes:
        if not stretch or stretch[-1].isspace():
            raise _OpenEnd
        packed = self._pieces(" " + stretch)
        if len(stretch) <= MAX_KEPT_BYTES:
            if len(self) >= MAX_KEPT:
                self.clear()
            self[stretch] = packed
        return packed

    def _pieces(self, text: str) -> bytes:
        return b"".join([self._piece(piece.encode("utf-8", "replace")) for piece in self.split(text)])

    def _piece(self, piece: bytes) -> bytes:
        if piece in self.packed:
            return self.packed[piece]
        if len(piece) > MAX_KEPT_BYTES:
            return np.array(PrefixEncoding(self.vocabulary, piece).ids(), "<u4").tobytes()
        if len(self.prefixes) >= MAX_KEPT:
            self.prefixes.clear()
        return self._prefix(piece)

    def _prefix(self, text: bytes) -> bytes:
        """The ids of ``text``: those of a shorter prefix, and the one token that can end it."""
        known = self.prefixes.get(text)
        if known is None:
            for start in range(max(0, len(text) - self.vocabulary.longest), len(text)):
                last = self.packed.get(text[start:])
                if last is None:
                    continue
                before = self._prefix(text[:start]) if start else b""
                if not start or self.vocabulary.follows(self.tokens[before[-4:]], text[start:]):
                    known = self.prefixes[text] = before + last
                    break
            else:
                raise ValueError(f"the vocabulary cannot encode {text!r}")
        return known


def encode_texts(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids)``: every whole text as packed little-endian 32-bit token ids.

    Each match of ``pattern`` is encoded separately; no text is read as a
    special token. NULL and empty texts have no ids.
    """
    with open(rank_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.parse(f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder(pattern)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in text_column(batch)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the bytes that the ids stand for as ``decoded``; NULL ids decode to NULL."""
    with open(rank_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.parse(f.read()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.tokens.__getitem__
        for batch in batches:
            lists = (x.as_py() for x in batch.column("ids"))
            decoded = [None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in lists]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": pa.array(decoded, pa.binary())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")


def rank_file_in(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    rank_file = rank_file_in(tokenizer_dir)
    encoded = encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), rank_file)
    return decode_ids(encoded, rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
