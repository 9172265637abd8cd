"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string exactly one vocabulary token can end its
encoding.  Storing that token per prefix gives the whole encoding by walking
back from the end, lets bytes be appended without looking at earlier ones
again, and lets an edit re-encode only its surroundings.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.words import give_back_memory
from feedmart.sources.tables import load

#: How the vocabulary's texts are split; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Distinct pieces that a task keeps with their encodings.
KEPT_PIECES = 600_000
#: Matches that are encoded and hashed together.
PIECES_AT_ONCE = 200_000


class Vocabulary:
    """Token ids by bytes, in merge order, and which tokens can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            if len(token) > 1:
                pair = tuple(self._merge(token, rank))
                if len(pair) == 2:  # else no text is ever encoded with it
                    self.halves[rank] = pair
                    self.merged[pair] = rank
        self._follows: dict[tuple[int, int], bool] = {}

    def _merge(self, data: bytes, below: int) -> list[int]:
        """Merge neighbours in rank order, using only tokens that rank before ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens' bytes together are encoded as just these two tokens.

        Undoes the latest merge next to the border again and again; the tokens stay apart
        unless the symbols that then touch would have merged before that.
        """
        known = self._follows.get((left, right))
        if known is not None:
            return known
        x, y, before, apart = left, right, len(self.ranks) + 1, True
        while True:
            if self.merged.get((x, y), before) < before:
                apart = False
                break
            undo_left, undo_right = x in self.halves, y in self.halves
            if undo_left and (x > y or not undo_right):
                before, x = x, self.halves[x][1]
            elif undo_right:  # of equal merges the left one comes first, so it may cross the border
                before, y = y + 1, self.halves[y][0]
            else:
                break
        if len(self._follows) > 2_000_000:
            self._follows.clear()
        self._follows[left, right] = apart
        return apart


class PrefixEncoding:
    """The encoding of a byte string, held as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        v, data, last = self.vocabulary, self.data, self.last
        for start in range(max(0, end - v.longest), end):
            token = v.ranks.get(data[start:end])
            if token is not None and (v.follows(last[start], token) if start else end == 1 or token in v.halves):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        start = len(self.data)
        self.data += data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes ``start:end``; returns how many prefixes were encoded anew.

        Once as many prefixes in a row as the longest token has bytes keep their old last
        tokens after the edit, so do all later ones.
        """
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last, same, at = old[: start + 1], 0, start
        while at < len(self.data) and same < self.vocabulary.longest:
            at += 1
            self.last.append(self._last_token(at))
            same = same + 1 if at - shift > end and self.last[at] == old[at - shift] else 0
        self.last += old[at - shift + 1 :]
        return at - start

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return out[::-1]


class _Pieces(dict):
    """Encodings of text pieces as little-endian 32-bit ids, made when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole in self.vocabulary.halves else PrefixEncoding(self.vocabulary, data).ids()
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = out = np.array(ids, "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def _pieces(ranks_text: bytes) -> _Pieces:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
    return _Pieces(Vocabulary(ranks))


def encode(text: str, pieces: _Pieces, pattern: regex.Pattern) -> Iterator[bytes]:
    """Ids of a text in bounded parts, as little-endian 32-bit integers."""
    if len(text) <= PIECES_AT_ONCE:
        yield b"".join(map(pieces.__getitem__, pattern.findall(text)))
        return
    matches = (m.group() for m in pattern.finditer(text))
    while part := list(islice(matches, PIECES_AT_ONCE)):
        yield b"".join(map(pieces.__getitem__, part))


def _digests(ranks, pattern_text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, pattern = _pieces(ranks.value), regex.compile(pattern_text)
        token_bytes = pieces.vocabulary.tokens.__getitem__
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                count, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()
                for ids in encode(text.as_py() or "", pieces, pattern):
                    count += len(ids) // 4
                    of_ids.update(ids)
                    of_text.update(b"".join(map(token_bytes, np.frombuffer(ids, "<u4").tolist())))
                counts.append(count)
                ids_digests.append(of_ids.hexdigest())
                text_digests.append(of_text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        give_back_memory()  # the pieces stay for the next task

    return run


def read_ranks(spark: SparkSession, path: str):
    """A vocabulary's rank file, sent to each executor once; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def bpe_round_trip(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (over the decoded bytes).
    A null text counts as empty and has no tokens.  Other columns are ignored.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digests(ranks, pattern), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents; the rank file lies in the folder TOKENIZER_DIR."""
    return bpe_round_trip(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
