"""Token-id files compressed with a grammar per shard.

Texts are encoded, put in ``doc_id`` order and cut into shards.  In each
shard frequent pairs of neighbouring symbols are replaced by new symbols again
and again (Re-Pair), never across a document's end.  A shard stores its rules,
how many ids each rule expands to, and where each document's symbols begin, so
any document or position can be decoded without the rest.

Symbols are unsigned 16-bit integers: ids first, then the rules of the shard.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MAGIC = b"RPG1"
#: Ids gathered before a shard is closed; a longer document makes a longer shard.
SHARD_IDS = 2_000_000
#: A pair must occur so often to be worth a rule.
LEAST_COUNT = 12
#: Each pass replaces the pairs that occur at least this share as often as the most frequent one.
PASS_SHARE = 0.02
PASSES = 7
KEPT_WORDS = 700_000
_SLOTS = 1 << 16


def _pair_codes(symbols: np.ndarray) -> np.ndarray:
    return (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:]


def compress(symbols: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs; returns rules (left, right), the remaining symbols and document ends in them.

    ``ends`` are the positions after each document's last symbol.  Rule ``r`` has the
    symbol ``first_rule + r``.
    """
    symbols = symbols.astype(np.uint16)
    closing = np.zeros(len(symbols), bool)
    closing[ends[ends > 0] - 1] = True
    rules = np.zeros((0, 2), np.uint16)
    for _ in range(PASSES):
        room = min(65536 - first_rule - len(rules), _SLOTS // 8)
        if len(symbols) < 2 or room <= 0:
            break
        codes = _pair_codes(symbols)
        ordered = np.sort(codes[~closing[:-1]])
        if not len(ordered):
            break
        begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(begins, len(ordered)))
        often = np.flatnonzero(counts >= max(LEAST_COUNT, int(counts.max() * PASS_SHARE)))
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:room]]
        chosen = ordered[begins[often]]
        slots = (chosen * np.uint32(2654435761)) >> np.uint32(16)
        _, alone = np.unique(slots, return_index=True)  # of pairs that share a slot the most frequent is taken
        chosen, slots = chosen[np.sort(alone)], slots[np.sort(alone)]
        table = np.full(_SLOTS, 0xFFFFFFFF, np.uint32)
        table[slots] = chosen
        made = np.zeros(_SLOTS, np.uint16)
        made[slots] = np.arange(first_rule + len(rules), first_rule + len(rules) + len(chosen))
        slot = (codes * np.uint32(2654435761)) >> np.uint32(16)
        hit = np.flatnonzero((table[slot] == codes) & ~closing[:-1])
        # Overlapping hits: of a run of neighbours every other one, from the left.
        run = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
        offset = np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        hit = hit[offset % 2 == 0]
        symbols[hit] = made[slot[hit]]
        closing[hit] |= closing[hit + 1]
        stays = np.ones(len(symbols), bool)
        stays[hit + 1] = False
        symbols, closing = symbols[stays], closing[stays]
        rules = np.concatenate((rules, np.stack((chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)), 1).astype(np.uint16)))
    kept_ends = np.zeros(len(ends), np.int64)
    kept_ends[ends > 0] = (np.flatnonzero(closing) + 1)[np.unique(ends[ends > 0], return_inverse=True)[1]]
    return rules, symbols, kept_ends


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that each symbol stands for, by symbol."""
    lengths = np.ones(first_rule + len(rules), np.uint32)
    for r, (left, right) in enumerate(rules.tolist()):
        lengths[first_rule + r] = lengths[left] + lengths[right]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Undo the rules, latest level first."""
    symbols = symbols.astype(np.uint16)
    left = np.concatenate((np.arange(first_rule, dtype=np.uint16), rules[:, 0]))
    right = np.concatenate((np.zeros(first_rule, np.uint16), rules[:, 1]))
    while (ruled := symbols >= first_rule).any():
        at = np.cumsum(ruled) - ruled + np.arange(len(symbols))
        out = np.empty(len(symbols) + int(ruled.sum()), np.uint16)
        out[at] = left[symbols]
        out[at[ruled] + 1] = right[symbols[ruled]]
        symbols = out
    return symbols


def pack_shard(doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray, first_rule: int) -> bytes:
    """One shard file: header, rules, rule lengths, document ids and ends, symbols (all little-endian)."""
    rules, symbols, kept_ends = compress(ids, ends, first_rule)
    return b"".join(
        (
            MAGIC + struct.pack("<IIIQ", first_rule, len(rules), len(doc_ids), len(symbols)),
            rules.astype("<u2").tobytes(),
            rule_lengths(rules, first_rule)[first_rule:].astype("<u4").tobytes(),
            doc_ids.astype("<i8").tobytes(),
            kept_ends.astype("<i8").tobytes(),
            symbols.astype("<u2").tobytes(),
        )
    )


class Shard:
    """Random access to the documents of a shard file."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        self.first_rule, rules, docs, symbols = struct.unpack_from("<IIIQ", data, 4)
        at = 4 + struct.calcsize("<IIIQ")
        parts = []
        for kind, n in (("<u2", 2 * rules), ("<u4", rules), ("<i8", docs), ("<i8", docs), ("<u2", symbols)):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        self.rules, lengths, self.doc_ids, self.ends, self.symbols = parts[0].reshape(-1, 2), *parts[1:]
        self.lengths = np.concatenate((np.ones(self.first_rule, np.uint32), lengths))

    def ids(self, doc: int) -> np.ndarray:
        """All ids of the shard's document number ``doc``."""
        return expand(self.symbols[self.ends[doc - 1] if doc else 0 : self.ends[doc]], self.rules, self.first_rule)

    def id_at(self, doc: int, position: int) -> int:
        """One id, found by the lengths of the symbols before it."""
        start = self.ends[doc - 1] if doc else 0
        until = np.cumsum(self.lengths[self.symbols[start : self.ends[doc]]])
        k = int(np.searchsorted(until, position, side="right"))
        symbol, rest = int(self.symbols[start + k]), position - (int(until[k - 1]) if k else 0)
        while symbol >= self.first_rule:
            left, right = self.rules[symbol - self.first_rule].tolist()
            symbol, rest = (left, rest) if rest < self.lengths[left] else (right, rest - int(self.lengths[left]))
        return symbol

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents and the position after each document's last one."""
        until = np.concatenate(([0], np.cumsum(self.lengths[self.symbols], dtype=np.int64)))
        return expand(self.symbols, self.rules, self.first_rule), until[self.ends]


class _WordIds(dict):
    """Ids of white-space-separated words as packed 16-bit integers, made when first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        #: The character that stands for each byte in byte-level vocabularies.
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[-2:-1].isalnum():
            out = self[word[:-1]] + self[word[-1:]]  # marks after a letter or digit are encoded on their own
        elif word.isalpha() and word.islower():  # a-z only: nothing to normalise or to split
            out = array("H", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        else:
            text = word.decode()
            lower = "".join(map(str.lower, text))
            if lower.isalpha() and is_normalized("NFC", text):  # one word of the vocabulary's own pre-tokenizer
                ids = [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, lower.encode())))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            out = array("H", ids).tobytes()
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = out
        return out


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> tuple[_WordIds, int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return _WordIds(tokenizer), tokenizer.get_vocab_size()


def _write_shards(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size = _word_ids(tokenizer.value)
        end, number = np.array([end_id], np.uint16).tobytes(), TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 2 for t in texts])
            known = np.array([d is not None for d in doc_ids])
            numbers = np.array([d or 0 for d in doc_ids], np.int64)
            data = pack_shard(numbers, np.frombuffer(b"".join(texts), np.uint16), ends, size)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([int(ends[-1])], pa.int64()), pa.array([int((~known).sum())], pa.int64()), pa.array([data], pa.binary())],
                names=["shard", "n_ids", "n_unnamed", "data"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if b"<|" not in data:  # special tokens are matched before case is folded
                    data = data.lower()
                doc_ids.append(doc_id)
                texts.append(b"".join(map(words.__getitem__, data.split())) + end)
                held += len(texts[-1]) // 2
                if held >= SHARD_IDS:
                    yield shard()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield shard()

    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to ``path`` as shards in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``.  A null text counts as empty.  Rows with
    a null ``doc_id`` come first.  Rows that share a ``doc_id`` stay separate, ordered by text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        _write_shards(tokenizer, end_id), "shard long, n_ids long, n_unnamed long, data binary"
    ).write.parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, unnamed, data in zip(batch.column("shard"), batch.column("n_unnamed").to_pylist(), batch.column("data"), strict=True):
            shard = Shard(data.as_buffer().to_pybytes())
            ids, ends = shard.all_ids()
            starts = np.concatenate(([0], ends[:-1]))
            wide = ids.astype("<u4")
            sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard.doc_ids, pa.int64(), mask=np.arange(n) < unnamed),
                    pa.array([number.as_py()] * n, pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "shard", "within", "n_tokens", "ids_crc32"],
            )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards at ``path``: per document its position, id count and checksum.

    Columns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))  # a row per shard
    docs = shards.select("shard", "n_unnamed", "data").mapInArrow(
        _read_documents, "doc_id long, shard long, within long, n_tokens long, ids_crc32 long"
    )
    return docs.join(starts, "shard").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and read them back; the tokenizer lies in TOKENIZER_DIR."""
    path = new_run_root(spark, "token-store")
    write_token_shards(load(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_shards(spark, path)
