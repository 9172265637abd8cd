from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from feedmart.llm import byte_bpe, token_store
from tests.llm.helpers import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(FOLDER, byte_bpe.RANKS_FILE), "rb") as f:
        return byte_bpe.Vocabulary({base64.b64decode(t): int(i) for t, i in map(bytes.split, f)})


def test_edits_and_appends_equal_encoding_anew(vocabulary):
    rng = random.Random(1)
    held = byte_bpe.PrefixEncoding(vocabulary, b"the quick brown fox " * 20)
    for _ in range(60):
        a = rng.randint(0, len(held.data))
        held.replace(a, min(len(held.data), a + rng.randint(0, 5)), bytes(rng.choices(b"aeinth los", k=rng.randint(0, 5))))
        held.append(rng.choice([b"", b"ing"]))
        assert held.ids() == byte_bpe.PrefixEncoding(vocabulary, held.data).ids()


def test_bpe_equals_the_public_encoder(spark, vocabulary):
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.bpe_round_trip(documents(spark), os.path.join(FOLDER, byte_bpe.RANKS_FILE)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = encoder.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    ids = np.concatenate([np.tile(rng.integers(0, 40, 30), 50), rng.integers(0, 1000, 500), np.zeros(300, int)]).astype(np.uint16)
    ends = np.sort(np.concatenate((rng.integers(0, len(ids), 20), [0, len(ids), len(ids)])))
    shard = token_store.Shard(token_store.pack_shard(np.arange(len(ends)), ids, ends, 1000))
    assert len(shard.symbols) < len(ids) / 2
    assert (shard.all_ids()[0] == ids).all() and (shard.all_ids()[1] == ends).all()
    for doc, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        assert (shard.ids(doc) == ids[a:b]).all()
        assert all(shard.id_at(doc, k) == ids[a + k] for k in range(0, b - a, 37))


def test_token_store_reads_back_in_id_order(spark, root):
    path = os.path.join(FOLDER, token_store.TOKENIZER_FILE)
    tokenizer, start = Tokenizer.from_file(path), 0
    token_store.write_token_shards(documents(spark), root, path)
    rows = token_store.read_token_shards(spark, root).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(ODD_TEXTS))]
    for row, text in zip(rows, ["a row without id", *ODD_TEXTS], strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
