"""Token files written in several shards and read back (all texts are made up)."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from monsoon.llm import token_files
from monsoon.session import new_work_dir


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_documents_come_back_in_order(spark, monkeypatch, tokenizer_json):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2_000)
    rng = random.Random(1)
    words = ["river", "Town", "don't", "été", "x1y2", "語", "unbelievably", "--", "The"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(80)))) for i in rng.sample(range(1000), 200)]
    rows += [(None, "no id"), (None, None), (1001, None), (1002, ""), rows[0], (rows[1][0], "another text"), (1003, "la " * 5000)]
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, start int"), tokenizer_json, path)
    assert spark.read.parquet(path).count() > 8
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    encode = Tokenizer.from_str(tokenizer_json).encode
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_pairs_are_counted_as_if_anew():
    rng = np.random.default_rng(5)
    phrases = [rng.integers(0, 49_408, rng.integers(2, 9)) for _ in range(40)]
    ids = np.concatenate([phrases[rng.integers(40)] for _ in range(3_000)] + [np.full(500, 7)]).astype(np.uint32)
    ends = np.append(np.unique(rng.integers(1, len(ids), 300)), len(ids))
    for vocabulary in (49_408, 60_000):
        packed = token_files.compress(ids, ends, vocabulary)
        assert (token_files.expand(packed["symbols"], packed["left"], packed["right"], vocabulary) == ids).all()
        assert len(packed["symbols"]) < len(ids) / 3
        # What is left holds no pair inside a document often enough to be replaced.
        symbols = packed["symbols"].astype(np.int64)
        inside = np.setdiff1d(np.arange(len(symbols) - 1), packed["doc_symbols"] - 1)
        counts = np.unique(symbols[inside] * (1 << 32) + symbols[inside + 1], return_counts=True)[1]
        assert (counts < token_files.LEAST_COUNT).mean() > 0.9
