"""Stages of the corpus pipeline keep unrelated rows and the caller's columns (all texts are made up)."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from monsoon.llm.decontamination import drop_contaminated
from monsoon.llm.near_duplicates import drop_near_duplicates
from monsoon.llm.quality_rules import drop_low_quality
from monsoon.llm.repeated_text import drop_repeated_text
from monsoon.llm.subwords import tokenize

EXTRA = ["_key", "_row_id", "_passages", "n_words", "copy", "hit", "bad", "others", "row"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def frame(spark, rows: list):
    return spark.createDataFrame([(i, t, "en", len(t or ""), *EXTRA) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A benchmark with two items, and labels that prefer long texts."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", text(1, 12)), ("q2", "two words"), ("q3", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(result, docs) -> list:
    assert result.columns == docs.columns
    rows = result.collect()
    assert all([r[c] for c in EXTRA] == EXTRA for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_only_copies_go(spark, tables):
    a, b = text(10), text(11)
    near = a.replace(a.split()[30], "other")
    rows = [(3, a), (5, a), (5, b), (6, near), (7, None), (8, ""), (None, a), (9, "short"), (9, "short")]
    docs = frame(spark, rows)
    assert kept(drop_near_duplicates(spark, docs, tables), docs) == sorted([(3, a), (5, b), (7, None), (8, ""), (None, a), (9, "short")], key=repr)


def test_only_documents_with_benchmark_windows_go(spark, tables):
    windows = [text(1, 12).split()[i : i + 10] for i in range(3)] + [["two", "words"]]
    rng = random.Random(3)
    rows = [(None, text(20)), (1, None), (2, ""), (2, "Two, WORDS!")]
    for i in range(60):
        own = text(100 + i, 20).split()
        part = rng.choice(windows)[: rng.choice((9, 10))]
        rows.append((i, " ".join(own[:7] + part + own[7:])))
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    clean = [r for r in rows if not any(words(r[1])[i : i + len(w)] == w for w in windows for i in range(len(words(r[1]))))]
    assert 5 < len(clean) < len(rows)
    docs = frame(spark, rows)
    assert kept(drop_contaminated(spark, docs, tables), docs) == sorted(clean, key=repr)


def test_only_repeated_passages_go(spark, tables):
    shared = text(30, 40)
    rows = [(1, f"{text(31)}\n{shared}"), (2, f"{shared} {text(32)}"), (3, "spaced   out"), (4, None)]
    docs = frame(spark, rows)
    assert kept(drop_repeated_text(spark, docs, tables), docs) == [(1, text(31)), (2, text(32)), (3, "spaced   out"), (4, None)]


def test_labels_decide_what_is_good(spark, tables):
    rows = [(i, text(i, 300) + "." if i % 2 else "# % " * 40) for i in range(400)] + [(None, "# % " * 40), (None, text(5, 300) + "."), (401, None)]
    docs = frame(spark, rows)
    found = kept(drop_low_quality(spark, docs, tables), docs)
    assert [r for r in found if r[1]] == sorted([r for r in rows if r[1] and r[1][0] != "#"], key=repr)


def test_the_last_stage_tokenizes_every_row(spark, tables):
    docs = frame(spark, [(1, text(40)), (2, None), (None, "x"), (1, text(40))])
    assert tokenize(spark, docs, tables).count() == 4


def test_the_pipeline_runs_over_its_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < corpus_pipeline.run(spark, folder).count() < documents
