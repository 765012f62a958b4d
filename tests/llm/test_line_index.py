"""Line dedup against a plain version, while documents come and go (all texts are made up)."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from monsoon.llm.line_index import BUCKETS, SLOTS, CuckooFilter, add_documents, remove_documents, remove_repeated_lines
from monsoon.session import new_work_dir

WHITE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(indexed: list, rows: list) -> list:
    holders = defaultdict(set)
    for doc_id, text in indexed:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key_of(line)) >= 10:
                holders[key_of(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key_of(x)]) < 2 or min(holders[key_of(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def sample_rows() -> list:
    rng = random.Random(3)
    lines = [f"line number {n} of the sample" for n in range(40)] + ["short", "", "  ", "ÄÖÜ ß 語語語語語", "exactly 10", "only nine", "a\tb\rc d e f g"]
    rows = [(n, "\n".join(rng.choice(("", " ", "\t")) + rng.choice((str.upper, str))(rng.choice(lines)) for _ in range(rng.randrange(9)))) for n in range(60)]
    return rows + [(60, None), (61, ""), (62, "\n\n"), (None, "line number 1 of the sample\nown line of nobody"), rows[5], (7, "a second text of seven\n" + lines[2])]


def cleaned(docs, index) -> list:
    return sorted((tuple(r) for r in remove_repeated_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr)


def test_lines_follow_additions_and_removals(spark):
    rows = sample_rows()
    frame = lambda own: spark.createDataFrame([(*r, 1, "clash") for r in own], "doc_id long, text string, row_id int, shard string")
    index = new_work_dir(spark, "lines")
    docs = frame(rows)
    add_documents(frame(rows[:30]), index)
    assert cleaned(docs, index) == expected(rows[:30], rows)
    add_documents(frame(rows[30:]), index)
    assert cleaned(docs, index) == expected(rows, rows)
    gone = {n for n in range(60) if n % 3 == 0}
    remove_documents(spark.createDataFrame([(n,) for n in gone] + [(999,)], "doc_id long"), index)
    assert cleaned(docs, index) == expected([r for r in rows if r[0] not in gone], rows)
    add_documents(frame([r for r in rows if r[0] in gone]), index)
    assert cleaned(docs, index) == expected(rows, rows)


def test_an_empty_table_has_no_repeated_lines(spark):
    index = new_work_dir(spark, "lines")
    docs = spark.createDataFrame([], "doc_id long, text string")
    add_documents(docs, index)
    assert cleaned(docs, index) == []
    with pytest.raises(ValueError):
        remove_repeated_lines(docs, index + "-missing")


def test_filters_never_deny_a_key_they_hold():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 2 * BUCKETS * SLOTS, dtype=np.uint64))
    # Keys that differ outside their fingerprint and bucket only must not undo each other.
    keys = np.concatenate([keys, keys[:1000] ^ np.uint64(1 << 30)])
    own = CuckooFilter()
    for part in np.array_split(keys, 7):
        own = CuckooFilter(own.to_bytes())
        own.add(part)
    assert own.holds(keys).all() and len(own.tables) > 1
    assert own.holds(rng.integers(0, 1 << 63, 100_000, dtype=np.uint64)).mean() < 0.002
    own.remove(keys[::2])
    assert own.holds(keys[1::2]).all()
    assert own.holds(keys[::2]).mean() < 0.02
