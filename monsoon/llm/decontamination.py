"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Every ten consecutive words of a benchmark item (all words of a shorter one)
are a pattern.  All patterns go into one automaton, which reads each
document once, however many items there are.  Texts are compared by their
lower-cased words alone; hits are mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.words import ALPHANUMERIC, Words, slices, split_words
from monsoon.sources.tables import read_table

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20
_CONTINUATION = np.arange(256) & 0xC0 == 0x80


def patterns_of(items: list[tuple[object, str | None]]) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Each window as text with a space around every word -> its number of words, and the items that hold it."""
    texts = pa.array([text for _, text in items], pa.string())
    words = split_words(texts, ALPHANUMERIC, lower=True)
    raw = words.data.tobytes().decode("latin-1")
    holders: dict[str, set] = defaultdict(set)
    sizes = {}
    for number, (item, _) in enumerate(items):
        own = [raw[words.start[i] : words.end[i]] for i in range(words.first[number], words.first[number + 1])]
        size = min(WINDOW_WORDS, len(own))
        for start in range(len(own) - size + 1) if own else ():
            pattern = f" {' '.join(own[start : start + size])} "
            holders[pattern].add(item)
            sizes[pattern] = size
    return {p: (sizes[p], tuple(sorted(str(i) for i in found if i is not None))) for p, found in holders.items()}


def _one_line(words: Words) -> tuple[str, np.ndarray]:
    """All words with one space around each, and where each word's next space is."""
    sizes = words.end - words.start + 1
    ends = np.cumsum(sizes)
    step = np.ones(ends[-1] if len(ends) else 0, np.int64)
    if len(ends):
        step[0] = words.start[0]
        step[ends[:-1]] = words.start[1:] - words.end[:-1]
    data = np.append(words.data, np.uint8(32))[np.cumsum(step)]
    data[ends - 1] = 32
    return " " + data.tobytes().decode("latin-1"), ends


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark windows in ``docs(doc_id, text)``.

    Returns per row ``doc_id``, ``n_words``, ``n_hit`` (words inside a window
    of any item), ``items`` (ids of the items met, sorted as strings) and
    ``passages``: code point ranges ``start`` to ``end`` of consecutive hit
    words in the original text.

    ``benchmark(item_id, text)`` goes to every executor and may hold
    ``MAX_BENCHMARK_BYTES``; a larger one is refused.  Its null and wordless
    texts match nothing; an item without an id marks words but is not listed.
    A null document has no words.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; the automaton takes {MAX_BENCHMARK_BYTES}")
    patterns = docs.sparkSession.sparkContext.broadcast(patterns_of([(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").distinct().collect()]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern, found in patterns.value.items():
            automaton.add_word(pattern, found)
        automaton.make_automaton()
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC, lower=True)
            owner = words.text_of_word()
            items: list[set] = [set() for _ in range(len(part))]
            cover = np.zeros(len(owner) + 1, np.int64)
            if len(patterns.value) and len(owner):
                line, ends = _one_line(words)
                found = list(automaton.iter(line))
                last = np.searchsorted(ends, np.array([at for at, _ in found], np.int64))
                for word, (_, (n, own)) in zip(last.tolist(), found):
                    if owner[word - n + 1] == owner[word]:
                        cover[word - n + 1] += 1
                        cover[word + 1] -= 1
                        items[owner[word]].update(own)
            hit = np.cumsum(cover[:-1]) > 0
            n_hit = np.bincount(owner[hit], minlength=len(part))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(n_hit.astype(np.int64)),
                    pa.array([sorted(own) for own in items], pa.list_(pa.string())),
                    _ranges(words, part.column("text"), hit, owner, len(part)),
                ],
                ["doc_id", "n_words", "n_hit", "items", "passages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"
    )


def _ranges(words: Words, texts: pa.Array, hit: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """Runs of hit words as code point ranges of each text."""
    at = np.flatnonzero(hit)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(owner[at]) != 0)
    begins = np.flatnonzero(new)
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1] if len(at) else at
    counts = np.bincount(owner[first], minlength=n)
    points = np.concatenate([[0], np.cumsum(~_CONTINUATION[words.data])]) if len(at) else np.zeros(1, np.int64)
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    before = (np.cumsum(lengths) - lengths)[owner[first]]
    pairs = pa.StructArray.from_arrays([pa.array(points[words.start[first]] - before), pa.array(points[words.end[last]] - before)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pairs)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of every document: its words inside benchmark windows and a digest of the items they come from."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark window.

    Null and empty texts hold none and stay, as do repeated rows; of texts that
    share a doc_id each is judged by itself.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = find_benchmark_passages(docs.select(row.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, row == hit["hit"], "left_anti")
