"""Long repeated passages: a de Bruijn graph over words, compacted to paths.

Every 35 consecutive words are one edge of the graph, from their first 34
words to their last 34.  An edge met at two or more source coordinates is
repeated text; so are all 35 words under it.

1. *Edges*: the texts are hashed slice by slice.  A slice sends its edges
   out in packed rows, one for each hash bucket, of about 8 bytes an edge.
   Of an edge it holds more than twice it sends two occurrences: they prove
   the repeat to everyone, and the others need no answer.
2. *Multiplicity*: a task per bucket finds equal edges and answers each
   slice with the positions of its repeated ones.
3. *Paths*: the answers of a slice meet its list of documents.  Inside a
   document nothing branches: consecutive repeated edges compact to one path
   with its coordinates (document, first word, words).
4. *Removal*: the paths are joined to the documents they lie in.

The number of buckets follows the size of the texts, so a task's memory does
not grow with the corpus, and an edge that occurs in a third of all
documents reaches its bucket at most twice from each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.llm.words import hash_windows, hash_words, slices, split_words
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table

EDGE_WORDS = 35
EDGES_PER_BUCKET = 1_000_000
SLICE_BYTES = 4 << 20

# Rows on the way between slices and buckets.  An edge is 7 bytes of its hash
# and the distance to the edge before it (low byte and the rest apart, which
# compresses well).  Row -1 - slice of ``bucket`` carries the slice's documents
# and the positions already known to repeat.
_PACKED = "bucket long, slice long, edges binary, near binary, far binary"


def _binary(data: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts * width)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _gaps(positions: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances between the positions of each run of ``counts``: low bytes, and the rest."""
    gaps = np.diff(positions, prepend=0)
    starts = np.cumsum(counts)[:-1]
    gaps[starts] = positions[starts]
    return (gaps & 255).astype(np.uint8), (gaps >> 8).astype(np.uint32)


def _positions(near: bytes, far: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(near, np.uint8) + (np.frombuffer(far, np.uint32).astype(np.int64) << 8))


def _edge_rows(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text", SLICE_BYTES):
            words = split_words(part.column("text"))
            edges, at = hash_windows(hash_words(words), words.first, EDGE_WORDS)
            if not len(edges):
                continue
            again = np.flatnonzero(pd.Series(edges).duplicated().to_numpy())
            known = again[pd.Series(edges[again]).duplicated().to_numpy()]
            known_at = at[known].astype(np.int32)
            edges, at = np.delete(edges, known), np.delete(at, known)
            bucket = edges % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            edges, at, bucket = edges[order], at[order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] + np.uint64(1)))
            counts = np.diff(starts, append=len(bucket))
            near, far = _gaps(at, counts)
            columns = [
                pa.array(bucket[starts].astype(np.int64)),
                pa.array(np.full(len(starts), number)),
                _binary(edges.view(np.uint8).reshape(-1, 8)[:, :7], counts, 7),
                _binary(near, counts, 1),
                _binary(far, counts, 4),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "edges", "near", "far"])
            rows = part.column("row_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - number]), pa.array([number]), pa.array([rows.tobytes()]), pa.array([words.first.tobytes()]), pa.array([known_at.tobytes()])],
                ["bucket", "slice", "edges", "near", "far"],
            )
            number += 1

    return run


def _count_edges(table: pa.Table) -> pa.Table:
    """Of one bucket: for each slice, its repeated edges' positions."""
    if table.column("bucket")[0].as_py() < 0:
        return table
    rows = table.select(["slice", "edges", "near", "far"]).to_pydict()
    counts = np.array([len(x) for x in rows["near"]])
    edges = np.zeros((counts.sum(), 8), np.uint8)
    edges[:, :7] = np.frombuffer(b"".join(rows["edges"]), np.uint8).reshape(-1, 7)
    edges = edges.view(np.uint64).ravel()
    order = np.argsort(edges)
    same = np.flatnonzero(edges[order[1:]] == edges[order[:-1]])
    repeated = np.zeros(len(edges), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    out: dict[str, list] = {"bucket": [], "slice": [], "edges": [], "near": [], "far": []}
    for i, (begin, end) in enumerate(zip(np.cumsum(counts) - counts, np.cumsum(counts))):
        again = repeated[begin:end]
        if again.any():
            near, far = _gaps(_positions(rows["near"][i], rows["far"][i])[again], np.array([again.sum()]))
            for name, value in zip(out, (0, rows["slice"][i], b"", near.tobytes(), far.tobytes())):
                out[name].append(value)
    return pa.table(out, schema=table.schema)


def _compact(table: pa.Table) -> pa.Table:
    """Of one slice: its documents' repeated edges, joined to paths."""
    rows = table.to_pydict()
    documents = next(i for i, bucket in enumerate(rows["bucket"]) if bucket < 0)
    ids, first = np.frombuffer(rows["edges"][documents], np.int64), np.frombuffer(rows["near"][documents], np.int64)
    answers = [_positions(rows["near"][i], rows["far"][i]) for i in range(len(table)) if i != documents]
    at = np.sort(np.concatenate([np.frombuffer(rows["far"][documents], np.int32).astype(np.int64), *answers]))
    owner = np.searchsorted(first, at, side="right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(owner) != 0)
    begins = np.flatnonzero(new)
    return pa.table(
        {
            "row_id": ids[owner[begins]],
            "start": at[begins] - first[owner[begins]],
            "n_words": np.diff(begins, append=len(at)) + EDGE_WORDS - 1,
        }
    )


def repeated_passages(rows: DataFrame) -> DataFrame:
    """Paths of repeated edges in ``rows(row_id, text)``.

    Returns ``row_id``, ``start`` (number of the passage's first word, from
    0) and ``n_words`` (35 or more).
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (6 * EDGES_PER_BUCKET) + 1
    packed = rows.mapInArrow(_edge_rows(buckets), _PACKED)
    counted = packed.groupBy("bucket").applyInArrow(_count_edges, _PACKED)
    return counted.groupBy("slice").applyInArrow(_compact, "row_id long, start long, n_words long")


def _kept_texts(texts: pa.Array, passages: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, words its passages cover, and the others joined by single spaces."""
    words = split_words(texts)
    n_words = len(words.start)
    found = passages.flatten()
    owner = np.repeat(np.arange(len(texts)), passages.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    begin = words.first[owner] + found.field("start").to_numpy()
    cover = np.zeros(n_words + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + found.field("n_words").to_numpy(), -1)
    keep = np.cumsum(cover[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(keep)])[words.first]
    start, end = words.start[keep], words.end[keep]
    # A kept word takes the byte after it along as its space, but for a text's last one.
    spaced = np.ones(len(start), bool)
    spaced[before[1:][np.diff(before) > 0] - 1] = False
    data = words.data.copy()
    data[end[spaced]] = 32
    sizes = end - start + spaced
    if len(start):
        step = np.ones(sizes.sum(), np.int64)
        step[np.cumsum(sizes)[:-1]] = start[1:] - (start[:-1] + sizes[:-1]) + 1
        step[0] = start[0]
        data = data[np.cumsum(step)]
    else:
        data = data[:0]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[before].astype(np.int32)
    kept = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.counts, words.counts - np.diff(before), kept


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (kept words, one space between).

    A word goes when any 35 consecutive words over it also start anywhere
    else in ``docs(doc_id, text, ...)``, the same document included; repeats
    are judged on the given texts.  A null text has no words and an empty
    ``kept_text``.  Repeated rows count as copies of each other.  The three
    new columns replace input columns of the same names.
    """
    use_checkpoint_root(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    # The caller's columns travel in one struct, so their names can't clash with others on the way.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text", F.struct(*[c for c in own if c != "text"]).alias("others"))
    found = repeated_passages(rows.select("row_id", "text"))
    passages = found.groupBy("row_id").agg(F.collect_set(F.struct("start", "n_words")).alias("passages"))
    joined = rows.join(passages, "row_id", "left").select("text", "others", "passages")
    schema = T.StructType([joined.schema["text"], joined.schema["others"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, removed, kept = _kept_texts(part.column("text"), part.column("passages"))
            yield pa.RecordBatch.from_arrays([part.column("text"), part.column("others"), pa.array(counts), pa.array(removed), kept], schema.names)

    back = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in own]
    return joined.mapInArrow(strip, schema).select(*back, "n_words", "n_removed", "kept_text")


def strip_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of every document: words, words in repeated passages, and the SHA-256 of the text that is left."""
    stripped = remove_repeated_text(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their repeated passages; a text without repeats keeps its white space."""
    # Counts that the caller has under the same names stay the caller's.
    rows = docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))
    stripped = remove_repeated_text(rows)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return stripped.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])
