"""Repeated lines of a growing corpus, removed in a way that can be undone.

An index folder remembers which document holds which line.  Documents can be
added and removed at any time; a line is repeated as long as two documents
hold it, and then only the one with the smallest doc_id keeps it.  After a
removal the next holder has its line back, without reading any other text.

The folder holds, by version (one for each addition or removal):

* ``references``: line keys with the document that gained or lost them;
* ``counts``: for each line that a version touched, how many documents hold
  it and the smallest of them.  The newest row counts;
* ``filters``: cuckoo filters of the repeated lines, one for each shard of
  the key space.  Lines that a filter does not know, nearly all of them, need
  no look at the counts; the counts confirm every other line;
* ``versions``: the finished versions.  A version that failed on its way is
  written again by the next call.

A line's key is the line without white space at its ends and with A-Z
lower-cased, as a 128-bit hash.  Lines of fewer than ``LEAST_CHARS`` code
points are never removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.words import LOWER, SPACED, Words, hash_words, mix, slices, text_bytes
from monsoon.session import new_work_dir
from monsoon.sources.tables import read_table

LEAST_CHARS = 10
KEY = ("key_high", "key_low")
# A filter has BUCKETS x SLOTS places of 16 bits and begins about half full.
BUCKETS = 1 << 14
SLOTS = 4
SHARD_LINES = 32_000
# Copies of every filter and count, so that one very common line is looked up in many tasks.
SPREAD = 16
_OTHER_BYTES = np.random.default_rng(7).permutation(256).astype(np.uint8)
_CONTINUATION = np.arange(256) & 0xC0 == 0x80


class CuckooFilter:
    """A set of 64-bit keys in 16 bits each: never denies a key it holds, seldom claims another.

    A key may lie in either of two buckets, which its fingerprint maps to each
    other.  Keys can be deleted.  A full filter gets one more table of the same
    size, so that keys of equal fingerprint and buckets stay interchangeable.
    """

    def __init__(self, data: bytes | None = None):
        self.tables = [t.copy() for t in np.frombuffer(data or bytes(2 * BUCKETS * SLOTS), np.uint16).reshape(-1, BUCKETS, SLOTS)]

    def to_bytes(self) -> bytes:
        return np.stack(self.tables).tobytes()

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(keys >> np.uint64(48), 1).astype(np.uint16), (keys & np.uint64(BUCKETS - 1)).astype(np.int64)

    @staticmethod
    def _other(marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)

    @staticmethod
    def _one_per_bucket(buckets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(wanted)
        return at[np.unique(buckets[at], return_index=True)[1]]

    def add(self, keys: np.ndarray) -> None:
        """Insert distinct keys that the filter does not hold yet."""
        marks, buckets = self._places(keys)
        for turn in range(500):
            table = self.tables[-1]
            for slot in range(SLOTS):
                chosen = self._one_per_bucket(buckets, table[buckets, slot] == 0)
                table[buckets[chosen], slot] = marks[chosen]
                marks, buckets = np.delete(marks, chosen), np.delete(buckets, chosen)
            if not len(marks):
                return
            if turn % 2:
                # Both buckets are full: one key of each bucket takes another's place.
                pushing = self._one_per_bucket(buckets, np.ones(len(buckets), bool))
                slot = turn // 2 % SLOTS
                marks[pushing], table[buckets[pushing], slot] = table[buckets[pushing], slot], marks[pushing]
            buckets = self._other(marks, buckets)
            if turn % 100 == 99:
                self.tables.append(np.zeros((BUCKETS, SLOTS), np.uint16))
        raise RuntimeError("a cuckoo filter could not place its keys")

    def remove(self, keys: np.ndarray) -> None:
        """Delete keys that were inserted before."""
        marks, buckets = self._places(keys)
        for table in self.tables:
            for _ in range(2):
                for slot in range(SLOTS):
                    chosen = self._one_per_bucket(buckets, table[buckets, slot] == marks)
                    table[buckets[chosen], slot] = 0
                    marks, buckets = np.delete(marks, chosen), np.delete(buckets, chosen)
                buckets = self._other(marks, buckets)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            for own in (buckets, self._other(marks, buckets)):
                found |= (table[own] == marks[:, None]).any(axis=1)
        return found


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of the key of every line that is long enough, its text and its number in the text."""
    data, at = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    # A text begins its first line; every line break begins one more.
    starts = np.concatenate([at[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(at, breaks, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    ends = np.where(np.append(owner[1:] == owner[:-1], False), np.append(starts[1:], 0) - 1, at[owner + 1])
    solid = np.flatnonzero(SPACED[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = first < last
    first, last, owner, number = solid[first[full]], solid[last[full] - 1] + 1, owner[full], number[full]
    points = np.concatenate([[0], np.cumsum(~_CONTINUATION[data])])
    long = points[last] - points[first] >= LEAST_CHARS
    first, last = first[long], last[long]
    lower = LOWER[data]
    high, low = (hash_words(Words(d, first, last, first)).view(np.int64) for d in (lower, _OTHER_BYTES[lower]))
    return high, low, owner[long], number[long]


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, row_id, number, key_high, key_low`` of every line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            high, low, owner, number = line_keys(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), part.column("row_id").take(pa.array(owner)), pa.array(number), pa.array(high), pa.array(low)],
                ["doc_id", "row_id", "number", *KEY],
            )

    rows = docs.select("doc_id", "text", _row_id())
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_id long, number long, key_high long, key_low long")


def _row_id():
    return F.xxhash64("doc_id", "text").alias("row_id")


def _finished(spark: SparkSession, index: str) -> tuple[int, int] | None:
    """The newest finished version and the number of shards."""
    try:
        return tuple(spark.read.parquet(f"{index}/versions").orderBy(F.desc("version")).select("version", "shards").first())
    except AnalysisException:
        return None


def _read(spark: SparkSession, index: str, table: str, version: int) -> DataFrame:
    return spark.read.option("basePath", f"{index}/{table}").parquet(f"{index}/{table}").filter(F.col("version") <= version)


def _newest(rows: DataFrame, key: tuple[str, ...], *values: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "version").alias("_row")).select(*key, "_row.*")


def _shard(shards: int):
    return F.pmod("key_low", F.lit(shards)).cast("int")


def _update_filters(changes: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
    """``changes(key_high, key_low, repeated)`` put into the filters ``(shard, cells)`` of their shards."""

    def run(old: pa.Table, new: pa.Table) -> pa.Table:
        own = CuckooFilter(old.column("cells")[0].as_py() if len(old) else None)
        keys, repeated = new.column("key_high").to_numpy().view(np.uint64), new.column("repeated").to_numpy()
        own.remove(keys[~repeated])
        own.add(keys[repeated])
        shard = (old if len(old) else new).column("shard")[0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()), "cells": pa.array([own.to_bytes()], pa.binary())})

    schema = "shard int, cells binary"
    if filters is None:
        filters = changes.sparkSession.createDataFrame([], schema)
    keyed = changes.withColumn("shard", _shard(shards))
    touched = filters.join(keyed.select("shard").distinct(), "shard", "left_semi")
    return touched.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInArrow(run, schema)


def _advance(spark: SparkSession, index: str, references: DataFrame) -> None:
    """Write the next version from ``references(doc_id, key_high, key_low, held)``."""
    last = _finished(spark, index)
    version = last[0] + 1 if last else 0
    put = lambda rows, table: rows.write.mode("overwrite").parquet(f"{index}/{table}/version={version}")
    put(references, "references")
    everything = _read(spark, index, "references", version)
    if last:
        touched = everything.filter(F.col("version") == version).select(*KEY).distinct()
        everything = _newest(everything.join(touched, list(KEY), "left_semi"), (*KEY, "doc_id"), "held")
    counts = everything.groupBy(*KEY).agg(F.count_if("held").alias("documents"), F.min(F.when(F.col("held"), F.col("doc_id"))).alias("keeper"))
    # Lines of one document need a row only where an older one says otherwise.
    put(counts if last else counts.filter("documents > 1"), "counts")
    now = _read(spark, index, "counts", version).filter(F.col("version") == version).select(*KEY, (F.col("documents") > 1).alias("repeated"))
    if last:
        shards = last[1]
        before = _newest(_read(spark, index, "counts", version - 1), KEY, "documents").filter("documents > 1").select(*KEY, F.lit(True).alias("known"))
        changes = now.join(before, list(KEY), "left").filter(F.col("repeated") != F.coalesce("known", F.lit(False))).drop("known")
        filters = _newest(_read(spark, index, "filters", version - 1), ("shard",), "cells")
    else:
        changes, filters, shards = now, None, now.count() // SHARD_LINES + 1
    put(_update_filters(changes, filters, shards), "filters")
    put(spark.range(1).select(F.lit(shards).alias("shards")), "versions")


def add_documents(docs: DataFrame, index: str) -> None:
    """Enter the lines of ``docs(doc_id, text)`` into the folder ``index``, made if it is new.

    Null and empty texts have no lines.  Rows without a doc_id are left out,
    as nothing could remove them again.  Adding a document twice changes
    nothing; a second text under the same doc_id adds its lines.
    """
    lines = _lines(docs.filter("doc_id is not null"))
    _advance(docs.sparkSession, index, lines.select("doc_id", *KEY).distinct().withColumn("held", F.lit(True)))


def remove_documents(doc_ids: DataFrame, index: str) -> None:
    """Take all lines of the documents ``doc_ids(doc_id)`` out of the index; unknown ids change nothing."""
    spark = doc_ids.sparkSession
    last = _finished(spark, index)
    if last is None:
        return
    gone = doc_ids.select("doc_id").distinct()
    held = _newest(_read(spark, index, "references", last[0]).join(gone, "doc_id", "left_semi"), (*KEY, "doc_id"), "held").filter("held")
    _advance(spark, index, held.select("doc_id", *KEY, F.lit(False).alias("held")))


def _maybe_repeated(lines: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The lines that a filter claims to know.

    Each task reads its filter first and then its lines one batch after another,
    so it never holds a whole shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own = None, None
        for batch in batches:
            of = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.empty(0, np.int64)
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(of)]):
                part = batch.slice(a, b - a)
                if of[a] != shard:
                    shard, own = of[a], None
                if part.column("cells")[0].is_valid:
                    own, part = CuckooFilter(part.column("cells")[0].as_py()), part.slice(1)
                if own is not None and len(part):
                    yield part.filter(pa.array(own.holds(part.column("key_high").to_numpy().view(np.uint64)))).drop_columns(["cells", "shard"])

    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy")
    keyed = lines.withColumn("copy", F.pmod("row_id", F.lit(SPREAD)).cast("int")).withColumn("shard", _shard(shards))
    both = keyed.withColumn("cells", F.lit(None).cast("binary")).unionByName(filters.select("shard", "cells", spread), allowMissingColumns=True)
    # One number for each shard and copy, so that a run of rows has one filter.
    both = both.withColumn("shard", F.col("shard") * SPREAD + F.col("copy"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keyed.drop("shard").schema)
    return both.repartition("shard").sortWithinPartitions("shard", F.col("cells").isNull()).mapInArrow(run, schema)


def remove_repeated_lines(docs: DataFrame, index: str) -> DataFrame:
    """``docs(doc_id, text)`` without the lines that the index gives to another document.

    Returns one row per input row: ``doc_id``, ``text`` (the other lines,
    joined by line breaks), ``n_lines`` and ``n_dropped``.  A null text counts
    as one empty line.  Repeated rows have equal results.  A row without a
    doc_id keeps none of the repeated lines.  Other columns are ignored.
    """
    spark = docs.sparkSession
    last = _finished(spark, index)
    if last is None:
        raise ValueError(f"{index} holds no index of lines")
    version, shards = last
    filters = _newest(_read(spark, index, "filters", version), ("shard",), "cells")
    counts = _newest(_read(spark, index, "counts", version), KEY, "documents", "keeper").filter("documents > 1")
    spread = counts.select(*KEY, "keeper", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    known = _maybe_repeated(_lines(docs), filters, shards).join(spread, [*KEY, "copy"])
    dropped = known.filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("row_id").agg(F.collect_set("number").alias("dropped"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = pc.fill_null(part.column("text"), "")
            gone = part.column("dropped")
            kept, sizes = texts, pc.fill_null(pc.list_value_length(gone), 0)
            touched = np.flatnonzero(gone.is_valid())
            if len(touched):
                new = []
                for row in touched.tolist():
                    numbers = set(gone[row].as_py())
                    new.append("\n".join(line for n, line in enumerate(texts[row].as_py().split("\n")) if n not in numbers))
                kept = pc.replace_with_mask(texts, gone.is_valid(), pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), kept, pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1), sizes.cast(pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    joined = docs.select("doc_id", "text", _row_id()).join(dropped, "row_id", "left").drop("row_id")
    return joined.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long")


def distinct_line_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after line dedup over all documents: its lines, those dropped, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    index = new_work_dir(spark, "line-index")
    add_documents(docs, index)
    return remove_repeated_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
