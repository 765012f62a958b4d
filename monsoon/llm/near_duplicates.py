"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard links.

A document is the set of its distinct five-word shingles (one shingle with
all words when it has fewer).  Two fixed permutations make every signature
coordinate: the first scatters the shingles over the 32-bit circle, the
second ranks them, and coordinate k ranks the circle turned by k places.

1. *Sketch*: one pass over the texts gives each row its set's id and band
   keys.  Equal sets are one node from here on, so a group of copies costs
   as much as one document.
2. *Families*: sets that share a band key are tied to the smallest set of
   that key; connected components of these ties are the families inside
   which every candidate pair lies.
3. *Links*: the sets of a family are compared exactly.  A family of more
   than ``BLOCK_SHINGLES`` shingles is split into blocks, and each pair of
   blocks is a task of its own.  A task reports a spanning forest of the
   links it confirmed, never all pairs.
4. *Groups*: connected components of the links.

With 28 bands of 6 coordinates, a pair at similarity 0.85 shares no band
with a probability of 2 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.words import hash_texts, hash_windows, hash_words, mix, slices, split_words
from monsoon.operators.components import connected_components
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 28
BAND_ROWS = 6
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in turn, and where each text's begin (and the end)."""
    words = split_words(texts, lower=True)
    hashes, first = hash_words(words), words.first
    shingles, at = hash_windows(hashes, first, SHINGLE_WORDS)
    owner = words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        owner = np.concatenate([owner, short])
        shingles = np.concatenate([shingles, hash_texts(hashes, first)[short]])
        order = np.argsort(owner, kind="stable")
        owner, shingles = owner[order], shingles[order]
    new = ~pd.Series(mix(shingles + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).duplicated().to_numpy()
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, whatever the order of its shingles."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of each set (sets must not be empty; ``starts`` has no end)."""
    circle = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), size), np.uint32)
    x, y = np.empty_like(circle), np.empty_like(circle)
    for k in range(size):
        np.add(circle, np.uint32(k), out=x)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=y)
        np.bitwise_xor(x, y, out=x)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        shingles, first = shingle_sets(part.column("text"))
        sizes = np.diff(first)
        full = sizes > 0
        keys = band_keys(signatures(shingles, first[:-1][full], BANDS * BAND_ROWS), BANDS, BAND_ROWS) if full.any() else np.empty((0, BANDS), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("row_id"),
                pa.array(sizes.astype(np.int64)),
                pa.array(set_ids(shingles, first), mask=~full),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)), pa.array(keys.ravel())),
            ],
            ["doc_id", "row_id", "n_shingles", "set_id", "bands"],
        )


def _links_between(texts: pa.Array, ids: np.ndarray, families: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of one family whose similarity reaches ``percent``."""
    shingles, first = shingle_sets(texts)
    sizes = np.diff(first)
    order = np.lexsort((sizes, families))
    codes = pd.factorize(shingles)[0]
    member = np.concatenate([codes[first[d] : first[d + 1]] for d in order])
    ids, families, sizes = ids[order], families[order], sizes[order]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    family_end = np.searchsorted(families, families, side="right")
    marked = np.zeros(codes.max() + 1, np.int64)
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for x in range(len(ids)):
        # Later sets are larger; beyond this size the similarity can't reach the limit.
        to = x + 1 + int(np.searchsorted(sizes[x + 1 : family_end[x]], sizes[x] * 100 // percent, side="right"))
        if to == x + 1:
            continue
        own = member[begin[x] : begin[x + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[member[begin[x + 1] : begin[to]]], begin[x + 1 : to] - begin[x + 1])
        marked[own] = 0
        for y in x + 1 + np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes[x + 1 : to] - shared)):
            a, b = top(x), top(int(y))
            if a != b:
                root[a] = b
                links.append((int(ids[x]), int(ids[y])))
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group rows of ``docs(doc_id, text)`` whose shingle sets are alike.

    Two rows are linked when 100 x intersection >= ``percent`` x union
    (at least 80; the bands are laid out for 85).  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest doc_id it
    can reach over links, its own included).

    A null, empty or blank text has an empty set, is linked with nothing and
    is its own component.  Repeated rows stay, each with the same result.
    Rows without a doc_id take part; a component of only such rows has a
    null id.  Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the bands find pairs from a similarity of 80 percent on")
    use_checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    sketch = rows.mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_id long, n_shingles long, set_id long, bands array<long>"
    ).checkpoint()
    sets = sketch.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_id").alias("row_id"), F.max("n_shingles").alias("n_shingles")
    )
    banded = sketch.filter("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    smallest = banded.groupBy("band").agg(F.min("set_id").alias("src"), F.max("set_id").alias("last")).filter("src < last")
    ties = banded.join(smallest, "band").filter("set_id != src").select("src", F.col("set_id").alias("dst")).distinct().checkpoint()
    families = connected_components(_ends(ties), ties)

    members = families.join(sets, F.col("id") == F.col("set_id")).select("row_id", "set_id", "component", "n_shingles").checkpoint()
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bins = -(-total // BLOCK_SHINGLES) * 4 + 1
    blocks = F.ceil(F.col("n") / BLOCK_SHINGLES).cast("long") + F.when(F.col("n") > BLOCK_SHINGLES, 1).otherwise(0)
    # Small families share bins; of a large one, every two blocks meet in a task.
    placed = (
        members.join(sizes.select("component", blocks.alias("blocks")), "component")
        .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks = 1 or own != other")
        .select(
            "row_id", "set_id", "component",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
            .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("task"),
        )
    )

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("set_id").to_numpy()
        once = np.unique(ids, return_index=True)[1]
        table = table.take(pa.array(once))
        links = _links_between(table.column("text").combine_chunks(), ids[once], table.column("component").to_numpy(), percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    links = placed.join(rows.select("row_id", "text"), "row_id").drop("row_id").groupBy("task").applyInArrow(confirm, "src long, dst long").checkpoint()
    linked = connected_components(_ends(links), links).withColumnRenamed("id", "set_id")
    smallest_doc = linked.join(sets, "set_id").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    groups = sets.join(linked.join(smallest_doc, "component"), "set_id", "left").select("set_id", F.coalesce("linked_id", "doc_id").alias("component_id"))
    return sketch.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id.

    Groups begin at 80 percent here, lower than :func:`near_duplicate_documents`
    reports them: a corpus is better off without doubtful copies.  Rows without
    a doc_id or whose text is empty stay; of repeated rows one stays.  Of texts
    that share a doc_id each is judged by itself.
    """
    row = lambda table: F.xxhash64(table["doc_id"], table["text"])
    # A text is named by its doc_id and itself; the doc_id still decides which one is smallest.
    name = F.when(docs["doc_id"].isNotNull(), F.struct(docs["doc_id"], row(docs).alias("row")))
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), percent)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id.row").alias("copy")).distinct()
    return docs.join(copies, row(docs) == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])
