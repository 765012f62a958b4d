"""Documents with unusual rule statistics, found by an isolation forest.

Random splits isolate an unusual document after few steps.  A forest is
grown from small random samples of rows, as the method wants it; a
document's anomaly is 2 ** (-mean path length / expected length), from 0 to
1.  Labelled rows set the threshold above which a document is rejected.
Fixed base rules (too short, too repetitive) reject on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.llm.statistics import text_statistics
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table

TREES = 200
TREE_ROWS = 256
SAMPLE_ROWS = 20_000  # labelled rows, at most, that grow the forest
CLEAN_LOSS = 0.005  # share of good labelled rows that the threshold may reject
FEATURES = ["word_length", "symbol_share", "upper_share", "mark_share"]
BASE_RULES = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree of ``n`` rows ends."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


def grow_forest(rows: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Random trees as complete binary trees: split feature and value per inner node, path length per leaf."""
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(TREE_ROWS)))
    feature = np.zeros((TREES, 2**depth - 1), np.int64)
    value = np.full((TREES, 2**depth - 1), np.inf)
    length = np.zeros((TREES, 2**depth))

    def split(tree: int, node: int, level: int, own: np.ndarray) -> None:
        low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(rows.shape[1]),) * 2
        open_features = np.flatnonzero(high > low)
        if level == depth or not len(open_features):
            leaf = (node + 1 << depth - level) - 2**depth
            length[tree, leaf : leaf + 2 ** (depth - level)] = level + expected_path(len(own))
            return
        f = rng.choice(open_features)
        feature[tree, node], value[tree, node] = f, rng.uniform(low[f], high[f])
        left = own[:, f] < value[tree, node]
        split(tree, 2 * node + 1, level + 1, own[left])
        split(tree, 2 * node + 2, level + 1, own[~left])

    for tree in range(TREES):
        split(tree, 0, 0, rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)])
    return {"feature": feature, "value": value, "length": length, "expected": expected_path(min(TREE_ROWS, len(rows)))}


def anomaly(forest: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; about 0.5 and less is ordinary."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    inner = forest["feature"].shape[1]
    for feature, value, length in zip(forest["feature"], forest["value"], forest["length"]):
        node = np.zeros(len(rows), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (rows[every, feature[node]] >= value[node])
        total += length[node - inner]
    return 2.0 ** (-total / len(forest["length"]) / max(float(forest["expected"]), 1e-9))


def _with_anomaly(rows: DataFrame, forest: dict[str, np.ndarray] | None) -> DataFrame:
    names = [*rows.columns, "anomaly"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly(forest, own) if forest else np.zeros(len(own)))], names)

    return rows.mapInArrow(score, T.StructType([*rows.schema, T.StructField("anomaly", T.DoubleType())]))


def rule_anomalies(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> statistics, ``base_failed``, ``anomaly`` and ``kept`` of each row.

    ``labels(doc_id, quality)`` marks good rows with 1 and bad ones with 0.
    The forest comes from at most ``SAMPLE_ROWS`` labelled rows that pass the
    base rules, chosen by a hash of their id.  The threshold is the lowest that
    rejects at most ``CLEAN_LOSS`` of all good ones (to a millionth of them).  Without good labelled
    rows only the base rules reject.  A null text counts as empty and fails
    the base rules; repeated rows stay and get equal results.
    """
    use_checkpoint_root(docs.sparkSession)
    counts = text_statistics(docs).checkpoint()
    marked = labels.select("doc_id", "quality").dropna().distinct()
    labelled = counts.filter(f"not ({BASE_RULES})").join(marked, "doc_id")
    rows = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *FEATURES).limit(SAMPLE_ROWS).select(*FEATURES).toPandas().to_numpy(float)
    forest = grow_forest(rows) if len(rows) else None
    good = _with_anomaly(labelled.filter("quality = 1").select(*FEATURES), forest)
    limit = good.agg(F.percentile_approx("anomaly", 1 - CLEAN_LOSS, 1_000_000)).first()[0]
    if limit is None:
        forest, limit = None, 1.0
    return _with_anomaly(counts, forest).withColumn("base_failed", F.expr(BASE_RULES)).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    scored = rule_anomalies(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "labels", "doc_id", "quality"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
