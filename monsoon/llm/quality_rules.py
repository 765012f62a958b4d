"""Document quality from a sparse ensemble of readable rules.

A random forest of shallow trees over text statistics supplies the rules:
every path from a root is a conjunction such as ``symbol_share > 0.05 and
word_length <= 6``.  A logistic regression with a lasso penalty keeps a few
of them, and what it keeps is compiled to one Spark SQL expression, which
scores documents without a model object or Python.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.statistics import SHARES, text_statistics
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table

TREES = 20
DEPTH = 3
LASSO = 0.001
ACCEPT = 0.7
ROWS_PER_TASK = 100_000  # labelled rows; the fits pass over them some hundred times
FEATURES = list(SHARES)


def tree_rules(model) -> list[str]:
    """Every path of every tree, from the root to any node below it, as a SQL condition."""
    rules = set()

    def walk(node, path: tuple[str, ...]) -> None:
        if path:
            rules.add(" and ".join(sorted(set(path))))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, value = FEATURES[split.featureIndex()], repr(split.threshold())
            walk(node.leftChild(), (*path, f"{name} <= {value}D"))
            walk(node.rightChild(), (*path, f"{name} > {value}D"))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return sorted(rules)


def fit_rules(marked: DataFrame) -> tuple[float, dict[str, float]]:
    """``marked(label, shares...)`` -> intercept and weight of each rule that the lasso kept.

    Without rows of both labels there is nothing to tell apart: no rules, and
    an intercept that scores the only label seen (or 0.5 without any).
    """
    counts = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (0.0 if not counts else 4.0 if 1.0 in counts else -4.0), {}
    marked = marked.coalesce(sum(counts.values()) // ROWS_PER_TASK + 1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(marked).select("label", "features", *FEATURES)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=11).fit(rows)
    rules = tree_rules(forest)
    if not rules:
        return 0.0, {}
    held = marked.select("label", *(F.expr(f"double({rule})").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(held)
    return float(model.intercept), {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w}


def compile_rules(intercept: float, weights: dict[str, float]) -> Column:
    """The fitted ensemble as a column: the probability of label 1."""
    terms = [f"{intercept!r}D", *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in weights.items())]
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, ``score`` (0 to 1, higher for better), ``predicted`` (1 from 0.7 on).

    ``labels(doc_id, quality)`` are the rows to learn from, 1 for good and 0
    for bad; rows with a null are left out.  A null text is scored as an
    empty one.  Repeated rows stay and get equal scores.
    """
    use_checkpoint_root(docs.sparkSession)
    counts = text_statistics(docs).checkpoint()
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().distinct()
    marked = counts.join(known, "doc_id").select("label", *FEATURES).checkpoint()
    score = compile_rules(*fit_rules(marked))
    return counts.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out of the fit."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").filter(_fold() != 2)
    scored = score_quality(read_table(spark, tables_dir, "documents", "doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(_fold() == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality is accepted; rows without a doc_id are judged alike."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").filter(_fold() != 2)
    row = F.xxhash64(docs["doc_id"], docs["text"])
    ids = docs.select(row.alias("doc_id"), "text")
    known = docs.select("doc_id", row.alias("row")).join(labels, "doc_id").select(F.col("row").alias("doc_id"), "quality")
    bad = score_quality(ids, known).filter("predicted = 0").select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, row == bad["bad"], "left_anti")
