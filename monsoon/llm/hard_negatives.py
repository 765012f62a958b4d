"""Hard negatives for contrastive training, by exact integer scores.

A vector's components are scaled and rounded down to integers; the score of
two vectors is the integer inner product.  Matrix products in 32-bit floats
are fast but exact only for small numbers, so scores are computed in a
residue number system: one product for each of a few small primes, on
components modulo that prime, and the Chinese remainder theorem gives back
the exact signed score.

1. *Positives* of an anchor: its best rows of the same label.
2. *Negatives* for each positive: the best rows of other labels whose score
   lies between two shares of the positive's.  Rows that score higher are
   likely mislabelled, rows below are easy.

Anchors meet all rows in blocks of bounded size, one pair of blocks a task;
a task returns its best rows of each anchor only.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root

SCALE = 256
# Rows and anchors of one task, and anchors multiplied at once.
BLOCK_ROWS = 8_192
STRIP = 256
# Components multiplied before residues are reduced again.
WIDTH = 4_096
NONE = np.iinfo(np.int64).min


@cache
def moduli(width: int, bound: int) -> tuple[int, ...]:
    """The largest primes whose residues' products, ``width`` of them added, a
    32-bit float holds exactly; enough of them to tell all numbers from
    ``-bound`` to ``bound`` apart."""
    number, chosen, product = 2 * int((2**24 / max(width, 1)) ** 0.5), [], 1
    while product <= 2 * bound:
        if number < 3:
            raise ValueError("scores of this size need more primes than there are")
        if all(number % n for n in range(2, int(number**0.5) + 1)):
            chosen.append(number)
            product *= number
        number -= 1
    return tuple(chosen)


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-prime / 2`` to ``prime / 2``."""
    return values - prime * np.rint(values / prime)


def exact_scores(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """Inner products of the rows of two integer matrices, none beyond ``bound`` either way."""
    width = min(left.shape[1], WIDTH)
    scores, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in moduli(width, bound):
        a, b = (_centred(np.fmod(m, prime).astype(np.float32), prime) for m in (left, right))
        residue = np.zeros(scores.shape, np.float32)
        for start in range(0, left.shape[1], max(width, 1)):
            residue += _centred(a[:, start : start + width] @ b[:, start : start + width].T, prime)
        # One more digit of the score in the mixed base of the primes; centred digits carry the sign.
        digit = (residue.astype(np.int64) - scores) % prime * pow(product, -1, prime) % prime
        scores += (digit - prime * (digit > prime // 2)) * product
        product *= prime
    return scores


def best_columns(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` greatest scores of each row, the leftmost of equal ones; ``NONE`` never counts."""
    n = min(n, scores.shape[1])
    limit = np.partition(scores, scores.shape[1] - n, axis=1)[:, scores.shape[1] - n]
    row, column = np.nonzero((scores >= limit[:, None]) & (scores > NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[first], column[first]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    vectors = table.column("values").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], key: list[str], select, schema: str) -> DataFrame:
    """Apply ``select(anchors, rows)`` to every pair of a block of anchors and a block of rows of equal ``key``."""
    a, r = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name) for n, name in zip(blocks, ("a", "r")))
    each = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    # Both sides may come from the same rows; new names keep their columns apart.
    left = anchors.toDF(*anchors.columns).select("*", a).select("*", each(blocks[1], "r"))
    right = rows.select("*", r).select("*", each(blocks[0], "a"))
    return left.groupBy(*key, "a", "r").cogroup(right.groupBy(*key, "a", "r")).applyInArrow(select, schema)


def mine_hard_negatives(
    rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives from ``rows(vec_id, label, embedding)``.

    Anchors are the rows whose vec_id is divisible by ``every``.  Returns, for
    each anchor and each of its ``positives`` best other rows of its label, up
    to ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.  Equal scores are
    ordered by vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null
    or not finite, take no part.  Of rows with the same vec_id only the one
    with the smallest label and vector does.  Shorter vectors count as ending
    in zeros.  Other columns are ignored.  Scores must fit 62 bits.
    """
    use_checkpoint_root(rows.sparkSession)
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = (
        rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(usable)
        .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("values"))).alias("row")).select("vec_id", "row.*").checkpoint()
    )
    norm = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, anchor_count, width, top = vectors.agg(
        F.count(F.lit(1)), F.count_if(F.col("vec_id") % every == 0), F.max(F.size("values")), F.max(norm)
    ).first()
    width, bound = width or 0, int((top or 0) * 1.0001) + 1
    if bound > 1 << 62:
        raise ValueError("scores do not fit 62 bits")
    blocks = -(-anchor_count // BLOCK_ROWS) or 1, -(-count // BLOCK_ROWS) or 1

    def strips(anchors: pa.Table, others: pa.Table):
        others = others.sort_by("vec_id")
        ids, matrix = others.column("vec_id").to_numpy(), _matrix(others, width)
        for start in range(0, len(anchors) if len(others) else 0, STRIP):
            part = anchors.slice(start, STRIP)
            yield part, others, ids, exact_scores(_matrix(part, width), matrix, bound)

    def alike(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        for part, _, ids, scores in strips(anchors, others):
            own = part.column("vec_id").to_numpy()
            scores[own[:, None] == ids] = NONE
            at, column = best_columns(scores, positives)
            found.append(np.stack([own[at], ids[column], scores[at, column]], axis=1))
        return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "positive_score"])

    def unlike(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.empty((0, 5), np.int64)]
        for part, others, ids, scores in strips(anchors, others):
            own, against = part.column("vec_id").to_numpy(), part.column("positives").to_pylist()
            labels = others.column("label").to_numpy()
            scores[part.column("label").to_numpy()[:, None] == labels] = NONE
            for place in range(positives):
                has = np.array([n for n, p in enumerate(against) if len(p) > place], np.int64)
                if not len(has):
                    continue
                ids_p, score = (np.array([against[n][place][name] for n in has], np.int64) for name in ("positive_id", "positive_score"))
                # Whole bounds of the window, free of overflow.
                least, most = (np.array([f(int(s)) for s in score], np.int64)[:, None] for f in (lambda s: -(-low * s // 100), lambda s: high * s // 100))
                inside = scores[has]
                inside[(inside < least) | (inside > most)] = NONE
                at, column = best_columns(inside, negatives)
                found.append(np.stack([own[has[at]], ids_p[at], ids[column], score[at], inside[at, column]], axis=1))
        return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchors = vectors.filter(F.col("vec_id") % every == 0)
    near = _in_blocks(anchors, vectors, blocks, ["label"], alike, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = near.withColumn("place", place).filter(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    far = _in_blocks(
        anchors.join(chosen, "vec_id"), vectors, blocks, [], unlike,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return far.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
