"""Language of a text, by interpolated Kneser-Ney models over characters.

Each language gets a model of four-character sequences, learned from all its
texts.  Spark counts the sequences and computes the smoothed probabilities;
the result is one sorted array of sequences per language and length, which
grows with the distinct sequences of the corpus.  A text gets the language
with the lowest cross-entropy per character, and is marked as rejected when that is higher than nearly all
texts of the language reached in a part of the corpus, under a model that had
not counted that part.

Case, digits, punctuation and white space don't matter: letters are
lower-cased and everything else is a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.words import slices
from monsoon.session import use_checkpoint_root
from monsoon.sources.tables import read_table

ORDER = 4
SLICE_BYTES = 4 << 20
REJECT_SHARE = 0.001  # of known texts of a language, how many its rejection limit gives up
SHARPNESS = 20.0  # characters that count towards the score, as texts' characters aren't independent
UNKNOWN = "und"
_OTHER_LETTER = 0xFFFF


@cache
def _letters() -> np.ndarray:
    """Lower case of each 16-bit code point that is a letter; 32 for the others."""
    table = np.full(1 << 16, 32, np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 and ord(small) < 1 << 16 else code
    return table


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Four characters up to and with each character, as 64-bit numbers; where each text's begin (and the end); letters per text.

    A text is taken with three spaces before it and one after it.
    """
    texts = [text or "" for text in texts]
    codes = np.frombuffer(("   " + "    ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[np.minimum(codes, 0xFFFF)].astype(np.uint64)
    for code in np.unique(codes[codes > 0xFFFF]):
        chars[codes == code] = _OTHER_LETTER if chr(code).isalpha() else 32
    lengths = np.array([len(text) for text in texts], np.int64)
    owned = np.ones(len(chars) - 3, bool)
    ends = np.cumsum(lengths + 4)
    for gap in (1, 2, 3):
        owned[ends[:-1] - gap] = False
    grams = chars[3:] | chars[2:-1] << np.uint64(16) | chars[1:-2] << np.uint64(32) | chars[:-3] << np.uint64(48)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    letters = np.concatenate([[0], np.cumsum(chars[3:][owned] != 32)])
    return grams[owned], first, np.diff(letters[first])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        grams, first, _ = sequences(part.column("text").to_pylist())
        lang = pd.factorize(np.array(part.column("lang").to_pylist(), object))
        owner = np.repeat(lang[0], np.diff(first))
        for number, name in enumerate(lang[1]):
            codes, distinct = pd.factorize(grams[owner == number])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)), pa.array(np.bincount(codes, minlength=len(distinct)))], ["lang", "gram", "n"]
            )


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``counts(lang, gram, n)`` of four characters -> ``lang, length, kind, gram, value``.

    Kind ``p`` holds the log probability of a sequence's last character after
    the others, kind ``b`` the log weight that a context leaves to shorter ones.
    """
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].groupBy("lang", _suffix(order).alias("gram")).agg(F.count("*").alias("n"))
    shorter = levels[1].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("p")).withColumn("below", F.lit(0).cast("long"))
    out = None
    for order in range(1, ORDER + 1):
        own = levels[order].withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn("below", _suffix(order - 1) if order > 1 else F.lit(0).cast("long"))
        ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = own.groupBy("lang").agg(F.when((ones > 0) & (twos > 0), ones / (ones + 2 * twos)).otherwise(0.5).alias("d"))
        contexts = (
            own.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.count("*").alias("types"))
            .join(discount, "lang").withColumn("weight", F.col("d") * F.col("types") / F.col("total"))
        )
        seen = own.join(contexts, ["lang", "context"]).join(shorter, ["lang", "below"]).select(
            "lang", "gram", ((F.col("n") - F.col("d")) / F.col("total") + F.col("weight") * F.col("p")).alias("p")
        ).checkpoint()
        rows = seen.select("lang", F.lit(order).alias("length"), F.lit("p").alias("kind"), "gram", F.log("p").alias("value")).unionByName(
            contexts.select("lang", F.lit(order).alias("length"), F.lit("b").alias("kind"), F.col("context").alias("gram"), F.log("weight").alias("value"))
        )
        out = rows if out is None else out.unionByName(rows)
        shorter = seen.withColumnRenamed("gram", "below")
    return out


def collect_model(table: DataFrame) -> dict[str, dict[tuple[int, str], tuple[np.ndarray, np.ndarray]]]:
    """Language -> (length, kind) -> sorted sequences and their values."""
    rows = table.select("lang", "length", "kind", "gram", F.col("value").cast("float").alias("value")).toArrow().to_pandas()
    model: dict = {}
    for (lang, length, kind), own in rows.groupby(["lang", "length", "kind"], sort=True):
        grams = own["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        model.setdefault(lang, {})[length, kind] = (grams[order], own["value"].to_numpy(np.float32)[order])
    return model


def log_probabilities(model: dict, grams: np.ndarray) -> np.ndarray:
    """Of each four characters (row) in each language (column): log probability of the last one."""
    out = np.empty((len(grams), len(model)))
    wanted = {("p", k): grams & np.uint64((1 << 16 * k) - 1) for k in range(1, ORDER + 1)}
    wanted |= {("b", k): grams >> np.uint64(16) & np.uint64((1 << 16 * (k - 1)) - 1) for k in range(1, ORDER + 1)}
    for column, tables in enumerate(model.values()):
        # Unseen in every length: one over the number of characters, and one.
        value = np.full(len(grams), -np.log(len(tables[1, "p"][0]) + 1))
        for length in range(1, ORDER + 1):
            for kind in ("b", "p"):
                keys, values = tables[length, kind]
                at = np.minimum(np.searchsorted(keys, wanted[kind, length]), len(keys) - 1)
                found = keys[at] == wanted[kind, length]
                value = np.where(found, values[at] if kind == "p" else value + values[at], value)
        out[:, column] = value
    return out


def _score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> all columns but the text, ``lang_pred``, ``score`` and ``entropy``."""
    names = np.array([*model, UNKNOWN], object)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            grams, first, letters = sequences(part.column("text").to_pylist())
            best, score, entropy = np.full(len(part), len(names) - 1), np.zeros(len(part)), np.full(len(part), np.nan)
            if len(names) > 1:
                codes, distinct = pd.factorize(grams)
                table = log_probabilities(shared.value, distinct)
                mean = -np.column_stack([np.add.reduceat(table[codes, i], first[:-1]) for i in range(len(names) - 1)]) / np.diff(first)[:, None]
                known = letters > 0
                best[known] = mean.argmin(1)[known]
                entropy[known] = mean.min(1)[known]
                score[known] = (1 / np.exp(-SHARPNESS * (mean - mean.min(1)[:, None])).sum(1))[known]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy)], [*own, "lang_pred", "score", "entropy"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double, entropy double")


def identify_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Predict the language of ``docs(doc_id, text)`` after learning from ``known(doc_id, text, lang)``.

    Returns per row ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``entropy``
    (nats per character) and ``rejected`` (unlike nearly all texts of that
    language).  Null texts and texts without a letter are ``und`` with score
    0, and so is everything when ``known`` has no text with a language.  A
    tie goes to the first language in alphabetical order.
    """
    use_checkpoint_root(docs.sparkSession)
    known = known.select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(10)) == 0).alias("calibrates")).filter("lang is not null and text is not null")
    # Two models of each language in one pass: "+" learns from all its texts, "-" only from those that don't calibrate.
    counts = known.select("text", F.concat(F.when(F.col("calibrates"), "+").otherwise("-"), "lang").alias("lang")).mapInArrow(_count, "lang string, gram long, n long")
    signs = F.when(F.col("lang").startswith("-"), F.array(F.lit("-"), F.lit("+"))).otherwise(F.array(F.lit("+")))
    both = counts.select(F.explode(signs).alias("sign"), "lang", "gram", "n").select(F.concat("sign", F.expr("substring(lang, 2)")).alias("lang"), "gram", "n")
    models = collect_model(kneser_ney(both.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()))
    partial, model = ({name[1:]: own for name, own in models.items() if name[0] == sign} for sign in "-+")
    own = _score(known.filter("calibrates").select("text", "lang"), partial).filter("lang = lang_pred")
    limits = own.groupBy("lang_pred").agg(F.percentile_approx("entropy", 1 - REJECT_SHARE, 10_000).alias("limit"))
    return _score(docs.select("doc_id", "text"), model).join(limits, "lang_pred", "left").select(
        "doc_id", "lang_pred", "score", F.nanvl("entropy", F.lit(None)).alias("entropy"), F.coalesce(F.col("entropy") > F.col("limit"), F.lit(False)).alias("rejected")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(
        read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "documents", "doc_id", "text", "lang").filter(~held_out)
    )
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
