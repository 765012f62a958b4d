"""Counts over whole texts that the document-quality operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.words import SPACED, hash_windows, hash_words, mix, slices, split_words, text_bytes

COUNTS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows that occur twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_upper",  # ASCII capitals
    "n_digits",
    "n_marks",  # characters of MARKS
)
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"

# Shares that don't depend on a text's length, by name, as SQL over the counts.
SHARES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "line_words": "ln(1 + n_words / greatest(n_lines, 1))",
    "log_words": "ln(1 + n_words)",
}

_LINES = np.ones(256, bool)
_LINES[10] = False


def _bytes_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_UPPER, _DIGITS = _bytes_of(bytes(range(65, 91))), _bytes_of(bytes(range(48, 58)))
_CHARACTER = ~_bytes_of(bytes(range(0x80, 0xC0))) & SPACED


def _per_owner(mark: np.ndarray, borders: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mark, dtype=np.int64)])[borders])


def _keyed(hashes: np.ndarray, owner: np.ndarray) -> pd.Series:
    return pd.Series(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text; a null text counts as empty."""
    data, at = text_bytes(texts)
    words = split_words(texts)
    hashes, owner = hash_words(words), words.text_of_word()
    windows, first_word = hash_windows(hashes, words.first, 3)
    again = first_word[_keyed(windows, owner[first_word]).duplicated(keep=False).to_numpy()]
    repeated = np.zeros(len(hashes), bool)
    for offset in range(3):
        repeated[again + offset] = True
    lines = split_words(texts, _LINES)
    inside = np.concatenate([[0], np.cumsum(SPACED[data], dtype=np.int64)])
    filled = inside[lines.end] > inside[lines.start]
    line_owner = lines.text_of_word()[filled]
    line_again = _keyed(hash_words(lines)[filled], line_owner).duplicated().to_numpy()
    n = len(texts)
    return {
        "n_words": words.counts,
        "word_chars": _per_owner(_CHARACTER[data], at),
        "n_symbols": _per_owner(_bytes_of(SYMBOLS)[data], at),
        "n_dup_lines": np.bincount(line_owner[line_again], minlength=n),
        "n_repeat_words": _per_owner(repeated, words.first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_distinct_words": _per_owner(~_keyed(hashes, owner).duplicated().to_numpy(), words.first),
        "n_upper": _per_owner(_UPPER[data], at),
        "n_digits": _per_owner(_DIGITS[data], at),
        "n_marks": _per_owner(_bytes_of(MARKS)[data], at),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, every count of ``COUNTS`` and every share of ``SHARES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = count_texts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, schema).select("*", *(F.expr(sql).alias(name) for name, sql in SHARES.items()))
