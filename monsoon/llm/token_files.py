"""Token-id files compressed by Re-Pair grammars, one grammar per shard.

A dataset is a Parquet folder with one row per shard of about
``SHARD_BYTES`` of text.  Documents lie in ascending doc_id order.  A shard's
frequent pairs of ids are replaced by new symbols, again and again; it stores
the pair behind each new symbol, how many ids that symbol expands to, and
the shortened sequence.  No pair crosses the end of a document, so one
document can be decoded without the others.

Columns: ``part`` and ``number`` (order of the shards), ``n_tokens``,
``vocabulary`` (symbols from here on are pairs), ``doc_ids``, ``doc_symbols``
and ``doc_tokens`` (where each document ends), ``left``, ``right`` and
``expansion`` (32-bit), ``symbols`` (16-bit while they fit, else 32-bit).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.llm.words import hash_words, slices, split_words
from monsoon.session import new_work_dir
from monsoon.sources.tables import read_table

SHARD_BYTES = 4 << 20
END_ID = 1
ROUNDS = 10
RULES = 16_128  # with a vocabulary of 49,408 ids, all symbols fit 16 bits
LEAST_COUNT = 4
REMEMBERED_WORDS = 3_000_000


class WordEncoder:
    """Ids of white-space separated words; a worker encodes each distinct word once.

    Only for tokenizers that drop white space, where a text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.parts: list[np.ndarray] = []
        self.stored = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``END_ID`` after each text, and where each text ends."""
        words = split_words(texts)
        codes, distinct = pd.factorize(hash_words(words))
        # In order, they are found in the stored keys several times faster.
        order = np.argsort(distinct)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        codes, distinct = rank[codes], distinct[order]
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        if not known.all():
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = words.data.tobytes()
            new = first[~known]
            encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(words.start[new].tolist(), words.end[new].tolist())], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            size = np.array([len(i) for i in ids], np.int64)
            self.parts = [np.concatenate([*self.parts, np.array([i for own in ids for i in own], np.uint32)])]
            keys = np.concatenate([self.keys, distinct[~known]])
            order = np.argsort(keys, kind="stable")
            self.begin = np.concatenate([self.begin, self.stored + np.cumsum(size) - size])[order]
            self.size = np.concatenate([self.size, size])[order]
            self.keys, self.stored = keys[order], self.stored + int(size.sum())
            at = np.searchsorted(self.keys, distinct)
        # Each text's end is one more word with a single id.
        flat = np.append(self.parts[0] if self.parts else np.empty(0, np.uint32), np.uint32(END_ID))
        begin = np.insert(self.begin[at][codes], words.first[1:], len(flat) - 1)
        size = np.insert(self.size[at][codes], words.first[1:], 1)
        ends = np.cumsum(size)
        step = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)
        return flat[step], ends[words.first[1:] + np.arange(len(texts))]


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs met ``LEAST_COUNT`` times or more, in order, and how often."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
    counts = np.diff(starts, append=len(ordered))
    frequent = counts >= LEAST_COUNT
    return ordered[starts[frequent]], counts[frequent]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> dict[str, np.ndarray]:
    """Replace frequent pairs by new symbols, most frequent first, in up to ``ROUNDS`` rounds.

    Pairs are counted once; each round then corrects the counts of the pairs
    beside its replacements only.
    """
    narrow = vocabulary + RULES <= 1 << 16
    symbols = ids.astype(np.uint32)
    closed = np.zeros(len(symbols), bool)
    closed[ends - 1] = True

    def in_pairs() -> np.ndarray:
        if narrow:
            return (symbols[:-1] << np.uint32(16)) | symbols[1:]
        return (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]

    pair = in_pairs()
    known, counts = _counted(pair[~closed[:-1]])
    pairs: list[np.ndarray] = []
    n_rules = 0
    for _ in range(ROUNDS):
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[: min(RULES // ROUNDS, RULES - n_rules)]])
        if not len(frequent):
            break
        chosen, weight = known[frequent], counts[frequent]
        # A small table of pair hashes rules out most places before the search.
        slot = lambda x: (x * x.dtype.type(0x9E3779B1)) >> x.dtype.type(x.dtype.itemsize * 8 - 16)
        listed = np.zeros(1 << 16, bool)
        listed[slot(chosen)] = True
        places = np.flatnonzero(listed[slot(pair)])
        places = places[~closed[places]]
        rule = np.minimum(np.searchsorted(chosen, pair[places]), len(chosen) - 1)
        same = chosen[rule] == pair[places]
        places, rule = places[same], rule[same]
        # Of overlapping places the more frequent pair wins, then the earlier one.
        strength = np.zeros(len(symbols) + 1, np.int32)
        order = np.argsort(np.argsort(weight, kind="stable"), kind="stable").astype(np.int32) + 1
        own = order[rule]
        strength[places + 1] = own
        wins = (own > strength[places]) & (own >= strength[np.minimum(places + 2, len(symbols))])
        places, rule = places[wins], rule[wins]
        # The replaced pair goes, and so do the pairs it had with its neighbours.
        beside = np.zeros(len(pair) + 2, bool)
        for step in range(3):
            beside[places + step] = True
        gone = np.sort(pair[beside[1:-1] & ~closed[:-1]])
        counts = counts - (np.searchsorted(gone, known, side="right") - np.searchsorted(gone, known))
        symbols[places] = vocabulary + n_rules + rule
        closed[places] = closed[places + 1]
        stays = np.ones(len(symbols), bool)
        stays[places + 1] = False
        new = places - np.arange(len(places))
        symbols, closed = symbols[stays], closed[stays]
        pairs.append(chosen)
        n_rules += len(chosen)
        if len(symbols) < 2:
            break
        pair = in_pairs()
        # Only pairs with a new symbol can have become more frequent.
        beside = np.zeros(len(pair) + 2, bool)
        beside[new] = beside[new + 1] = True
        more, more_counts = _counted(pair[beside[1:-1] & ~closed[:-1]])
        left = counts >= LEAST_COUNT
        known, counts = np.concatenate([known[left], more]), np.concatenate([counts[left], more_counts])
        order = np.argsort(known, kind="stable")
        known, counts = known[order], counts[order]
    pair = np.concatenate(pairs) if pairs else np.empty(0, np.uint64)
    bits = 16 if narrow else 32
    left, right = (pair >> pair.dtype.type(bits)).astype(np.uint32), (pair & pair.dtype.type((1 << bits) - 1)).astype(np.uint32)
    expansion = np.ones(vocabulary + n_rules, np.uint32)
    done = vocabulary
    for own in pairs:
        here = slice(done - vocabulary, done - vocabulary + len(own))
        expansion[done : done + len(own)] = expansion[left[here]] + expansion[right[here]]
        done += len(own)
    return {
        "left": left,
        "right": right,
        "expansion": expansion[vocabulary:],
        "symbols": symbols.astype(np.uint16) if narrow else symbols,
        "doc_symbols": np.flatnonzero(closed) + 1,
    }


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids behind any run of a shard's symbols."""
    symbols = symbols.astype(np.uint32)
    # First the ids behind every new symbol, one after another.
    flat, owner = np.arange(vocabulary, vocabulary + len(left), dtype=np.uint32), np.arange(len(left))
    while len(flat) and flat.max() >= vocabulary:
        pair = flat >= vocabulary
        ends = np.cumsum(pair + 1)
        longer = np.empty(ends[-1], np.uint32)
        longer[ends[~pair] - 1] = flat[~pair]
        rule = flat[pair] - np.uint32(vocabulary)
        longer[ends[pair] - 2], longer[ends[pair] - 1] = left[rule], right[rule]
        flat, owner = longer, np.repeat(owner, pair + 1)
    sizes = np.bincount(owner, minlength=len(left))
    begins = np.cumsum(sizes) - sizes
    new = symbols >= vocabulary
    rule = symbols[new] - np.uint32(vocabulary)
    lengths = np.ones(len(symbols), np.int64)
    lengths[new] = sizes[rule]
    plain = np.cumsum(lengths)[~new] - 1
    out = np.empty(lengths.sum(), np.uint32)
    out[plain] = symbols[~new]
    rest = np.ones(len(out), bool)
    rest[plain] = False
    ends = np.cumsum(lengths[new])
    out[rest] = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[rule] - (ends - lengths[new]), lengths[new])]
    return out


_ARRAYS = {"doc_symbols": np.int64, "doc_tokens": np.int64, "left": np.uint32, "right": np.uint32, "expansion": np.uint32}


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode whole texts of ``docs(doc_id, text)`` and write them to the new folder ``path``.

    A null text counts as empty and has just its end id.  Rows without a
    doc_id come first; rows of equal doc_id lie in the order of their texts.
    """
    spark = docs.sparkSession
    text = spark.sparkContext.broadcast(tokenizer_json)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(text.value), TaskContext.get().partitionId()
        for number, own in enumerate(slices(batches, "text", SHARD_BYTES)):
            ids, ends = encoder.encode(own.column("text"))
            packed = compress(ids, ends, encoder.vocabulary) | {"doc_tokens": ends}
            doc_ids = own.column("doc_id")
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "number": pa.array([number], pa.int32()),
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "vocabulary": pa.array([encoder.vocabulary], pa.int32()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                    **{name: pa.array([packed[name].astype(kind).tobytes()]) for name, kind in _ARRAYS.items()},
                    "symbols": pa.array([packed["symbols"].tobytes()]),
                }
            )

    schema = f"part int, number int, n_tokens long, vocabulary int, doc_ids array<{kind}>, " + ", ".join(f"{c} binary" for c in [*_ARRAYS, "symbols"])
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: ``doc_id``, ``start`` (ids before the document), ``ids`` (as 32-bit binary)."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                arrays = {name: np.frombuffer(one[name].as_py(), kind) for name, kind in _ARRAYS.items()}
                vocabulary, raw = one["vocabulary"].as_py(), one["symbols"].as_py()
                symbols = np.frombuffer(raw, np.uint16 if vocabulary + RULES <= 1 << 16 else np.uint32)
                ids = expand(symbols, arrays["left"], arrays["right"], vocabulary).astype("<u4")
                n = len(arrays["doc_tokens"])
                offsets = np.concatenate([[0], arrays["doc_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        one["doc_ids"].values,
                        pa.array(offsets[:-1] + one["before"].as_py()),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "ids"],
                )

    # Ids before each shard: those of earlier parts, and of earlier shards of its part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    order = Window.partitionBy("part").orderBy("number")
    before = shards.select("part", "number", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("within")).join(parts, "part")
    placed = shards.join(before.select("part", "number", (F.col("earlier") + F.col("within")).alias("before")), ["part", "number"])
    return placed.mapInArrow(run, f"doc_id {kind}, start long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read them back: place, number and checksum of each document's ids.

    ``tokenizer`` is the tokenizer's file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_json, path)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
