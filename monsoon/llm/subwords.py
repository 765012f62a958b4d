"""SentencePiece BPE with seeded merge-dropout, and lossless decoding.

Ordinary BPE cuts a word the same way every time.  Here each merge that comes
up is skipped with a given probability, so that a model sees a word in
several segmentations.  Which merges are skipped depends only on a keyed hash
of the seed, the document and the word's place in it: every occurrence is cut
on its own, and a run can be repeated exactly, on any executor.

Occurrences of a word that skip the same merges have the same pieces, so each
such case is segmented once for a slice of texts, all of them together: a
round takes every word's best merge, until none is left.  Words of over
``LONG_WORD`` characters take the same merges from a heap, one word at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.llm.words import Words, hash_words, mix, slices, text_bytes
from monsoon.sources.tables import read_table

SLICE_BYTES = 4 << 20
DROPOUT = 0.1
LONG_WORD = 64
_SPACE = 0x2581  # how pieces write a space
_NEVER = np.iinfo(np.int64).max
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A BPE vocabulary as arrays."""

    of_char: np.ndarray  # piece of each code point, -1 if there is none
    of_byte: np.ndarray
    pairs: np.ndarray  # left piece << 32 | right piece, sorted
    rank: np.ndarray
    merged: np.ndarray
    text: np.ndarray  # UTF-8 of all pieces in turn, with plain spaces
    text_end: np.ndarray

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and merged piece of each pair."""
        return dict(zip(self.pairs.tolist(), zip(self.rank.tolist(), self.merged.tolist())))


def load_pieces(model: bytes) -> Pieces:
    """Read a SentencePiece BPE model that has byte fallback and keeps texts as they are."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
    plain = {name: i for i, name in enumerate(names) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
    if any("\n" in name or chr(_SPACE) in name.lstrip(chr(_SPACE)) for name in plain):
        raise ValueError("pieces that go on after a space or line end are not supported")
    of_char = np.full(0x110000, -1, np.int32)
    for name, i in plain.items():
        if len(name) == 1:
            of_char[ord(name)] = i
    order = sorted(plain, key=lambda name: -source.get_score(plain[name]))
    merges = [
        (plain[name[:cut]] << 32 | plain[name[cut:]], rank, plain[name])
        for rank, name in enumerate(order) for cut in range(1, len(name)) if name[:cut] in plain and name[cut:] in plain
    ]
    pairs, rank, merged = (np.array(x, np.int64) for x in zip(*sorted(merges)))
    texts = [bytes([int(name[3:5], 16)]) if source.is_byte(i) else name.replace(chr(_SPACE), " ").encode() if name in plain else b"" for i, name in enumerate(names)]
    of_byte = np.array([source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
    return Pieces(of_char, of_byte, pairs, rank, merged, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` on, ``size`` many."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)


def made_before_skip(keys: np.ndarray, number: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many merges are made between a word's last skipped merge and the next, its skip ``number``."""
    if not dropout:
        return np.full(len(keys), 1 << 40)
    chance = ((mix(keys + np.asarray(number, np.uint64) * _GOLDEN) >> np.uint64(11)).astype(float) + 1) / 2**53
    return np.minimum(np.log(chance) / np.log1p(-dropout), 1 << 40).astype(np.int64)


def segment(pieces: Pieces, symbols: np.ndarray, owner: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of words (``owner`` numbers them in turn) -> pieces, their words, and how many merges came up in each word.

    A row of ``skips`` has the numbers of the merges that a word skips, in the order they come up.
    """
    n = len(symbols)
    symbols, owner = np.append(symbols, -1), np.append(owner, len(skips))
    place = np.arange(n + 1)
    # Neighbours of each symbol inside its word; n stands for none.
    after, before = np.append(place[1:], n), np.append(n, place[:-1])
    border = np.flatnonzero(owner[1:] != owner[:-1])
    after[border], before[border + 1] = n, n
    rank, merged = np.full(n + 1, _NEVER), np.zeros(n + 1, np.int64)
    came_up = np.zeros(len(skips), np.int64)

    def look_up(at: np.ndarray) -> None:
        """Put the merges of the symbols at ``at`` with their successors on the agenda."""
        left, right = symbols[at], symbols[after[at]]
        pair = left << 32 | right
        where = np.minimum(np.searchsorted(pieces.pairs, pair), len(pieces.pairs) - 1)
        known = (pieces.pairs[where] == pair) & (left >= 0) & (right >= 0)
        rank[at], merged[at] = np.where(known, pieces.rank[where], _NEVER), pieces.merged[where]

    look_up(place[:n])
    live = np.flatnonzero(rank != _NEVER)
    while len(live):
        word, own = owner[live], rank[live]
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.flatnonzero(own == np.repeat(np.minimum.reduceat(own, starts), np.diff(starts, append=len(live))))
        take = live[best[np.append(True, word[best][1:] != word[best][:-1])]]
        word = owner[take]
        skipped = (skips[word] == came_up[word][:, None]).any(1)
        came_up[word] += 1
        rank[take[skipped]] = _NEVER
        take = take[~skipped]
        gone = after[take]
        symbols[take] = merged[take]
        after[take] = after[gone]
        before[after[gone]] = take
        before[n], rank[gone], owner[gone] = n, _NEVER, -1
        changed = np.concatenate([take, before[take]])
        look_up(changed[changed < n])
        live = np.flatnonzero(rank != _NEVER)
    left = owner[:n] >= 0
    return symbols[:n][left], owner[:n][left], came_up


def segment_long(pieces: Pieces, symbols: list[int], skips: set[int]) -> list[int]:
    """The pieces that ``segment`` finds, for one word in a time that hardly grows faster than its length."""
    n, merges = len(symbols), pieces.merges
    symbols, after, before = [*symbols, -1], [*range(1, n + 1), n], [*range(-1, n)]
    agenda = [(found[0], at, pair, found[1]) for at in range(n - 1) if (found := merges.get(pair := symbols[at] << 32 | symbols[at + 1]))]
    heapify(agenda)
    came_up = 0
    while agenda:
        _, at, pair, merged = heappop(agenda)
        gone = after[at]
        if symbols[at] << 32 | symbols[gone] != pair:
            continue  # one of the two has been merged since
        came_up += 1
        if came_up - 1 in skips:
            continue
        symbols[at], symbols[gone] = merged, -1
        after[at] = after[gone]
        before[after[gone]] = at
        for left in (before[at], at):
            if left >= 0 and (found := merges.get(pair := symbols[left] << 32 | symbols[after[left]])):
                heappush(agenda, (found[0], left, pair, found[1]))
    out, at = [], 0
    while at < n:
        out.append(symbols[at])
        at = after[at]
    return out


def segment_words(pieces: Pieces, symbols: np.ndarray, first: np.ndarray, codes: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every occurrence of some words.

    Word w has the symbols ``first[w]`` to ``first[w + 1] - 1``; ``codes`` and
    ``keys`` hold each occurrence's word and hash key.  Returns the pieces of
    all cases, where each case's begin (and the end), and each occurrence's case.
    """
    size = np.diff(first)
    long = size > LONG_WORD
    case = np.empty(len(codes), np.int64)
    found, sizes, n_cases = [], [], 0
    # First no merge is skipped.  Occurrences whose next skip comes before their
    # word is done go on to a case of their word with one more skipped merge.
    word = np.flatnonzero(~long)
    skips = np.empty((len(word), 0), np.int64)
    rest = np.flatnonzero(~long[codes])
    group = np.searchsorted(word, codes[rest])
    skip = made_before_skip(keys[rest], 0, dropout)
    while len(rest):
        own, owner, came_up = segment(pieces, symbols[_runs(first[word], size[word])], np.repeat(np.arange(len(word)), size[word]), skips)
        found.append(own)
        sizes.append(np.bincount(owner, minlength=len(word)))
        case[rest] = n_cases + group
        n_cases += len(word)
        more = skip < came_up[group]
        rest, group, skip = rest[more], group[more], skip[more]
        # A word has fewer merges than three for each of its characters.
        group, distinct = pd.factorize(group * (3 * LONG_WORD) + skip)
        parent, last = np.divmod(distinct, 3 * LONG_WORD)
        word, skips = word[parent], np.column_stack([skips[parent], last])
        skip = skip + 1 + made_before_skip(keys[rest], skips.shape[1], dropout)
    seen: dict[int, int] = {}
    for at in np.flatnonzero(long[codes]).tolist():
        w = int(codes[at])
        if dropout or w not in seen:
            numbers = np.arange(3 * size[w] if dropout else 0)
            skipped = np.cumsum(made_before_skip(np.full(len(numbers), keys[at]), numbers, dropout) + 1) - 1
            own = segment_long(pieces, symbols[first[w] : first[w + 1]].tolist(), set(skipped[skipped < 3 * size[w]].tolist()))
            found.append(np.array(own, np.int64))
            sizes.append(np.array([len(own)]))
            seen[w] = n_cases
            n_cases += 1
        case[at] = seen[w]
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), case


def _spell_missing(pieces: Pieces, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by their bytes."""
    missing = np.flatnonzero(symbols < 0)
    if len(missing):
        code = (-1 - symbols[missing]).astype(np.uint32)
        raw = np.frombuffer(code.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        size = np.ones(len(symbols), np.int64)
        size[missing] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        byte = np.repeat(symbols < 0, size)
        symbols, first = np.repeat(symbols, size), np.concatenate([[0], np.cumsum(size)])[first]
        symbols[byte] = pieces.of_byte[raw]
    return symbols.astype(np.int32), first


def encode(pieces: Pieces, texts: pa.Array, variants: np.ndarray, seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in turn, and where each text's begin (and the end).  An empty text has none.

    Texts with equal ``variants`` skip the same merges.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    filled = pc.greater(pc.binary_length(texts), 0)
    spaced = pc.if_else(filled, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), texts)
    data, at = text_bytes(spaced)
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    # A word is a run of spaces and what follows up to the next; line ends stand alone.
    begins = np.ones(len(data), bool)
    begins[1:] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    begins[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(begins)
    words = Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, at))
    text = words.text_of_word()
    place = (np.arange(len(start)) - words.first[text]).astype(np.uint64)
    keys = mix(mix(variants.astype(np.uint64) + np.uint64(seed) * _GOLDEN)[text] + place)
    codes, distinct = pd.factorize(hash_words(words))
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    size = words.end[first] - words.start[first]
    raw = data[_runs(words.start[first], size)]
    lead = np.repeat(np.arange(len(first)), size)[raw & 0xC0 != 0x80]
    chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    symbols = np.where(chars == _SPACE, -1, pieces.of_char[np.where(chars == 32, _SPACE, chars)]).astype(np.int64)
    symbols = np.where(symbols < 0, -1 - chars.astype(np.int64), symbols)
    symbols, borders, case = segment_words(pieces, symbols, np.searchsorted(lead, np.arange(len(first) + 1)), codes, keys, dropout)
    symbols, borders = _spell_missing(pieces, symbols, borders)
    sizes = np.diff(borders)[case]
    return symbols[_runs(borders[:-1][case], sizes)], np.concatenate([[0], np.cumsum(sizes)])[words.first]


def decode(pieces: Pieces, ids: np.ndarray, first: np.ndarray) -> list[bytes]:
    """UTF-8 text of each run of ids."""
    end = pieces.text_end[ids]
    size = end - np.concatenate([[0], pieces.text_end])[ids]
    raw = pieces.text[_runs(end - size, size)].tobytes()
    at = np.concatenate([[0], np.cumsum(size)])[first].tolist()
    return [raw[a + 1 : b] for a, b in zip(at[:-1], at[1:])]


def encode_documents(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id``, ``n_tokens``, ``ids`` and ``restored`` (decoding gives the text back).

    Whole texts are encoded.  A null or empty text has no ids and counts as
    restored.  Skipped merges depend on the doc_id, and on the text in rows
    without one, so repeated rows get equal ids.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model))
    variant = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces.value
        for part in slices(batches, "text", SLICE_BYTES):
            ids, first = encode(own, part.column("text"), part.column("variant").to_numpy(), seed, dropout)
            raw, at = text_bytes(part.column("text"))
            raw, at = raw.tobytes(), at.tolist()
            restored = [text == raw[a:b] for text, a, b in zip(decode(own, ids, first), at[:-1], at[1:])]
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), lists, pa.array(restored)], ["doc_id", "n_tokens", "ids", "restored"])

    schema = T.StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("ids", T.ArrayType(T.IntegerType())).add("restored", "boolean")
    return docs.select("doc_id", "text", variant.alias("variant")).mapInArrow(run, schema)


def _default_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_subwords(spark: SparkSession, tables_dir: str, model: bytes | None = None) -> DataFrame:
    """Varied subword ids of every document; ``model`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    return encode_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), model or _default_model())


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Subword ids of the given documents."""
    return encode_documents(docs, _default_model())
