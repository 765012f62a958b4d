"""Text operators against brute force, exact round trips and odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from monsoon.llm import anomalies, subwords, token_files
from monsoon.llm.decontamination import find_benchmark_passages
from monsoon.llm.language import collect_model, identify_languages, log_probabilities
from monsoon.llm.near_duplicates import near_duplicates
from monsoon.llm.page_text import extract_page_text, page_blocks
from monsoon.llm.quality_rules import score_quality
from monsoon.llm.anomalies import rule_anomalies
from monsoon.llm.quotations import link_quotations
from monsoon.llm.repeated_text import EDGE_WORDS, remove_repeated_text

DOCS = "doc_id long, text string, n_words string"


def sample_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    shared = " ".join(word() for _ in range(50))
    base = [word() for _ in range(200)]
    texts: list[str | None] = [None, "", "  \n ", "Short one", "short ONE", "é ü\tñ"]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randrange(8)):
            near[rng.randrange(200)] = word()
        texts.append(" ".join(near))
    texts += [" ".join(word() for _ in range(60)) + "\n" + shared + "  " + word() for _ in range(4)]
    return texts + [texts[7], "x " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = sample_texts()
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[8], "clash"), (3, texts[3], None)], DOCS)


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def words(text: str) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text)


def test_near_duplicates_equal_all_pairs(docs):
    rows = rows_of(docs)
    sets = []
    for _, text in rows:
        own = words(text.lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == expected


def test_repeated_passages_equal_window_counts(docs):
    rows = rows_of(docs)
    windows = Counter(tuple(w[i : i + EDGE_WORDS]) for _, t in rows for w in [words(t)] for i in range(len(w) - EDGE_WORDS + 1))
    expected = Counter()
    for doc_id, text in rows:
        own = words(text)
        keep = [True] * len(own)
        for i in range(len(own) - EDGE_WORDS + 1):
            if windows[tuple(own[i : i + EDGE_WORDS])] > 1:
                keep[i : i + EDGE_WORDS] = [False] * EDGE_WORDS
        expected[doc_id, len(own), len(own) - sum(keep), " ".join(w for w, k in zip(own, keep) if k)] += 1
    got = remove_repeated_text(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(tuple(r) for r in got) == expected


def test_benchmark_passages_point_into_the_original(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    text = "Ünrelated start. ONE two three; four five six seven eight nine ten and more"
    docs = spark.createDataFrame([(1, text), (2, "one two three"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "...")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found[1]["items"] == ["7"] and found[1]["n_hit"] == 10
    (passage,) = found[1]["passages"]
    assert text[passage["start"] : passage["end"]] == "ONE two three; four five six seven eight nine ten"
    assert found[2]["n_hit"] == found[3]["n_hit"] == 0


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int")
    known = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (near_duplicates(docs), remove_repeated_text(docs), score_quality(docs, labels), rule_anomalies(docs, labels), identify_languages(docs, known)):
        assert result.collect() == []


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    known = [(i, make(["the", "ing", "sh"]), "en") if i % 2 else (i, make(["ich", "ung", "ß"]), "de") for i in range(60)]
    docs = [(1, make(["the", "ing", "sh"])), (2, make(["ich", "ung", "ß"]).upper()), (3, None), (4, "123 !")]
    found = identify_languages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_language_model_keeps_every_sequence_apart(spark):
    # Enough made-up sequences to fill most of a table of 2**22 places.
    seen = spark.range(1, 3_000_001).selectExpr("'aa' lang", "4 length", "'p' kind", "id * 65536 + 97 gram", "0D value")
    shorter = spark.sql("select 'aa' lang, length, kind, 97L gram, -1D value from values (1, 'p'), (1, 'b'), (2, 'p'), (2, 'b'), (3, 'p'), (3, 'b'), (4, 'b') t(length, kind)")
    model = collect_model(seen.unionByName(shorter))
    unseen = np.arange(1, 100_001, dtype=np.uint64) << np.uint64(16) | np.uint64(98)
    assert (log_probabilities(model, unseen) < 0).all()


def test_a_language_of_one_repeated_text_is_learned(spark):
    # Made-up texts; about one in ten is set aside to calibrate, whatever its number of copies.
    rng = random.Random(4)
    texts = ["".join(rng.choice(letters) for _ in range(60)) for letters in (chr(a) + chr(a + 1) + chr(a + 2) for a in range(0x4E00, 0x4E00 + 120, 3))]
    rows = [(i, text, f"l{i:02}") for i, text in enumerate(texts) for _ in range(3)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r["doc_id"], r["lang_pred"]) for r in identify_languages(known, known).collect()} == {(i, lang) for i, _, lang in rows}


def test_anomaly_threshold_covers_all_good_rows(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "SAMPLE_ROWS", 40)
    rng = random.Random(6)
    word = lambda share: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 12))) + ("," if rng.random() < share else " X" if rng.random() < share else "")
    rows = [(i, " ".join(word(share) for _ in range(60)), 1) for i in range(1000) for share in [rng.random() / 3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    verdicts = rule_anomalies(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).collect()
    assert 0 < sum(not r["kept"] for r in verdicts) <= anomalies.CLEAN_LOSS * len(rows)


def test_page_blocks_and_site_template(spark):
    page = "<nav>Menu</nav><script>x('</p>')</script><article><h1>A &amp; B</h1><p>One<br>two <b>three<p>Four</article><div class='user-comments'>no</div>"
    assert [text for _, text in page_blocks(page)] == ["A & B", "One two three", "Four"]
    pages = [(i, "http://a.example/x", f"<div><span>Same everywhere</span></div><section>Text number {i}</section>") for i in range(8)] + [(9, None, None)]
    found = {r["page_id"]: r["text"] for r in extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text number {i}" for i in range(8)}, 9: ""}


def test_repeated_articles_keep_their_text(spark):
    body = "<p>The whole story.</p><p>It goes on.</p>"
    pages = [(i, "http://a.example/x", f"<h1>Title {i}</h1>{body}") for i in range(6)]
    pages += [(10 + i, "http://b.example/x", f"<div>Same</div><article><h1>Title {i}</h1>{body}</article><section>Note {i}</section>") for i in range(6)]
    found = {r["page_id"]: r["text"] for r in extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    story = "The whole story.\nIt goes on."
    assert found == {**{i: f"Title {i}\n{story}" for i in range(6)}, **{10 + i: f"Title {i}\n{story}\nNote {i}" for i in range(6)}}


def test_layout_words_do_not_hide_the_article():
    texts = lambda page: [text for _, text in page_blocks(page)]
    for name in ("has-sidebar", "no-sidebar", "comments-open", "has-header"):
        rest = "<div class='sidebar'><article>Teaser</article></div><div class='comments'><p>A long comment on the text</div>"
        assert texts(f"<html class='{name}'><body class='{name}'><p>Text of the page</p>{rest}</body></html>") == ["Text of the page"]
        assert texts(f"<body><div class='{name}'><article><p>The whole text</article>{rest}</div>") == ["The whole text"]
        assert texts(f"<div class='{name}'><h1>Title</h1><p>Text</p><div class='comments'><p>A comment</div></div><div>End</div>") == ["Title", "Text", "End"]
        assert texts(f"<div class='{name}'><p>Text</p></div>") == ["Text"]


def test_quotations_link_to_their_originals(spark):
    turns = [(1, 0, "u", "First thought\nmore"), (1, 1, "a", "> First thought\nAn answer"), (1, 2, "u", "> > First thought\n> An answer\nThanks"), (1, 3, "a", None)]
    found = {r["turn"]: r for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert [(found[t]["text"], found[t]["reply_to"], found[t]["root"], found[t]["depth"]) for t in range(4)] == [
        ("First thought\nmore", None, 0, 0), ("An answer", 0, 0, 1), ("Thanks", 1, 0, 2), ("", None, 3, 0),
    ]


def test_deeper_quotes_link_when_the_message_between_is_empty(spark):
    # Made-up turns; the second one has lost its text.
    turns = [(1, 0, "u", "First thought"), (1, 1, "a", None), (1, 2, "u", "> > First thought\nThanks"), (1, 3, "a", "> > First thought\n> Thanks\nWelcome")]
    found = {r["turn"]: r for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert [(found[t]["reply_to"], found[t]["root"], found[t]["depth"]) for t in range(4)] == [(None, 0, 0), (None, 1, 0), (0, 0, 1), (2, 0, 2)]


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_subwords_match_the_library_and_restore_texts():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    pieces, library = subwords.load_pieces(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(9)
    long_words = ["".join(rng.choice(letters) for _ in range(rng.randrange(65, 300))) for letters in ("etaoinshr", "日本語中国人大学𝄞é") for _ in range(100)]
    texts = ["", "  a  b\n\n c", "日本 𝄞 é", "Several ordinary words, repeated words.", *filter(None, sample_texts()), *long_words]
    variants = np.arange(len(texts))
    ids, first = subwords.encode(pieces, pa.array(texts), variants, 0, 0.0)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == library.encode(texts)
    varied, at = subwords.encode(pieces, pa.array(texts), variants, 1, 0.3)
    assert len(varied) > len(ids)
    assert subwords.decode(pieces, varied, at) == [t.encode() for t in texts]


def test_subwords_vary_with_every_occurrence():
    pieces = subwords.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    cuts = lambda ids: {tuple(line) for line in np.split(ids, np.flatnonzero(ids == ids[-1]) + 1)}
    ids, _ = subwords.encode(pieces, pa.array(["internationally\n" * 3000]), np.array([1]), 0, 0.1)
    assert len(cuts(ids)) > 20
    many, _ = subwords.encode(pieces, pa.array(["internationally\n"] * 3000), np.arange(3000), 0, 0.1)
    assert len(cuts(many)) > 20


def test_long_and_short_words_skip_the_same_merges(monkeypatch):
    pieces = subwords.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    texts = pa.array([t for t in sample_texts() if t])
    one, _ = subwords.encode(pieces, texts, np.arange(len(texts)), 0, 0.2)
    monkeypatch.setattr(subwords, "LONG_WORD", 2)
    other, _ = subwords.encode(pieces, texts, np.arange(len(texts)), 0, 0.2)
    assert one.tolist() == other.tolist()


def test_token_files_restore_the_ids():
    from tokenizers import Tokenizer

    source = tokenizer_file("word_bpe_49k.json").decode()
    texts = [*sample_texts(), "<|endoftext|> isn't Ünïcode"]
    ids, ends = token_files.WordEncoder(source).encode(pa.array(texts))
    expected = [[*e.ids, token_files.END_ID] for e in Tokenizer.from_str(source).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)] == expected
    packed = token_files.compress(ids, ends, 49_408)
    assert len(packed["symbols"]) < len(ids)
    assert (token_files.expand(packed["symbols"], packed["left"], packed["right"], 49_408) == ids).all()
    a, b = packed["doc_symbols"][6:8]
    assert token_files.expand(packed["symbols"][a:b], packed["left"], packed["right"], 49_408).tolist() == expected[7]
