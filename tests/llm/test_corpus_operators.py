"""Corpus operators against brute force, libraries and exact round trips, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rinkcast.llm import (content_dedup, decontamination, html_text, jobs, language_model, personal_data, quality,
                          sentencepiece_codec, simhash, substring_dedup, token_counts)
from rinkcast.llm.components import connected_components
from tests.conftest import assert_same_rows

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, score string, block string, text_sha256 string, fingerprint string"
LONG = " ".join(f"w{i % 977}" for i in range(60_000))
PASSAGE = " ".join(f"passage{i}" for i in range(30))
TEXTS = [
    None, "", "   ", "\n\t", "one", "One", "two words", "two  words", "two words", "▁ ▁a", "a\x00b",
    "日本語 テスト 😀", LONG, LONG, "x" * 40_000, f"start {PASSAGE} end", f"{PASSAGE} other end", f"{PASSAGE} {PASSAGE}",
    "word " * 50, "word " * 50, "\r\n a\r\n", "Café café CAFÉ",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", "x", "x", "x", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(table):
    return {r["doc_id"]: r for r in table.collect()}


def operators(docs):
    """Every operator on documents, with small parameters."""
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    field = personal_data.train(["call +1 (555) 555-0100"])
    model = quality.train(np.zeros((0, quality.N_FEATURES)), np.zeros((0, quality.N_FEATURES)), 0.5)
    return [
        token_counts.token_counts(docs), sentencepiece_codec.encode_and_decode(docs),
        substring_dedup.remove_repeated_passages(docs), decontamination.contained_items(docs, items),
        html_text.extract_main_text(docs, ("doc_id",), "text"), personal_data.find_personal_data(docs, field),
        language_model.score_texts(docs, F.col("doc_id") % 5 == 1), quality.quality_scores(docs, model),
        simhash.near_duplicate_components(docs), content_dedup.exact_groups(docs),
    ]


def test_empty_tables_give_empty_results(spark):
    for result in operators(spark.createDataFrame([], SCHEMA)):
        assert result.collect() == []


def test_null_ids_and_repeated_rows_keep_their_rows(spark):
    rows = [(i, t, None, None, None, None, None) for i, t in [(None, None), (None, "a b"), (3, "a b"), (3, "a b"), (1, "a b")]]
    for place, result in enumerate(operators(spark.createDataFrame(rows, SCHEMA))):
        assert result.count() == (4 if place == 3 else 5)  # contained items: each of two ids with each


def test_equal_texts_form_groups(docs):
    got = by_id(content_dedup.exact_groups(docs))
    content = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(content):
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (content.index(text), content.count(text), content.index(text) == i)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups_equal_reference_sql(spark, sf001):
    assert_same_rows(jobs.exact_duplicate_groups(spark, sf001), content_dedup.EXACT_GROUPS_SQL, sf001)


def test_a_group_cut_by_splitters_stays_one_group(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("same"))
                                    .otherwise(F.col("id").cast("string")).alias("text")).repartition(7)
    groups = content_dedup.exact_groups(many).where("keep_id = 0").agg(F.count("*"), F.min("group_size"), F.sum(F.col("kept").cast("int")))
    assert tuple(groups.first()) == (1334, 1334, 1)


def test_codec_equals_the_library(docs):
    path = sentencepiece_codec.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, row in by_id(sentencepiece_codec.encode_and_decode(docs)).items():
        expected = model.encode(TEXTS[i] or "", add_eos=True)
        assert list(row.token_ids) == expected and row.decoded_text == model.decode(expected)


def test_byte_pieces_that_are_no_text_decode_like_the_library():
    path = sentencepiece_codec.default_model()
    model, coder = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_codec.codec(path)
    draw = random.Random(3)
    for _ in range(300):
        ids = [draw.choice([*coder.byte_ids.values(), 300, 2]) for _ in range(draw.randrange(1, 9))]
        assert coder.decode(ids) == model.decode(ids)


def test_piece_counts_equal_longest_match():
    words = ["un", "##aff", "##able", "##a", "##b", "##abl", "a", "##ff", "affa", "ab", "abc", "##cde"]
    library = Tokenizer(models.WordPiece({w: i for i, w in enumerate([*words, "[UNK]"])}, unk_token="[UNK]"))
    counter = token_counts.PieceCounter(words)
    draw = random.Random(5)
    for _ in range(3000):
        word = "".join(draw.choice("abcdefln") for _ in range(draw.randrange(1, 10)))
        ids = library.encode(word).tokens
        assert counter.count(word) == (0 if ids == ["[UNK]"] else len(ids)), word


def test_only_characters_without_a_piece_are_unknown(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    texts = ["2024 was 1999", "ñandú ça ßa", "日本語の文章を数える", "1,5", "日本\U0001F9FF語 12"]
    got = by_id(token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        missing = [c for c in text if not c.isspace() and model.piece_to_id(c) == model.unk_id()]
        assert got[i].n_unknown == len(missing), text
        spelled = sum(not model.is_byte(t) for t in model.encode(text))
        assert abs(got[i].n_tokens - len(missing) - spelled) <= 1, text


def test_repeated_passages_equal_brute_force(docs):
    got, seen = by_id(substring_dedup.remove_repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_simhash_components_equal_brute_force(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(60):
        words = [draw.choice("abcdefghij") * draw.randrange(1, 4) for _ in range(200)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(200)] = "changed"
    got = by_id(simhash.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    prints = [simhash.fingerprint(t.encode(), 3) & (2**64 - 1) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]


def test_large_key_groups_find_the_same_links():
    values = np.unique(np.random.default_rng(2).integers(0, 2**14, 3000, dtype=np.uint64))
    few = simhash._links_in_group(values, 2**14 - 1, 2)
    limit, simhash.ALL_PAIRS_UP_TO = simhash.ALL_PAIRS_UP_TO, 10
    try:
        many = simhash._links_in_group(values, 2**14 - 1, 2)
    finally:
        simhash.ALL_PAIRS_UP_TO = limit
    assert all(np.array_equal(a, b) for a, b in zip(few, many))


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert connected_components(links).agg(F.count("*"), F.max("root")).first()[:] == (299, 0)


def test_benchmark_items_are_found(docs, spark, sf001):
    assert_same_rows(jobs.contaminated_documents(spark, sf001), decontamination.CONTAINED_ITEMS_SQL, sf001)
    items = spark.createDataFrame([(1, PASSAGE.upper() + "!"), (2, "too short"), (3, None)], "item_id long, text string")
    got = decontamination.contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(15, 1, 1.0), (16, 1, 1.0), (17, 1, 1.0)]


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><script>x("<p>no</p>")</script></head><body><header>Site</header>
    <div class="cookie-notice">We use cookies</div><div id="sidebar"><p>Links</p></div>
    <article><h1>Head &amp; line</h1><p>First   <b>bold</b>\nparagraph of the article with enough words in it.
    <p>Short.<form><p>Sign up</p></form><p>Last paragraph of the article, again with enough words in it.</p>
    <section class="comments"><p>A reader's comment that is long enough to look like text.</p></section></article>
    <footer>&copy; someone</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Head & line First bold paragraph of the article with enough words in it. Short. "
        "Last paragraph of the article, again with enough words in it.")
    assert html_text.main_text("") == html_text.main_text("<nav>menu</nav>") == ""
    assert html_text.main_text("plain text") == "plain text"


@pytest.mark.parametrize("wrapper", [
    'div class="content-sidebar-wrap"', 'div class="layout has-sidebar"', 'div class="container no-sidebar"',
    'div class="content with-comments"', 'form id="page"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_named_like_asides_keep_the_article(wrapper, inner):
    text = "A paragraph of the article with enough words in it to count as content."
    aside = '<div class="sidebar"><article><p>Another story in a few words</p></article></div>'
    thread = "<p>A reader's comment that is long enough to look like text.</p>" * 9
    page = (f"<body><{wrapper}><{inner}><h1>Title</h1><p>{text}</p><p>{text}</p></{inner}>{aside}"
            f"</{wrapper.split()[0]}><div id='comments'>{thread}</div></body>")
    assert html_text.main_text(page) == f"Title {text} {text}"


@pytest.mark.parametrize("paragraphs", [1, 5, 8, 100])
@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>{lead}</p><div>{text}</div></article>",
    "<main><h1>Title</h1><p>{lead}</p><article>{text}</article></main>",
    "<div><h1>Title</h1><p>{lead}</p><article>{text}</article></div>",
    "<div><h1>Title</h1><p>{lead}</p><div>{text}</div></div>"])
def test_title_and_lead_stay_however_long_the_article_is(page, paragraphs):
    lead, text = "The lead says in one sentence what the article is about.", "word " * 79 + "word."
    html = "<body><nav>Menu</nav>" + page.format(lead=lead, text=f"<p>{text}</p>" * paragraphs) + "</body>"
    assert html_text.main_text(html) == " ".join(["Title", lead, *[text] * paragraphs])


def test_a_long_sidebar_does_not_join_a_short_article():
    links = "<p>Prose of the sidebar that is much longer than the article.</p>" * 9
    page = f"<div class='page no-sidebar'><article><h1>Title</h1><p>A short text.</p></article><div id='sidebar'>{links}</div></div>"
    assert html_text.main_text(page) == "Title A short text."


def test_patterns_equal_plain_regular_expressions():
    # Made-up addresses and numbers, some broken on purpose.
    parts = ["a.b@c.example.com", "x@y", "@z.de", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111111111111112", "+1 (555) 555-0100", "+1", "a@b@c.org", "00012.3.4.5", " ", "-", "."]
    draw = random.Random(4)
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 7)))
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 13, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or personal_data.luhn(digits)):
                    expected.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == expected, text


def test_repeated_mentions_take_the_label_of_the_first():
    # Made-up phone numbers.
    training = [f"call +1 (555) 555-01{i:02d} or 192.0.2.{i}" for i in range(40)] + ["order 1234567 of 7654321"] * 40
    field = personal_data.train(training)
    text = "Call +1 (555) 555-0123 today, or later (555) 555-0123 again; order 1234567."
    more = field.more_spans(text, personal_data.pattern_spans(text))
    assert [(personal_data.KINDS[k], text[s:e]) for k, s, e in more] == [("phone", "(555) 555-0123")]


def test_language_model_counts_and_held_out_likelihood(spark, sf001):
    rows = jobs.language_model_scores(spark, sf001).collect()
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {d.doc_id: [*WORDS.findall((d.text or "").translate(fold)), None] for d in documents}
    counts = Counter(t for r in rows if not r.held_out for t in tokens[r.doc_id])
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    held_out = jobs.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in held_out)
    assert sum(r.predicted == r.quality for r in held_out) >= 0.95 * len(held_out)


def test_short_and_unspaced_items_are_found(spark):
    docs = spark.createDataFrame([(1, "The answer is Forty-two, they say."), (2, "forty more, two less"), (3, "彼は昨日東京で新しい本を買いました。"),
                                  (4, "東京で新しい本を買う"), (5, "forty two"), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "昨日東京で新しい本を買いました"), (3, ""), (4, None), (5, "!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(1, 1), (5, 1), (3, 2)}


def test_mixture_weights_from_steps_equal_those_from_exact_shares(spark, sf0001):
    """Deleted counts are gathered in steps; the weights that they give stay within a hundredth of unrounded ones."""
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()]
    lines = [[*[w.lower() for w in WORDS.findall(t)], None] for t in texts]
    word = Counter(w for line in lines for w in line)
    pairs = [p for line in lines for p in zip([None, *line], line)]
    pair, tokens = Counter(pairs), sum(word.values())
    rows = np.array([(word[a], (pair[a, b] - 1) / max(word[a] - 1, 1), word[b] - 1) for a, b in pairs], dtype=float)
    bucket = language_model._bucket(rows[:, 0])
    marks = [language_model.TOKENS, language_model.KINDS]
    got = language_model.mixture_weights(
        np.r_[bucket, marks], np.r_[language_model._step(rows[:, 1]), 0, 0], np.r_[language_model._step(rows[:, 2]), 0, 0],
        np.r_[np.ones(len(rows), np.int64), tokens, len(word) - 1])[2:].reshape(-1, 3)
    checked = 0
    for b in np.unique(bucket):
        shares = np.column_stack([rows[bucket == b, 1], rows[bucket == b, 2] / (tokens - 1), np.full((bucket == b).sum(), 1 / len(word))])
        mix = np.full(3, 1 / 3)
        for _ in range(100):
            parts = shares * mix
            mix = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        assert np.abs(got[b] - mix).max() < 0.01, (b, got[b], mix)
        checked += 1
    assert checked > 5


def test_the_field_learns_from_every_mention(spark):
    text = " ".join(f"user{i}@mail.example 10.0.0.{i % 250}" for i in range(500))  # made-up addresses
    docs = spark.createDataFrame([(text,), (None,), ("",), ("call +1 555 555 0100",)], "text string").repartition(3)
    whole, alone = personal_data.fit(docs), personal_data.train([text, "call +1 555 555 0100"])
    for part in ("shape", "chain", "skip"):
        assert np.allclose(getattr(whole, part), getattr(alone, part))
    assert sum(n for (part, _, _), n in personal_data.evidence(text).items() if part == personal_data.SHAPE) == 1000


def test_parts_of_an_article_stay_whatever_their_ids_say():
    """Made-up page whose headings and sections have ids like those that site generators derive from their words."""
    prose = "A sentence with enough words to be part of an article, more or less. " * 3
    parts = ['h2 id="related-work"', 'h2 id="search"', 'h2 id="comments"', 'p id="share-price"', 'section id="notice-of-appeal"', 'div class="banner-text"']
    body = "".join(f"<{p}>part{i}</{p.split()[0]}><p>{prose}</p>" for i, p in enumerate(parts))
    text = html_text.main_text(f'<nav>menu</nav><article><h1>Title</h1>{body}<div class="related-posts">elsewhere</div></article>'
                               f'<div class="comments-area">{prose} remark</div>')
    assert text.startswith("Title part0 ") and all(f"part{i}" in text for i in range(6))
    assert not any(w in text for w in ("menu", "elsewhere", "remark"))
    assert html_text.main_text("<article><h1>T</h1><ul>" + "<li>item" * 20_000 + "</ul></article>") == "T" + " item" * 20_000
    html_text.main_text(f'<div class="{"nav_1_" * 5000}x">{prose}</div>')
