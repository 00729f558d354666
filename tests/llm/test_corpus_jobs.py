"""Corpus jobs over a whole table, against brute force and the libraries they must equal."""

import hashlib
import re

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from rinkcast.llm import blocks, content_dedup, jobs, quality, sentencepiece_codec

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts_of(spark, folder: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_repeated_passages_of_a_table_in_several_blocks(spark, sf0001):
    texts, seen = texts_of(spark, sf0001), set()
    assert blocks.block_count(sum(len(t.encode()) for t in texts.values())) > 1
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, sf0001).collect()}
    assert got.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, gone = WORDS.findall(texts[doc_id]), set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), sha256(kept))


def test_encoded_documents_equal_the_library(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    texts = texts_of(spark, sf0001)
    for r in jobs.encoded_documents(spark, sf0001).collect():
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha256(library.decode(ids))


def test_exchanged_rows_follow_the_corpus_and_not_its_square():
    for size in (10**8, 10**9, 10**10):
        assert blocks.block_count(2 * size) ** 2 <= 2.1 * blocks.block_count(size) ** 2
    assert blocks.block_count(0) == 1
    assert 10**13 / blocks.block_count(10**13) <= blocks.LARGEST_BLOCK


def test_rows_without_an_id_are_spread_over_blocks(spark):
    docs = spark.range(500).select(F.lit(None).cast("long").alias("doc_id"), F.repeat(F.col("id").cast("string"), 200).alias("text"))
    dealt = blocks.Blocks(docs, "doc_id", "text")
    assert dealt.count > 1 and dealt.docs.select("block").distinct().count() == dealt.count


def test_texts_that_share_start_and_edge_of_a_partition(spark):
    """Long common starts leave the order to the hashes; groups larger than a partition go on in the next ones."""
    start = "x" * 100
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(start), (F.col("id") % 3).cast("string")).alias("text"))
    got = content_dedup.exact_groups(rows.repartition(5)).groupBy("keep_id", "group_size").agg(F.sum(F.col("kept").cast("int")), F.count("*"))
    assert sorted(map(tuple, got.collect())) == [(i, 1000, 1, 1000) for i in range(3)]


def test_share_of_good_rows_is_estimated_without_bad_ones():
    random = np.random.default_rng(2)

    def rows(n: int, middle: float) -> np.ndarray:
        return random.normal(middle, 1, (n, quality.N_FEATURES))

    for share in (0.3, 0.6, 0.85):
        mixed = np.concatenate([rows(int(4000 * share), 0.5), rows(int(4000 * (1 - share)), -0.5)])
        assert abs(quality.estimate_prior(rows(1500, 0.5), random.permutation(mixed)) - share) < 0.04
    assert quality.estimate_prior(rows(0, 0), rows(5, 0)) == 0.5
