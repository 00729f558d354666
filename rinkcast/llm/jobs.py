"""Corpus jobs over a folder of tables: each reads its whole table and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.llm import content_dedup, decontamination, html_text, language_model, personal_data, quality, simhash
from rinkcast.llm import sentencepiece_codec, substring_dedup, token_counts as word_pieces, warc
from rinkcast.session import scratch_path
from rinkcast.sources.tables import read_table

GOOD_QUALITY = 0.7


def _fold(id_column: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of each document, to plan batches and budgets before tokenising for good."""
    return word_pieces.token_counts(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again, as digests that two runs can compare."""
    return sentencepiece_codec.with_digests(
        sentencepiece_codec.encode_and_decode(read_table(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 20 words or more that an earlier one has, as a digest of what is kept."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, so that training on them would spoil the benchmark."""
    return decontamination.contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document.

    The counts and base_sha256 cover what the fixed patterns find; spans also
    has what the random field adds.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    kinds = F.col("pattern_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_as_text("pattern_spans"), 256).alias("base_sha256"),
                        personal_data.spans_as_text("spans").alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a bigram model of the others; fold 1 of 5 is held out to measure it."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold("doc_id", 5) == 1)


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """A model from the good documents outside fold 2 of 4, which stays for measuring it."""
    trusted = read_table(spark, tables_dir, "labels").where((_fold("doc_id", 4) != 2) & (F.col("quality") == 1))
    return quality.fit(docs.where(_fold("doc_id", 4) != 2), trusted)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, and whether it reaches the threshold for training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.quality_scores(docs, quality_model(spark, docs, tables_dir), score_column="score")
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the component of near-duplicates it belongs to."""
    return simhash.near_duplicate_components(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return content_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page as its WARC archive gives it back: the content it has, or the page that it shares it with."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return warc.capture_index(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
