"""Find benchmark items inside documents.

Containment of a short item in a long document is not a Jaccard similarity, so
equal-sized MinHash sketches would miss it. The items are partitioned by size,
and each partition keeps as many of an item's smallest shingle hashes as a
document with the wanted containment cannot lack all of. A document that holds
any of them is a candidate, and only candidates are compared shingle by shingle.
Everything is an expression or a join; nothing leaves the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.llm.keys import broadcast_if_small, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"

# The same result in DuckDB for items of five words or more with spaces between them, by comparing every shingle of every document.
CONTAINED_ITEMS_SQL = r"""
WITH doc_words AS (
  SELECT doc_id, string_split(trim(regexp_replace(lower(coalesce(text, '')), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS w
  FROM documents),
item_words AS (
  SELECT item_id, string_split(trim(regexp_replace(lower(coalesce(text, '')), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS w
  FROM benchmark),
d AS (SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i+4], ' ') FOR i IN range(1, len(w) - 3)]) AS s FROM doc_words),
i AS (SELECT DISTINCT item_id, unnest([array_to_string(w[i:i+4], ' ') FOR i IN range(1, len(w) - 3)]) AS s FROM item_words),
n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id)
SELECT doc_id, item_id, count(*) AS n_shared, any_value(n) AS n_shingles, count(*) / any_value(n) AS containment
FROM d JOIN i USING (s) JOIN n USING (item_id) GROUP BY doc_id, item_id HAVING count(*) >= 0.8 * any_value(n)
"""


def _words(text_column: str) -> Column:
    """Lower-case runs of letters and digits, and single characters of unspaced scripts."""
    text = F.lower(F.coalesce(F.col(text_column), F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def _shingles(table: DataFrame, id_column: str, text_column: str, of_words, widths: list[int] | None = None) -> DataFrame:
    """id, shingle: one row for each place of a shingle; ``of_words`` makes it from its words.

    ``widths`` are the numbers of words. Without them, a text has shingles of
    ``SHINGLE_WORDS``, or is itself the only one if it is shorter.
    """
    words = table.select(F.col(id_column).alias("id"), _words(text_column).alias("words"))

    def made(width: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("words") - width)
        return F.transform(starts, lambda i: of_words([F.get("words", i + k) for k in range(width)]))

    if widths is None:
        whole = F.when(F.size("words") >= SHINGLE_WORDS, made(SHINGLE_WORDS))
        for width in range(1, SHINGLE_WORDS):
            whole = whole.when((F.size("words") == width) & (F.get("words", F.lit(0)) != ""), made(width))
        return words.select("id", F.explode(whole).alias("shingle"))
    parts = [words.where((F.size("words") >= w) if w > 1 else (F.get("words", F.lit(0)) != "")).select("id", F.explode(made(w)).alias("shingle")) for w in widths]
    return reduce(DataFrame.union, parts)


def contained_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_id_column: str = "item_id", item_text_column: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item with ``containment`` or more of its distinct five-word shingles in the document.

    Returns id, item id, n_shared, n_shingles, containment. Case and whatever is
    neither letter nor digit do not count. An item of fewer than five words is found
    where all its words stand together in order. In scripts without spaces, each
    character counts as a word. Items without words, null ones too, are never found;
    null and empty documents hold none, and rows without an id are left out. Rows that repeat an id count as one text with
    the shingles of all.
    """
    def text(words: list[Column]) -> Column:
        return F.concat_ws(" ", *words)

    wanted = _shingles(items, item_id_column, item_text_column, text).distinct().withColumnRenamed("id", "item")
    by_item = Window.partitionBy("item")
    # Size partitions double; n shingles with a share t contained lack at most (1 - t) n.
    lacking = F.floor((1 - containment) * F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles"))) + F.lit(1e-9))
    sized = wanted.withColumns({"n_shingles": F.count("*").over(by_item), "words": F.split("shingle", " ")})
    width = F.size("words")
    hashed = F.when(width == SHINGLE_WORDS, F.xxhash64(*[F.get("words", F.lit(k)) for k in range(SHINGLE_WORDS)]))
    for n in range(1, SHINGLE_WORDS):
        hashed = hashed.when(width == n, F.xxhash64(*[F.get("words", F.lit(k)) for k in range(n)]))
    # At most five widths; documents are only cut to those that items have.
    widths = sorted({SHINGLE_WORDS} | {r[0] for r in sized.select(width).distinct().collect()})
    sketch = (
        sized.withColumn("hash", hashed)
        .withColumn("place", F.row_number().over(by_item.orderBy(F.xxhash64("hash"), "shingle")))
        .where(F.col("place") <= lacking + 1).select("item", F.col("hash").alias("shingle"))
    )
    # Used twice below and written once, so that the documents are searched once.
    candidates = stored(
        _shingles(docs, id_column, text_column, lambda words: F.xxhash64(*words), widths)
        .join(sketch, "shingle").select("id", "item").distinct(), "candidates"
    )
    chosen = stored(candidates.select(F.col("id").alias(id_column)).distinct(), "candidate-documents")
    texts = docs.join(broadcast_if_small(chosen), id_column, "left_semi")
    shared = (
        _shingles(texts, id_column, text_column, text, widths).join(sized.drop("words"), "shingle").join(candidates, ["id", "item"], "left_semi")
        .groupBy("id", "item", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
    )
    return shared.where(F.col("n_shared") >= math.nextafter(containment, 0) * F.col("n_shingles")).select(
        F.col("id").alias(id_column), F.col("item").alias(item_id_column), "n_shared", "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
