"""Find stretches of a text that repeat with a fixed period, word by word.

Generated and scraped pages often end in a loop: the same word, line or table
row again and again. A loop is a run of squares, a square being a piece of text
followed at once by its copy. Words are appended one at a time. Whenever a
block of 2^k words is complete, a catcher starts over the block before it: it
holds the places from which the text after the block may turn out to be a copy.
Each further word is compared with the one a period earlier and releases the
places that fail. A place that survives for as long as the words before it need
to make up a whole square reports that square, which opens a run. The run grows
with the text until a word breaks it, so every later square merges into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repetitions(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of two periods or more, as (start, length, smallest period), sorted."""
    latest: dict = {}  # word -> where it was last
    earlier = []  # place -> where the same word was before
    caught: list[tuple[int, int, int]] = []  # period, where its first square ends, where that begins
    growing: dict[int, int] = {}  # period -> start of the run that the text now ends in
    runs = []
    for n, word in enumerate(words):
        before = latest.get(word, -1)
        latest[word] = n
        earlier.append(before)
        if growing:
            for period in [p for p in growing if words[n - p] != word]:
                start = growing.pop(period)
                runs.append((start, n - start, period))
        if caught:
            caught = [c for c in caught if words[n - c[0]] == word]
            for period, end, start in caught:
                if end <= n:
                    growing.setdefault(period, start)
            caught = [c for c in caught if c[1] > n]
        # 2^k divides n for every k up to some K: those catchers together cover the last 2^(K+1) - 1 words.
        oldest = n - 2 * (n & -n) + 1
        while before >= oldest and before >= 0:
            period = n - before
            for p, start in growing.items():
                if before >= start and period % p == 0:  # inside a run, a multiple of its period repeats nothing new
                    # A word that is in each period once leads to the run's first period at once.
                    before = earlier[start + (n - start) % p if n - earlier[n] == p else before]
                    break
            else:
                start = before
                while start > 0 and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                end = start + 2 * period - 1
                if end <= n:
                    growing[period] = start
                else:
                    caught.append((period, end, start))
                before = earlier[before]
    runs += [(start, len(words) - start, period) for period, start in growing.items()]
    return sorted(runs)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that are left when each run keeps its first period only."""
    kept = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join([w for w, k in zip(words, kept) if k])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per row of ``docs``: id, n_words, runs (start, length, period; by start, then period), collapsed_text.

    Words are separated by ASCII white space and compared exactly. A run has
    at least ``min_words`` words and ``min_repeats`` periods (2 or more); its
    period is the smallest one, and no neighbouring word would extend it.
    ``collapsed_text`` keeps the first period of each run and all words outside,
    with one space between words. Null and empty texts have no words and no
    runs. Repeated rows and null ids stay; other columns are not read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()  # bytes are split at ASCII white space only
                found = [r for r in repetitions(words) if r[1] >= min_words and r[1] >= min_repeats * r[2]]
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append((_collapsed(words, found) if found else b" ".join(words)).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())],
                names=["id", "n_words", "runs", "collapsed_text"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        find, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    ).withColumnRenamed("id", id_column)


def _more_repeats_first(a: Column, b: Column) -> Column:
    """Order runs by length / period, without rounding; then by start and period."""
    left, right = a.length * b.period, b.length * a.period
    return (F.when(left != right, F.when(left > right, -1).otherwise(1))
            .when(a.start != b.start, F.when(a.start < b.start, -1).otherwise(1))
            .otherwise(F.when(a.period < b.period, -1).when(a.period > b.period, 1).otherwise(0)))


def strongest_run(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each text's number of runs, the run with the most repeats, and digests of all runs and of the collapsed text."""
    best = F.get(F.array_sort("runs", _more_repeats_first), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
