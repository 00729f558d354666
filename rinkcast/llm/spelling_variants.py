"""Group spelling variants: words of a corpus that are one edit apart, and the form that most texts use.

The pairs come from composing three finite-state machines: an acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.
One machine for a whole vocabulary would need one large memory, so the
composition is cut by its initial states. Two words that are one edit apart
share their first or their last half. All words with the same half form a
partition, which starts where the acceptor is after that half (read backwards
for last halves), with no edit made yet. Each partition builds its own minimal
acceptor for what follows and lists the pairs that the composition accepts. A
partition is never larger than the number of ways in which half a word goes on.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.session import reliable_checkpoint

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2

# The same words with their neighbours in DuckDB, by what is left without one letter; roots are left out.
VARIANTS_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[A-Za-z\x{C0}-\x{FF}]+')) AS word FROM documents),
v AS (SELECT word, count(*) AS n FROM w WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3),
d AS (SELECT word, n, i, left(word, i - 1) || substr(word, i + 1) AS part FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM v)),
p AS (SELECT a.word, b.word AS near, b.n AS near_n FROM d a JOIN d b USING (i, part) WHERE a.word <> b.word
      UNION SELECT v.word, d.word, d.n FROM v JOIN d ON v.word = part
      UNION SELECT d.word, v.word, v.n FROM v JOIN d ON v.word = part),
f AS (SELECT word, count(*) AS n_near, first(near ORDER BY near_n DESC, near) AS form, max(near_n) AS form_n FROM p GROUP BY word)
SELECT v.word, v.n, coalesce(n_near, 0) AS n_near, CASE WHEN form_n >= 2 * n THEN form END AS form,
       CASE WHEN form_n >= 2 * n THEN form_n END AS form_n
FROM v LEFT JOIN f USING (word)
"""


class Acceptor:
    """The minimal automaton of some words, given in sorted order; state 0 has no way on, ``start`` begins."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states of the last word that may still grow
        last = ""

        def settle(depth: int) -> None:
            """Merge the states below ``depth`` with equal ones, deepest first."""
            while len(path) > depth + 1:
                arcs, final = path.pop()
                key = (final, *arcs.items())
                if key not in known:
                    known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                path[-1][0][last[len(path) - 1]] = known[key]

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(shared)
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            last = word
        settle(0)
        self.start = len(self.arcs)
        self.arcs.append(path[0][0])
        self.final.append(path[0][1])

    def endings(self, one: int, other: int, not_first: str = "") -> Iterator[str]:
        """What both states accept, without what begins with ``not_first``."""
        todo = [(one, other, "")]
        while todo:
            one, other, read = todo.pop()
            if self.final[one] and self.final[other]:
                yield read
            ways = self.arcs[other]
            for letter, state in self.arcs[one].items():
                if letter in ways and (read or letter != not_first):
                    todo.append((state, ways[letter], read + letter))


def one_edit_pairs(words: Acceptor) -> Iterator[tuple[str, str]]:
    """Pairs that acceptor, one edit and acceptor accept in a row: the shorter word first, each pair once."""
    todo = [(words.start, "")]
    while todo:
        state, read = todo.pop()
        ways = sorted(words.arcs[state].items())
        for i, (letter, after) in enumerate(ways):
            for other, instead in ways[i + 1:]:
                for rest in words.endings(after, instead):
                    yield read + letter + rest, read + other + rest
            # The same letter may be inserted anywhere in a row of its kind: only the row's end counts.
            for rest in words.endings(state, after, not_first=letter):
                yield read + rest, read + letter + rest
            todo.append((after, read + letter))


def vocabulary(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: runs of Latin letters, A-Z in lower case, with how often all texts use them."""
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halves(words: DataFrame) -> DataFrame:
    """size, backwards, half, rest, n: each word in the partitions of its halves.

    Pairs are looked for among words of ``size`` and ``size`` + 1 letters, so each word is in two sizes.
    """
    sized = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size"))
    first, last = F.expr("size div 2"), F.expr("size - size div 2")
    turned = F.reverse("word")
    parts = F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", F.lit(1), first).alias("half"),
                 F.substring("word", first + 1, F.length("word")).alias("rest")),
        F.struct(F.lit(True).alias("backwards"), F.substring(turned, F.lit(1), last).alias("half"),
                 F.substring(turned, last + 1, F.length("word")).alias("rest")))
    return sized.select("size", "n", F.inline(parts))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose each partition's machines; the rows come sorted by partition, then rest."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("size", "backwards", "half", "rest", "n"))))
    out: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "form_n", "form"])

    for (size, backwards, half), members in groupby(rows, key=lambda r: r[:3]):
        counts = {r[3]: r[4] for r in members}
        if len(counts) < 2:
            continue
        near: dict[str, list[tuple[int, str]]] = {}
        for pair in one_edit_pairs(Acceptor(list(counts))):
            if len(half) + len(pair[0]) > size:
                continue  # both words are longer than size: the next size has this pair
            one, other = ((half + rest)[::-1] if backwards else half + rest for rest in pair)
            if backwards and one[:size // 2] == other[:size // 2]:
                continue  # found by the first half
            near.setdefault(one, []).append((-counts[pair[1]], other))
            near.setdefault(other, []).append((-counts[pair[0]], one))
        for word, found in near.items():
            count, form = min(found)
            out.append((word, len(found), -count, form))
        if len(out) >= 10_000:
            yield packed()
            out.clear()
    yield packed()


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: follow word -> form to the end, twice as far each time.

    A form is used at least twice as often as its word, so the way is short and has no loops.
    """
    links = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reliable_checkpoint(links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """One row per word of the corpus: word, n, n_near, form, form_n, root.

    Words are runs of Latin letters in lower case (A-Z only), of ``min_letters``
    or more and used ``min_count`` times or more. ``n_near`` counts the words at
    one inserted, deleted or replaced letter. ``form`` is the most used of them
    (ties: the first in code-point order) if it is used ``min_ratio`` (2 or more) times as
    often as the word, else null. ``root`` follows the forms to the last one.
    Null and empty texts have no words; repeated rows count each time; other
    columns are not read.
    """
    words = reliable_checkpoint(vocabulary(docs, text_column, min_letters, min_count))
    partition = ["size", "backwards", "half"]
    near = (
        _halves(words).repartition(*partition).sortWithinPartitions(*partition, "rest")
        .mapInArrow(_neighbours, "word string, n_near long, form_n long, form string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    common = F.col("n") * min_ratio <= -F.col("best.less")
    found = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
