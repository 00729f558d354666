"""Personal data in texts: fixed patterns, and a skip-chain random field that finds more.

The patterns alone miss what is written a little differently: a phone number
repeated without its country code, or two card numbers in a row. All mentions
of a document that look like such data form a conditional random field. Each has
potentials from its shape, neighbours in the text are linked, and so are
distant mentions that repeat each other. What the patterns found is observed;
loopy message passing carries it along the links to the other mentions.
The field's weights are learned from the patterns' own findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
NONE = len(KINDS)

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves trying.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What may be personal data, written more freely than the patterns above allow.
MENTION = re.compile(
    r"(?<![0-9])(?:(?:\+?[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
    r"|[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])|[0-9]{7,19}(?![0-9]))")
AT = re.compile(r"@|[\[(]at[\])]")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(doubled[d] for d in back[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start. Matches of a kind never overlap; failing ones are dropped."""
    found: list[Span] = []
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    found += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def mentions(text: str) -> list[tuple[int, int]]:
    """Start and end of everything shaped like personal data, in order and apart from each other."""
    found = [m.span() for m in MENTION.finditer(text)]
    end = 0
    for m in AT.finditer(text):
        start, stop = m.span()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        while stop < len(text) and text[stop] in LOCAL_PART:
            stop += 1
        if start < m.start() and m.end() < stop and start >= end:
            found.append((start, stop))
            end = stop
    found.sort()
    return [s for i, s in enumerate(found) if i == 0 or s[0] >= max(e for _, e in found[max(0, i - 3):i])]


def shape(mention: str) -> list[float]:
    """Features of a mention's form."""
    digits = _digits(mention)
    n, parts = len(digits), mention.split(".")
    at = "@" in mention
    return [1.0, at, at and "." in mention.partition("@")[2], "at" in mention and not at,
            len(parts) == 4 and all(p.isdecimal() and int(p) <= 255 for p in parts), mention[0] == "+", "(" in mention,
            not at and bool(set(mention) & set(" -")), not at and 7 <= n <= 9, not at and 10 <= n <= 12,
            not at and 13 <= n <= 19, not at and 13 <= n <= 19 and luhn(digits)]


def _keys(mention: str) -> list[str]:
    """Mentions that share a key repeat each other."""
    if re.search(r"[A-Za-z]", mention):
        return [AT.split(mention.lower())[0], mention.lower()]
    digits = _digits(mention)
    return [digits[-7:]] if len(digits) < 13 else [digits]


def _links(text: str, spans: list[tuple[int, int]], reach: int = 80) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Links of near neighbours, and from each mention to the last one that it repeats."""
    chain = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] <= reach]
    last: dict[str, int] = {}
    skip = set()
    for i, (start, end) in enumerate(spans):
        for key in _keys(text[start:end]):
            if key in last:
                skip.add((last[key], i))
            last[key] = i
    return chain, sorted(skip)


def _observed(spans: list[tuple[int, int]], known: list[Span]) -> list[int]:
    """The pattern's kind for each mention that a pattern's span touches, else -1."""
    kinds = []
    for start, end in spans:
        kinds.append(next((k for k, s, e in known if s < end and start < e), -1))
    return kinds


@dataclass
class SkipChainField:
    """Log potentials: shape (features x labels), chain and skip (labels x labels)."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, text: str, spans: list[tuple[int, int]], observed: list[int], rounds: int = 12) -> np.ndarray:
        """Probability of each label for each mention by loopy sum-product message passing."""
        unary = np.array([shape(text[s:e]) for s, e in spans], dtype=float) @ self.shape
        for i, kind in enumerate(observed):
            if kind >= 0:
                unary[i] = np.where(np.arange(NONE + 1) == kind, 0, -50)
        chain, skip = _links(text, spans)
        ends = np.array(chain + skip, dtype=int).reshape(-1, 2)
        pair = np.exp(np.array([self.chain] * len(chain) + [self.skip] * len(skip)).reshape(-1, NONE + 1, NONE + 1))
        source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[len(ends):2 * len(ends), 0:len(ends)]
        messages = np.zeros((len(source), NONE + 1))
        for _ in range(rounds if len(ends) else 0):
            total = unary.copy()
            np.add.at(total, target, messages)
            out = total[source] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ea,eab->eb", out, pair) + 1e-30)
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        np.add.at(unary, target, messages)
        unary = np.exp(unary - unary.max(axis=1, keepdims=True))
        return unary / unary.sum(axis=1, keepdims=True)

    def more_spans(self, text: str, known: list[Span], least: float = 0.8) -> list[Span]:
        """Mentions that the patterns did not touch and the field labels with probability ``least`` or more."""
        spans = mentions(text)
        observed = _observed(spans, known)
        if -1 not in observed:
            return []
        beliefs = self.beliefs(text, spans, observed)
        return [(int(b[:NONE].argmax()), s, e) for (s, e), kind, b in zip(spans, observed, beliefs)
                if kind < 0 and b[:NONE].max() >= least]


SHAPE, CHAIN, SKIP = 0, 1, 2
Counts = Counter[tuple[int, int, int]]


def evidence(text: str) -> Counts:
    """What a text teaches: how often a form has a label, and which labels linked mentions have.

    Keys are (SHAPE, the form's features as bits, label), or (CHAIN or SKIP, label, label).
    """
    spans = mentions(text)
    kinds = [k if k >= 0 else NONE for k in _observed(spans, pattern_spans(text))]
    found: Counts = Counter((SHAPE, sum(1 << i for i, x in enumerate(shape(text[s:e])) if x), k) for (s, e), k in zip(spans, kinds))
    near, far = _links(text, spans)
    found.update((CHAIN, kinds[a], kinds[b]) for a, b in near)
    found.update((SKIP, kinds[a], kinds[b]) for a, b in far if kinds[a] != NONE and kinds[b] != NONE)
    return found


def learn(seen: Counts, steps: int = 400, rate: float = 0.5, decay: float = 1e-3) -> SkipChainField:
    """Piecewise training: shapes by softmax regression, links by how often their ends' labels go together.

    Skip links start from counts that favour equal labels, so that a corpus
    without repeated mentions still gives a field that is consistent.
    """
    chain, skip = np.ones((NONE + 1, NONE + 1)), np.ones((NONE + 1, NONE + 1)) + 50 * np.eye(NONE + 1)
    skip[NONE, NONE] = 5
    for (part, a, b), n in seen.items():
        if part != SHAPE:
            (chain if part == CHAIN else skip)[a, b] += n
    forms = sorted((bits, label, n) for (part, bits, label), n in seen.items() if part == SHAPE)
    size = len(shape("0"))
    x = np.array([[bits >> i & 1 for i in range(size)] for bits, _, _ in forms], dtype=float).reshape(len(forms), size)
    y = np.eye(NONE + 1)[np.array([label for _, label, _ in forms], dtype=int)]
    share = np.array([n for _, _, n in forms], dtype=float)[:, None] / max(1, sum(n for _, _, n in forms))
    weights = np.zeros((size, NONE + 1))
    weights[0, NONE] = 2.0
    for _ in range(steps if len(x) else 0):
        scores = x @ weights
        guess = np.exp(scores - scores.max(axis=1, keepdims=True))
        weights -= rate * (x.T @ (share * (guess / guess.sum(axis=1, keepdims=True) - y)) + decay * weights)

    def association(counts: np.ndarray) -> np.ndarray:
        share = counts / counts.sum()
        return np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))

    return SkipChainField(weights, association(chain), association(skip))


def train(texts: list[str]) -> SkipChainField:
    """Learn from a few texts."""
    return learn(sum(map(evidence, texts), Counter()))


def fit(docs: DataFrame, text_column: str = "text") -> SkipChainField:
    """Learn from every mention of all documents.

    A form has a dozen yes-or-no features, so however large the corpus, the
    counts that reach the driver are a few thousand rows at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(evidence(text.as_py() or ""))
        columns = list(zip(*[(*key, n) for key, n in seen.items()])) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "a", "b", "n"])

    rows = (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "part long, a long, b long, n long")
            .groupBy("part", "a", "b").agg(F.sum("n").alias("n")).collect())
    return learn(Counter({(r["part"], r["a"], r["b"]): r["n"] for r in rows}))


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, field: SkipChainField, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, pattern_spans and spans (all), each by kind as in KINDS, then start.

    Starts and ends count code points; ends are exclusive. Null and empty texts
    have no spans. Other columns are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, everything = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = pattern_spans(text)
                known.append(named(found))
                everything.append(named(sorted(found + field.more_spans(text, found))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(known, kind), pa.array(everything, kind)],
                                             names=["id", "pattern_spans", "spans"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        each, f"id {id_type}, pattern_spans {SPANS}, spans {SPANS}").withColumnRenamed("id", id_column)


def spans_as_text(column: str) -> F.Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
