"""Corpus-wide lookups for blocks of documents.

Counting every word or window of a corpus row by row shuffles more than the
texts themselves. Here documents are dealt into blocks. A block asks for each of
its distinct keys once, in sorted arrays split over the keys' owners; an owner
joins what all blocks sent for its range of keys and answers each block in the
order in which it asked. A key that fills a third of the corpus still sends one
entry per block, so no owner gets more than a few.

Each block may send a row to each owner. So that their number follows the corpus
and not its square, blocks grow with the root of its size, up to what a task can
hold; in larger corpora the rows get shorter instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTES_PER_ROW = 1 << 15  # text behind each exchanged row
LARGEST_BLOCK = 1 << 25  # bytes of text that a task can hold with all its hashes
LAST_ID = 2**63 - 1
IN_ORDER = [("id", "ascending"), ("text", "ascending")]
ASK = "owner int, block int, keys binary, data binary"
ANSWER = "block int, owner int, data binary"

BASE = 0x9E3779B97F4A7C15
SPAN = 1 << 18
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP, DOWN = _powers(BASE, SPAN), _powers(pow(BASE, -1, 2**64), SPAN)
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """64-bit values with equal bytes side by side, so that small ones take little room once compressed."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, dtype: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def rolling(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of each run of ``width`` values, for every start."""
    total = np.zeros(max(0, len(values) - width + 1), dtype=np.uint64)
    for k in range(width if len(total) else 0):
        total = total * np.uint64(base) + values[k:k + len(total)]
    return mixed(total)


def word_hashes(texts: list[str], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs without ASCII white space) of all texts, and each text's number of words.

    ``fold_case`` makes A-Z equal to a-z. The hash is a polynomial over the
    word's bytes, computed for many words at once from running sums.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), dtype=np.uint8)
    inside = np.flatnonzero(np.diff(SPACES[data].view(np.int8)))
    starts, ends = inside[::2] + 1, inside[1::2] + 1
    text_ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.zeros(0, dtype=np.int64)
    per_text = np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)
    values = FOLDED_VALUES if fold_case else BYTE_VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + SPAN - 1, side="right")))
        if ends[at] - first >= SPAN:  # one very long word: fold it piece by piece
            total = np.uint64(0)
            for piece in range(first, ends[at], SPAN):
                part = data[piece:min(piece + SPAN, ends[at])]
                total = mixed(np.array([total + (values[part] * UP[:len(part)]).sum(dtype=np.uint64)]))[0]
            hashes[at] = total
        else:
            part = values[data[first:ends[stop - 1]]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * UP[:len(part)], dtype=np.uint64)])
            begin = starts[at:stop] - first
            hashes[at:stop] = (sums[ends[at:stop] - first] - sums[begin]) * DOWN[begin]
        at = stop
    return mixed(hashes), per_text


def block_count(size: int) -> int:
    """Blocks for ``size`` bytes of text."""
    return max(1, math.ceil(math.sqrt(size / BYTES_PER_ROW)), math.ceil(size / LARGEST_BLOCK))


class Blocks:
    """Documents dealt into blocks by their id: columns block, id, text and what ``extra`` names.

    All steps start from the same shuffled blocks, which Spark writes once. Ids
    are whole numbers; a null id counts as the last one and null texts as empty.
    Rows without an id are dealt by their texts.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str, extra: dict[str, Column] | None = None):
        row_bytes = F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)) + 1
        size = docs.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
        self.count = block_count(size)
        place = F.when(F.col(id_column).isNull(), F.xxhash64(F.col(text_column))).otherwise(F.xxhash64(F.col(id_column)))
        self.docs = docs.select(
            F.pmod(place, F.lit(self.count)).cast("int").alias("block"),
            F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
            *[c.alias(name) for name, c in (extra or {}).items()])

    def ask(self, questions: Callable[[pa.Table], tuple], answers: DataFrame | None = None) -> DataFrame:
        """Send each block's keys to their owners.

        ``questions`` gets a block's documents (sorted by id, then text), and the answers
        to an earlier question if given. It returns sorted distinct keys
        (uint64) and arrays of 64-bit values that say something about each key.
        """
        owners = self.count

        def sent(docs: pa.Table, keys: np.ndarray, *about: np.ndarray) -> pa.Table:
            owner = ((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
            cuts = np.searchsorted(owner, np.arange(owners + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(cuts))
            return pa.table({
                "owner": pa.array(used, pa.int32()), "block": pa.array(np.repeat(docs["block"][0].as_py(), len(used)), pa.int32()),
                "keys": pa.array([packed(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in used], pa.binary()),
                "data": pa.array([packed(np.concatenate([a[cuts[i]:cuts[i + 1]] for a in about])) if about else b"" for i in used], pa.binary())})

        return self.each(lambda *tables: sent(tables[0], *questions(*tables)), ASK, answers)

    def each(self, work: Callable[..., pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """Run ``work`` on each block's documents, with the answers it got (sorted by owner) if given."""
        blocks = self.docs.groupBy("block")
        if answers is None:
            return blocks.applyInArrow(lambda docs: work(docs.sort_by(IN_ORDER)), schema)

        def both(docs: pa.Table, got: pa.Table) -> pa.Table:
            return work(docs.sort_by(IN_ORDER), got.sort_by("owner") if got.num_rows else got)

        return blocks.cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def answered(asked: DataFrame, answer: Callable[[np.ndarray, list[bytes], np.ndarray], Iterator[bytes]]) -> DataFrame:
    """Let each owner answer all blocks at once.

    ``answer`` gets the keys of all blocks one after another, each block's data,
    and the places where blocks begin and end; it yields one answer per block.
    """
    def own(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        parts = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows["keys"].to_pylist()]
        cuts = np.cumsum([0, *map(len, parts)])
        data = list(answer(np.concatenate(parts), rows["data"].to_pylist(), cuts))
        return pa.table({"block": rows["block"], "owner": rows["owner"], "data": pa.array(data, pa.binary())})

    return asked.groupBy("owner").applyInArrow(own, ANSWER)
