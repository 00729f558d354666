"""Near-duplicates by SimHash fingerprints and an inverted index over their bytes.

A fingerprint has eight positional bytes. Two fingerprints that differ in d bits
share at least 8 - d of them, so the index counts shared positional bytes,
keeps pairs that reach that minimum and verifies their bit distance. Single
bytes would give postings that grow with the corpus; the index therefore uses
keys of several positional bytes, chosen so that every pair with the minimum
number of shared bytes meets under at least one key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.components import connected_components
from rinkcast.session import reliable_checkpoint

BYTES = 8
SEED = 42
ALL_PAIRS_UP_TO = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles: bit i is set if over half of their hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """id, fingerprint (long) of every row; a null text has fingerprint 0 like one without words."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fingerprint"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        each, f"id {id_type}, fingerprint long")


def byte_keys(shared: int) -> list[int]:
    """Bit masks of byte positions: any ``shared`` of the eight positions contain one mask's positions."""
    size = max(1, shared - 1)
    open_sets = {frozenset(s) for s in combinations(range(BYTES), shared)}
    masks = []
    while open_sets:
        best = max(combinations(range(BYTES), size), key=lambda k: sum(s.issuperset(k) for s in open_sets))
        open_sets = {s for s in open_sets if not s.issuperset(best)}
        masks.append(sum(0xFF << (8 * p) for p in best))
    return masks


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Count filter, then the verification of the bit distance."""
    differing = (a ^ b).view(np.uint8).reshape(-1, BYTES)
    close = np.count_nonzero(differing == 0, axis=1) >= BYTES - distance
    close[close] = np.bitwise_count(a[close] ^ b[close]) <= distance
    return close


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links (a, b), with one link per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], least)
        np.minimum.at(label, label[right], least)
        label = label[label]
        if np.array_equal(before, label):
            break
    hung = label != np.arange(len(nodes))
    return nodes[hung], nodes[label[hung]]


def _links_in_group(values: np.ndarray, free_mask: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among one key's distinct fingerprints, which all agree outside ``free_mask``.

    Small groups compare all pairs. Larger ones look up every value's neighbours
    by flipping up to ``distance`` free bits, so the work grows with the group's
    size and not with its square.
    """
    found = [], []
    if len(values) <= ALL_PAIRS_UP_TO:
        for step in range(1, len(values)):
            near = _near(values[:-step], values[step:], distance)
            found[0].append(values[:-step][near])
            found[1].append(values[step:][near])
    else:
        free = [1 << i for i in range(64) if free_mask >> i & 1]
        for bits in range(1, distance + 1):
            for flips in combinations(free, bits):
                other = values ^ np.uint64(sum(flips))
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                hit = (values[at] == other) & (values < other)
                found[0].append(values[hit])
                found[1].append(other[hit])
    return _stars(np.concatenate(found[0]), np.concatenate(found[1]))


def _index_links(masks: list[int], distance: int):
    """Stream postings sorted by (mask, key, fingerprint); yield each partition's links as stars."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.empty(0, np.uint64), np.empty(0, np.uint64)
        rest = np.empty((0, 3), np.uint64)

        def links_of(rows: np.ndarray) -> None:
            nonlocal links
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(rows)])
            found = [links]
            pairs = starts[sizes == 2]
            near = _near(rows[pairs, 2].copy(), rows[pairs + 1, 2].copy(), distance)
            found.append((rows[pairs, 2][near], rows[pairs + 1, 2][near]))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                mask = masks[int(rows[start, 0])]
                found.append(_links_in_group(np.sort(rows[start:start + size, 2]), ~mask & (2**64 - 1), distance))
            if len(found) > 2 or near.any():
                links = _stars(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))

        for batch in batches:
            rows = np.column_stack([c.to_numpy().astype(np.int64).view(np.uint64) for c in batch.columns])
            rows = np.concatenate([rest, rows])
            if not len(rows):
                continue
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                links_of(rows[:cut])
            rest = rows[cut:]
        if len(rest):
            links_of(rest)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])
    return each


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest id that links reach. Texts without
    words, null ones too, share fingerprint 0 and are linked like any other.
    Equal fingerprints are indexed once, so a large group of copies costs one
    posting. Only the two named columns are read. ``max_distance`` is 0 to 7.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be between 0 and 7")
    prints = reliable_checkpoint(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    masks = byte_keys(BYTES - max_distance)
    signed = [m - 2**64 if m >> 63 else m for m in masks]
    postings = (
        distinct.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
                        .alias("mask", "key"), "fingerprint")
        .repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
    )
    roots = connected_components(postings.mapInArrow(_index_links(masks, max_distance), "a long, b long"))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = members.join(least, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
