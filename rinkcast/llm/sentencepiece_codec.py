"""SentencePiece encoding and decoding for BPE models with byte fallback.

Encoding reproduces the merges without running them: at each position it takes
the longest piece that an Aho-Corasick scan found there, keeps it if it is
compatible with the piece before it (merging the two pieces' characters anew
gives the same two pieces), tries shorter ones otherwise, and goes back when
none is left. A bitfield remembers positions from which no encoding goes on.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 100_000   # about 50 MB in each Python worker, which keeps them between stages


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Codec:
    """Encoder and decoder of one model file; pieces never hold a space after another character."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.end_id = model.eos_id()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not model.is_byte(i)}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) or not set(p) <= self.ids.keys() for p in self.ids):
            raise ValueError(f"{model_path} is not a BPE model with byte fallback and space-led pieces")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.surfaces = ["" if special[i] else p.replace(SPACE, " ") for i, p in enumerate(self.pieces)]
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        # No merge crosses a character that no piece holds, nor goes from another character to a space.
        breaks = "".join(re.escape(c) for c in map(chr, range(32)) if c not in self.ids)
        self.units = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]")
        self.edges: tuple[dict, dict] = {}, {}
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        self.lengths = [len(p) for p in self.pieces]
        self.shorter = [next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), -1)
                        for p in self.pieces]  # the next longest piece that starts the same way
        self.follows: list[dict[int, bool]] = [{} for _ in range(size + 1)]  # the last entry, -1: starts of a text
        self.cache: dict[str, tuple[int, ...]] = {}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make ``piece``; None if merging ends elsewhere."""
        parts = list(piece)
        while len(parts) > 2:
            before = len(parts)
            scores = [self.scores.get(x + y, -math.inf) for x, y in zip(parts, parts[1:])]
            at = scores.index(max(scores))
            if scores[at] > -math.inf:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == before:
                return None
        return parts[0], parts[1]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """The parts that touch one end of ``piece`` while it is merged: part, score that made it, score that took it."""
        known = self.edges[side].get(piece)
        if known is None and piece not in self.edges[side]:
            if len(piece) == 1:
                known = [(piece, math.inf, -math.inf)]
            elif (halves := self._halves(piece)) and (inner := self._edge(halves[side], side)) and self._edge(halves[1 - side], side):
                own = self.scores[piece]
                known = [*inner[:-1], (*inner[-1][:2], own), (piece, own, -math.inf)]
            self.edges[side][piece] = known
        return known

    def fits(self, last: int, piece: int) -> bool:
        """Whether ``piece`` can follow ``last`` (-1: start the text).

        Merges the two anew along their common border: they are compatible
        unless two parts that touch it at the same time make a piece that is
        merged before either is used up inside its own piece.
        """
        known = self.follows[last].get(piece)
        if known is None:
            right = self._edge(self.pieces[piece], 0)
            left = self._edge(self.pieces[last], 1) if last >= 0 else []
            known = right is not None and left is not None
            if known:
                get = self.scores.get
                for part, made, taken in left:
                    for other, other_made, other_taken in right:
                        if taken < other_made and other_taken < made:
                            score = get(part + other)
                            if score is not None and taken < score and other_taken <= score:
                                known = False
            self.follows[last][piece] = known
        return known

    def _backtrack(self, word: str) -> list[int]:
        """Ids of a word whose characters are all pieces."""
        size = len(word)
        failed = bytearray(size + 1)
        lengths, shorter, follows, longest = self.lengths, self.shorter, self.follows, self.automaton.iter_long
        ids: list[int] = []
        at, last, allowed = 0, -1, follows[-1]
        matches = longest(word)
        _, match = next(matches)
        piece = match
        while True:
            while piece >= 0:
                if not failed[at + lengths[piece]]:
                    fit = allowed.get(piece)
                    if fit or fit is None and self.fits(last, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                ids.append(piece)
                at += lengths[piece]
                if at == size:
                    return ids
                last, allowed = piece, follows[piece]
                if piece != match:
                    matches = longest(word, at)
                _, match = next(matches)
                piece = match
            else:
                failed[at] = 1
                back = ids.pop()
                at -= lengths[back]
                last = ids[-1] if ids else -1
                allowed, piece, match = follows[last], shorter[back], -1

    def _unit(self, unit: str) -> tuple[int, ...]:
        if self.characters.issuperset(unit):
            found = tuple(self._backtrack(unit))
        else:
            found = tuple(chain.from_iterable(
                self._backtrack(part) if part[0] in self.characters else
                [self.byte_ids[b] for b in part.encode("utf-8", "replace")]
                for part in map("".join, (g for _, g in groupby(unit, self.characters.__contains__)))))
        if len(unit) <= 64:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[unit] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, then the end id."""
        if not text:
            return [self.end_id]
        get, unit = self.cache.get, self._unit
        found = self.units.findall(SPACE + text.replace(" ", SPACE))
        ids = list(chain.from_iterable([get(u) or unit(u) for u in found]))
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: byte pieces joined as UTF-8, special ids left out, the added first space removed."""
        surfaces, bytes_of = self.surfaces, self.bytes_of
        if bytes_of.keys().isdisjoint(ids):
            text = "".join([surfaces[i] for i in ids])
        else:
            parts, run = [], bytearray()
            for i in ids:
                if i in bytes_of:
                    run.append(bytes_of[i])
                    continue
                if run:
                    parts.append(_utf8(run))
                    run = bytearray()
                parts.append(surfaces[i])
            text = "".join(parts) + _utf8(run)
        first = next((i for i in ids if surfaces[i]), None)
        return text[1:] if text.startswith(" ") and first not in bytes_of else text


def _utf8(run: bytearray) -> str:
    """UTF-8 text with one replacement character for each byte that belongs to no character."""
    try:
        return run.decode("utf-8")
    except UnicodeDecodeError as error:
        return run[:error.start].decode("utf-8") + "�" + _utf8(run[error.start + 1:])


@lru_cache(maxsize=2)
def codec(model_path: str) -> Codec:
    return Codec(model_path)


def encode_and_decode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id, token_ids (with the end id) and decoded_text.

    Null and empty texts have the end id alone and decode to the empty text.
    The model file is read on the executors, from the same path everywhere.
    Other columns are not read.
    """
    path = model_path or default_model()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array([coder.decode(i) for i in ids], pa.string())],
                    names=["id", "token_ids", "decoded_text"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        each, f"id {id_type}, token_ids array<int>, decoded_text string").withColumnRenamed("id", id_column)


def with_digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Length and SHA-256 digests of encoded documents, to compare corpora without storing the ids."""
    return encoded.select(
        id_column, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
