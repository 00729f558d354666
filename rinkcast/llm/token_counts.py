"""Word-piece counts by a linear longest-match automaton.

The vocabulary is a trie whose nodes carry a failure link and the number of
pieces that greedy longest-match splitting has settled when matching falls back
along it. Reading a word once, character by character, then gives the number of
its pieces; the pieces themselves are never built.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.sentencepiece_codec import SPACE, default_model

CONTINUATION = "##"
CACHED_WORDS = 500_000
# Words with the white space character before them, if there is one.
WORDS = re.compile(r"\s?(?:\w+|[^\w\s])")
UNKNOWN = 1 << 40  # added to a count for each unknown token, so that one sum gives both


def word_piece_vocabulary(model_path: str) -> list[str]:
    """A SentencePiece model's pieces as word pieces: space-led ones start a word, others go on with ``##``.

    The bare space becomes the empty piece, after which a word starts with any other.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] if p[0] == SPACE else CONTINUATION + p for p in pieces if p == SPACE or p.strip(SPACE)]


class PieceCounter:
    """Counts a word's pieces. The empty piece, if in the vocabulary, starts words that no other piece starts."""

    def __init__(self, vocabulary: list[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # node 0: start of a word, node 1: after a piece
        self.ends = ends = set()
        for piece in vocabulary:
            inner = piece.startswith(CONTINUATION) and len(piece) > len(CONTINUATION)
            node = int(inner)
            for char in piece[len(CONTINUATION) * inner:]:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                node = self.next[node][char]
            ends.add(node)
        self.fallback = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        if 0 in ends:
            self.fallback[0], self.popped[0] = 1, 1
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.fallback[child], self.popped[child] = 1, 1
                    continue
                back, settled = self.fallback[node], self.popped[node]
                while back >= 0 and char not in self.next[back]:
                    settled += self.popped[back]
                    back = self.fallback[back]
                if back >= 0:
                    self.fallback[child], self.popped[child] = self.next[back][char], settled
        self.cache: dict[str, int] = {}

    def count(self, word: str, start: int = 0) -> int:
        """Number of greedy longest-match pieces of ``word``; 0 if the vocabulary cannot spell it."""
        arcs, fallback, popped = self.next, self.fallback, self.popped
        node, total = start, 0
        for char in word:
            while char not in arcs[node]:
                total += popped[node]
                node = fallback[node]
                if node < 0:
                    return 0
            node = arcs[node][char]
        while node != 1:
            total += popped[node]
            node = fallback[node]
            if node < 0:
                return 0
        return total

    def count_with_unknown(self, word: str, start: int = 0) -> int:
        """Like ``count``, with an unknown token for each character at which no piece starts."""
        total = at = 0
        node = start
        while at < len(word):
            first, end = node, at
            for place in range(at, len(word)):
                node = self.next[node].get(word[place])
                if node is None:
                    break
                if node in self.ends:
                    end = place + 1
            node = 1
            if end > at:
                total += 1
                at = end
            elif first == 0:
                total += 0 in self.ends
            else:
                total += 1 + UNKNOWN
                at += 1
        return total

    def cached(self, word: str) -> int:
        """Tokens of a match of ``WORDS``; one without white space before it goes on from the word before."""
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        spaced = word[0].isspace()
        plain, start = word[spaced:], int(not spaced)
        found = self.cache[word] = self.count(plain, start) or self.count_with_unknown(plain, start)
        return found


@lru_cache(maxsize=2)
def counter(model_path: str) -> PieceCounter:
    return PieceCounter(word_piece_vocabulary(model_path))


def token_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_tokens, n_unknown (long).

    Words are runs of letters, digits and underscores; any other character that
    is not white space is a word of its own. Words after white space start with a
    space-led piece, or with the bare space and any other piece; words that touch
    the one before go on with other pieces. Each character that no piece spells is
    one unknown token. Null and empty texts count 0. Other columns are not read.
    """
    path = model_path or default_model()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(path)
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column("text")):
                words = WORDS.findall(" " + (text.as_py() or ""))
                known = pieces.cache
                unknown, tokens = divmod(sum([known[w] if w in known else pieces.cached(w) for w in words]), UNKNOWN)
                rows[:, i] = len(words), tokens, unknown
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows)],
                                             names=["id", "n_words", "n_tokens", "n_unknown"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        each, f"id {id_type}, n_words long, n_tokens long, n_unknown long").withColumnRenamed("id", id_column)
