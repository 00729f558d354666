"""Remove passages that an earlier text already has, word for word.

Hashing every window of a corpus to find repeats costs far more than the few
repeats are worth. Short anchors are hashed only at positions whose remainder by
a period lies in a difference cover, a set that has every remainder as a
difference of two members. Whatever two places a long passage repeats at, some
anchor inside then stands at a covered position in both. Only windows around
anchors that several blocks share are extended to their full length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkcast.llm.blocks import BASE, LAST_ID, Blocks, answered, rolling, unpacked, word_hashes

WINDOW_WORDS = 20
# Each remainder by 13 is the difference of two of these.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
SECOND_BASE = 0xD6E8FEB86659FD93


def _places(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block, its position in its text and how many words follow up to the text's end."""
    begins = np.repeat(np.cumsum(per_text) - per_text, per_text)
    position = np.arange(len(begins)) - begins
    return position, np.repeat(per_text, per_text) - position


def _anchors(words: np.ndarray, per_text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors at covered positions."""
    width = window - PERIOD + 1
    position, left = _places(per_text)
    starts = np.flatnonzero(np.isin(position % PERIOD, COVER) & (left >= width) & (position + left >= window))
    return starts, rolling(words, width)[starts] if len(starts) else np.empty(0, np.uint64)


def _shared(keys: np.ndarray, data: list[bytes], cuts: np.ndarray):
    """One byte for each key: whether another block asked for it too."""
    _, which, blocks = np.unique(keys, return_inverse=True, return_counts=True)
    several = (blocks > 1)[which]
    for begin, end in zip(cuts, cuts[1:]):
        yield np.packbits(several[begin:end]).tobytes() + (end - begin).astype("<i8").tobytes()


def _flags(answers: pa.Table) -> np.ndarray:
    """The bits of ``_shared`` for all of a block's keys, in order."""
    parts = [np.unpackbits(np.frombuffer(d[:-8], np.uint8), count=int.from_bytes(d[-8:], "little"))
             for d in answers["data"].to_pylist()] if answers.num_rows else []
    return np.concatenate(parts).astype(bool) if parts else np.empty(0, bool)


def _elsewhere_first(keys: np.ndarray, data: list[bytes], cuts: np.ndarray):
    """The windows (both hashes) that a smaller id in another block has too."""
    pairs = [unpacked(d, np.int64).reshape(2, -1) for d in data]
    second, ids = np.concatenate(pairs, axis=1)
    order = np.lexsort((ids, second, keys))
    same = (keys[order][1:] == keys[order][:-1]) & (second[order][1:] == second[order][:-1])
    late = np.zeros(len(keys), bool)
    late[order[1:]] = same
    for begin, end in zip(cuts, cuts[1:]):
        here = late[begin:end]
        yield keys[begin:end][here].tobytes() + second[begin:end][here].tobytes()


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed, kept_text.

    A word goes if some window of ``window_words`` consecutive words around it
    also starts earlier: in a text with a smaller id, or earlier in the same
    text. Windows are judged on the texts as given. Kept words are joined by one
    space. Null texts have no words. Rows with the same id count in the order of
    their texts; rows without an id come last, in an order that their texts fix. ``window_words`` is 13 or more.
    """
    if window_words < PERIOD:
        raise ValueError(f"window_words must be at least {PERIOD}")
    blocks = Blocks(docs, id_column, text_column)

    def anchors(table: pa.Table) -> tuple[np.ndarray, ...]:
        return (np.unique(_anchors(*word_hashes(table["text"].to_pylist()), window_words)[1]),)

    def windows(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
        words, per_text = word_hashes(table["text"].to_pylist())
        starts, hashes = _anchors(words, per_text, window_words)
        keys = np.unique(hashes)
        starts = starts[_flags(answers)[np.searchsorted(keys, hashes)]] if len(keys) else starts
        # A window reaches from PERIOD - 1 words before an anchor up to the anchor itself.
        marks = np.zeros(len(words) + 1, dtype=np.int32)
        np.add.at(marks, np.maximum(starts - PERIOD + 1, 0), 1)
        np.add.at(marks, starts + 1, -1)
        near = np.flatnonzero((np.cumsum(marks)[:-1] > 0) & (_places(per_text)[1] >= window_words))
        first, second = (rolling(words, window_words, b)[near] if len(near) else np.empty(0, np.uint64)
                         for b in (BASE, SECOND_BASE))
        keys, at = np.unique(first, return_index=True)  # the first place in the block has the smallest id
        ids = np.repeat(table["id"].fill_null(LAST_ID).to_numpy(), per_text)[near]
        return keys, second[at].view(np.int64), ids[at]

    def kept(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        words, per_text = word_hashes(texts)
        starts = np.flatnonzero(_places(per_text)[1] >= window_words)
        first, second = (rolling(words, window_words, b)[starts] if len(starts) else np.empty(0, np.uint64)
                         for b in (BASE, SECOND_BASE))
        late = np.ones(len(starts), bool)
        late[np.unique(first, return_index=True)[1]] = False
        got = [np.frombuffer(d, dtype=np.uint64).reshape(2, -1) for d in answers["data"].to_pylist()] if answers.num_rows else []
        if got and (known := np.concatenate(got, axis=1)).size:
            at = np.minimum(np.searchsorted(known[0], first), known.shape[1] - 1)
            late |= (known[0][at] == first) & (known[1][at] == second)
        marks = np.zeros(len(words) + 1, dtype=np.int32)
        marks[starts[late]] += 1
        marks[starts[late] + window_words] -= 1
        gone = np.cumsum(marks)[:-1] > 0
        removed, texts_left, begin = [], [], 0
        for text, n in zip(texts, per_text.tolist()):
            drop = gone[begin:begin + n]
            begin += n
            removed.append(int(drop.sum()))
            own = text.encode("utf-8").split()
            texts_left.append(b" ".join([w for w, d in zip(own, drop.tolist()) if not d] if removed[-1] else own).decode("utf-8"))
        return pa.table({"id": table["id"], "n_words": pa.array(per_text, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts_left, pa.string())})

    shared = answered(blocks.ask(anchors), _shared)
    late = answered(blocks.ask(windows, shared), _elsewhere_first)
    return blocks.each(kept, "id long, n_words long, n_removed long, kept_text string", late).withColumnRenamed("id", id_column)
