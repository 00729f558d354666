"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its share after the word before it,
its share in the corpus and a floor for unseen words. How far a context can be
trusted depends on how often it occurs, so each bucket of context frequency has
mixture weights of its own. They are learned by expectation-maximisation on
counts from which the very occurrence to be predicted is deleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.blocks import Blocks, answered, mixed, packed, unpacked, word_hashes

END = np.uint64(0x5851F42D4C957F2C)  # ends a text and comes before its first word
PAIR = np.uint64(0x2545F4914F6CDD1D)
ONE = np.uint64(1)
TOP = np.uint64(1 << 63)
BUCKETS = 64
STEPS = 8  # deleted counts are gathered in steps of an eighth of a doubling
NEVER = -999
WIDE = 2048  # room for the steps when three numbers become one
TOKENS, KINDS = -1, -2


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (even) and of each with the one before it (odd), and the texts' lengths with their ends."""
    words, per_text = word_hashes(texts, fold_case=True)
    tokens = np.full(len(words) + len(texts), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), per_text)] = words & ~ONE
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, mixed(before * PAIR + tokens) | ONE, per_text + 1


class _Counted:
    """A block's tokens with the corpus-wide counts of words, pairs and contexts."""

    def __init__(self, docs: pa.Table, answers: pa.Table):
        tokens, pairs, self.lengths = _tokens(docs["text"].to_pylist())
        keys, which = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        totals = np.concatenate([unpacked(d) for d in answers["data"].to_pylist()])
        self.kinds = int((((totals & TOP) > 0) & (keys & ONE == 0) & (totals != TOP)).sum())
        counts = (totals & ~TOP).astype(np.int64)[which]
        self.word, self.pair = counts[:len(tokens)], counts[len(tokens):]
        # Each text starts after an end, whose count is also the number of texts.
        end = self.word[self.lengths[0] - 1]
        self.context = np.concatenate([[end], self.word[:-1]])
        self.training = np.repeat(~docs["held_out"].to_numpy(), self.lengths)


def _asked(docs: pa.Table) -> tuple[np.ndarray, ...]:
    tokens, pairs, lengths = _tokens(docs["text"].to_pylist())
    keys, which = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    training = np.tile(np.repeat(~docs["held_out"].to_numpy(), lengths), 2)
    return keys, np.bincount(which[training], minlength=len(keys)).astype(np.uint64)


def _sums(keys: np.ndarray, data: list[bytes], cuts: np.ndarray):
    """The corpus-wide count of each key; its top bit is set for one block only, so that kinds can be counted."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    # Sums stay exact: a double holds whole numbers up to 2**53.
    totals = np.bincount(which, weights=np.concatenate([unpacked(d) for d in data]))
    totals = totals.astype(np.uint64)[which]
    totals[first] |= TOP
    for begin, end in zip(cuts, cuts[1:]):
        yield packed(totals[begin:end])


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts that occur up to once, twice, four times, ..."""
    return np.ceil(np.log2(np.maximum(context, 1))).astype(np.int64)


def _step(ratio: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.round(STEPS * np.log2(ratio)), NEVER).astype(np.int64)


def _deleted_counts(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """How often a bucket's training tokens have which shares once they are deleted from the counts themselves."""
    seen = _Counted(docs, answers)
    use = seen.training
    word, pair, context = seen.word[use], seen.pair[use], seen.context[use]
    shares = _step((pair - 1) / np.maximum(context - 1, 1)), _step(word - 1.0)
    codes, n = np.unique((_bucket(context) * WIDE + shares[0] + WIDE // 2) * WIDE + shares[1] + WIDE // 2, return_counts=True)
    found = np.column_stack([codes // WIDE**2, codes // WIDE % WIDE - WIDE // 2, codes % WIDE - WIDE // 2])
    found = np.concatenate([found, [[TOKENS, 0, 0], [KINDS, 0, 0]]])
    n = np.concatenate([n, [int(use.sum()), seen.kinds]]).astype(np.int64)
    return pa.table([*found.T, n], names=["bucket", "pair_step", "word_step", "n"])


def mixture_weights(bucket: np.ndarray, pair_step: np.ndarray, word_step: np.ndarray, n: np.ndarray,
                    rounds: int = 100) -> np.ndarray:
    """Tokens and kinds of the corpus, then the weights of pair, word and floor for each bucket."""
    tokens, kinds = (int(n[bucket == k].sum()) for k in (TOKENS, KINDS))
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    for b in np.unique(bucket[bucket >= 0]):
        rows = bucket == b
        shares = np.column_stack([
            np.where(pair_step[rows] == NEVER, 0, 2.0 ** (pair_step[rows] / STEPS)),
            np.where(word_step[rows] == NEVER, 0, 2.0 ** (word_step[rows] / STEPS)) / max(tokens - 1, 1),
            np.full(rows.sum(), 1 / (kinds + 1))])
        mix = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = shares * mix
            mix = (parts / parts.sum(axis=1, keepdims=True) * n[rows, None]).sum(axis=0) / n[rows].sum()
        mix[2] = max(mix[2], 1e-6)
        weights[b] = mix / mix.sum()
    return np.concatenate([[tokens, kinds], weights.ravel()])


def _learn(rows: pa.Table) -> pa.Table:
    found = mixture_weights(*(rows[c].to_numpy() for c in ("bucket", "pair_step", "word_step", "n")))
    return pa.table({"weights": pa.array([found.tobytes()], pa.binary())})


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    model = np.frombuffer(answers["data"][0].as_py())
    tokens, kinds, weights = model[0], model[1], model[2:].reshape(BUCKETS, 3)
    seen = _Counted(docs, answers.slice(1))
    mix = weights[_bucket(seen.context)]
    share = (mix[:, 0] * seen.pair / np.maximum(seen.context, 1) + mix[:, 1] * seen.word / max(tokens, 1)
             + mix[:, 2] / (kinds + 1))
    base = np.log10((seen.word + 0.5) / (tokens + 0.5 * (kinds + 1)))
    begins = np.cumsum(seen.lengths) - seen.lengths
    return pa.table({
        "id": docs["id"], "held_out": docs["held_out"], "n_tokens": pa.array(seen.lengths, pa.int64()),
        "n_known": pa.array(np.add.reduceat((seen.word > 0).astype(np.int64), begins)),
        "train_tokens": pa.array(np.full(len(begins), int(tokens))),
        "base_score": pa.array(np.add.reduceat(base, begins)), "score": pa.array(np.add.reduceat(np.log10(share), begins))})


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows where ``held_out`` is not true and scores all. Tokens
    are the words with A-Z as a-z, and an end after each text; null and empty
    texts have the end alone. ``score`` is the model's log10 probability of the
    whole text, ``base_score`` that of single words with half a count added to
    each. Words unseen in training share one probability.
    """
    blocks = Blocks(docs, id_column, text_column, {"held_out": F.coalesce(held_out, F.lit(False))})
    counts = answered(blocks.ask(_asked), _sums)
    deleted = blocks.each(_deleted_counts, "bucket long, pair_step long, word_step long, n long", counts)
    # The rows that meet here are kinds of deleted counts, some ten thousand for any corpus.
    learned = (deleted.groupBy("bucket", "pair_step", "word_step").agg(F.sum("n").alias("n"))
               .groupBy().applyInArrow(_learn, "weights binary"))
    to_all = learned.select(F.explode(F.sequence(F.lit(0), F.lit(blocks.count - 1))).alias("block"),
                            F.lit(-1).alias("owner"), F.col("weights").alias("data"))
    return blocks.each(_score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double", to_all.union(counts)).withColumnRenamed("id", id_column)
