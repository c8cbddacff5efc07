"""Toxicity by logistic regression over hashed word features, fitted by FTRL-proximal.

Features are words, their leading letters (so that inflected forms share a
weight), pairs of neighbouring words and pairs with one word between them, each
hashed to one of ``2**BITS`` weights.  Every weight has a learning rate of its own,
and the L1 penalty keeps all but a few at zero, so the model is small enough to
send to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.llm.texts import BASE, find_words, mix, text_slices

BITS = 20
STEMS = (4, 6)  # bytes
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 0.1
PASSES = 3
MOST_LABELS = 16_000
THRESHOLD = 0.3

_in_word = np.zeros(256, dtype=bool)
_in_word[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the text that each belongs to."""
    words = find_words(texts, _in_word, lower=True)
    hashes, owner = words.hashes(), words.owners()
    kinds = [(hashes, owner)]
    kinds += [(words.hashes(size), owner) for size in STEMS]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        pairs = hashes[:-gap] * np.uint64(BASE) + hashes[gap:]
        kinds.append((pairs[together], owner[gap:][together]))
    salted = [mix(h + np.uint64(i)) >> np.uint64(64 - BITS) for i, (h, _) in enumerate(kinds)]
    return np.concatenate(salted).astype(np.int64), np.concatenate([o for _, o in kinds])


class FtrlProximal:
    """Online logistic regression with a learning rate per weight and an L1 penalty."""

    def __init__(self, size: int):
        self.pull = np.zeros(size)  # summed gradients, corrected for the weights' moves
        self.squares = np.zeros(size)

    def weights(self, features: np.ndarray) -> np.ndarray:
        pull = self.pull[features]
        rate = (SMOOTHING + np.sqrt(self.squares[features])) / RATE + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / rate)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        slope = probability(weights.sum()) - label
        squares = self.squares[features]
        moved = (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / RATE
        self.pull[features] += slope - moved * weights
        self.squares[features] = squares + slope * slope


def probability(total):
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


BIAS = 1 << BITS


def fit_table(table: pa.Table) -> pa.Table:
    """Weights learned from labelled texts, in the order of their ids."""
    table = table.sort_by("doc_id").combine_chunks()
    batch = pa.record_batch([table.column("toxic").combine_chunks(), table.column("text").combine_chunks()],
                            names=["toxic", "text"])
    examples = []
    for labels, texts in text_slices(batch):
        features, owner = text_features(texts)
        order = np.argsort(owner, kind="stable")
        parts = np.split(features[order], np.searchsorted(owner[order], np.arange(1, len(texts))))
        examples += [(np.append(np.unique(part), BIAS).astype(np.int32), label)
                     for part, label in zip(parts, labels.to_pylist())]
    model = FtrlProximal(BIAS + 1)
    for _ in range(PASSES):
        for features, label in examples:
            model.learn(features, label)
    weights = model.weights(np.arange(BIAS + 1))
    used = np.flatnonzero(weights)
    return pa.table({"feature": used, "weight": weights[used]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> dict[int, float]:
    """Weights by feature, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The weights depend on each other, so one task fits them all.  It takes about
    ``most_labels`` labelled rows at most, chosen by a hash of their ids; more
    hardly improve the scores.  Null labels are left out; an id labelled twice
    counts as toxic if one label says so.  Without labels there are no weights.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    share = min(1.0, most_labels / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    fitted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy().applyInArrow(fit_table, "feature bigint, weight double"))
    return {r["feature"]: r["weight"] for r in fitted.collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id, score`` of every row: the probability that its text is toxic.

    An empty or null text gets the score of a text without known words; other
    columns are ignored.
    """
    features = np.array(sorted(weights), dtype=np.int64)
    values = np.array([weights[f] for f in features.tolist()])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        model = np.zeros(BIAS + 1)
        model[features] = values
        for batch in batches:
            for keys, texts in text_slices(batch):
                found, owner = text_features(texts)
                known = model[found] != 0
                pairs = np.unique(owner[known] << (BITS + 1) | found[known])
                totals = np.bincount(pairs >> (BITS + 1), minlength=len(texts),
                                     weights=model[pairs & (2 * BIAS - 1)])
                yield pa.record_batch([keys, pa.array(probability(totals + model[BIAS]))],
                                      names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
