"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins and has a table with one value per bin;
a few pairs of features have a two-way table. A text's log-odds are the sum of
its table entries, so every judgement can be read off feature by feature. The
tables are learned by cyclic boosting: feature after feature gets a small step
from a shallow tree over its own bins, round after round, then the pairs do the
same on what the single features leave unexplained.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from maintspend.llm.sharing import shared
from maintspend.llm.words import balanced_sample, byte_texts

FEATURES = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "distinct_words",
            "top_word", "repeated_lines", "line_words", "lone_symbols", "stops", "repeats_in_row", "short_words")
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
# ASCII punctuation that ordinary prose seldom uses.
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~!"))


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n, counts = len(text), len(words), Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        np.log1p(n), sum(map(len, words)) / n,
        bytes_of[_UPPER].sum() / size, bytes_of[_DIGIT].sum() / size, bytes_of[_SYMBOL].sum() / size,
        len(counts) / n, max(counts.values()) / n,
        1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(c for w, c in counts.items() if len(w) == 1 and not w.isalnum()) / n,
        bytes_of[46] / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(c for w, c in counts.items() if len(w) <= 3) / n,
    ]


@dataclass
class QualityModel:
    """``cuts`` between the bins of each feature, their ``tables``, two-way ``pairs`` and the ``base`` log-odds."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, features[:, i], side="right") for i, c in enumerate(self.cuts)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total


def _gain(gradient, curvature):
    return gradient ** 2 / (curvature + 1.0)


def _tree_step(gradient: np.ndarray, curvature: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton step per bin of a tree that cuts the bins into up to ``leaves`` runs, best cut first."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(curvature))
    runs = [(0, len(gradient))]
    while len(runs) < leaves:
        best = (1e-9, None, None)
        for a, b in runs:
            cut = np.arange(a + 1, b)
            if len(cut):
                gains = _gain(g[cut] - g[a], h[cut] - h[a]) + _gain(g[b] - g[cut], h[b] - h[cut]) \
                    - _gain(g[b] - g[a], h[b] - h[a])
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), int(cut[k]), (a, b)), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = best[2]
        runs.remove((a, b))
        runs += [(a, best[1]), (best[1], b)]
    step = np.zeros(len(gradient))
    for a, b in runs:
        step[a:b] = -(g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return step


def _cross_step(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and Newton step of the best tree that cuts both features of a pair once."""
    def quarters(values):
        low = values.cumsum(0).cumsum(1)[:-1, :-1]
        left, top, total = values.sum(1).cumsum()[:-1, None], values.sum(0).cumsum()[None, :-1], values.sum()
        return np.stack([low, left - low, top - low, total - left - top + low])

    step = np.zeros_like(gradient)
    if min(gradient.shape) < 2:
        return 0.0, step
    g, h = quarters(gradient), quarters(curvature)
    gains = _gain(g, h).sum(0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = -g[:, i, j] / (h[:, i, j] + 1.0)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = values
    return float(gains[i, j]), step


def train(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 150, rate: float = 0.15,
          n_bins: int = 32, n_pairs: int = 6) -> QualityModel:
    """Learn the tables from feature rows with labels 0 and 1."""
    share = (np.dot(weights, labels) + 0.5) / (weights.sum() + 1)
    cuts = [np.unique(np.quantile(f, np.arange(1, n_bins) / n_bins)) if len(f) else np.zeros(0) for f in features.T]
    model = QualityModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    odds = model.log_odds(bins)

    def slopes():
        p = 1 / (1 + np.exp(-odds))
        return weights * (p - labels), weights * p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], s, len(table)) for s in slopes())
            step = rate * _tree_step(g, h)
            table += step
            odds += step[bins[:, i]]

    def crossed(i, j):
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[:, i] * shape[1] + bins[:, j]
        return (np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: -_cross_step(*crossed(*p))[0])
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked[:n_pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _cross_step(*crossed(i, j))[1]
            table += step
            odds += step[bins[:, i], bins[:, j]]
    return model


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t) for t in byte_texts(texts)], pa.list_(pa.float64()))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", per_class: int = 5000) -> QualityModel:
    """Train on at most ``per_class`` documents of each label, chosen by a hash of their ids.

    Each class is weighted back to its share of ``labels``, so that scores are
    probabilities among documents like the labelled ones.
    """
    sample = balanced_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_class)
    rows = sample.select(_features(text_col).alias("features"), F.col(label_col).cast("int").alias("label")).collect()
    totals = {r[0]: r[1] for r in labels.groupBy(F.col(label_col).cast("int")).count().collect()}
    y = np.array([r.label for r in rows], int)
    seen = np.bincount(y, minlength=2)
    weights = np.array([totals[label] / seen[label] for label in y])
    weights *= len(y) / max(weights.sum(), 1e-9)
    return train(np.array([r.features for r in rows], float).reshape(-1, len(FEATURES)), y, weights)


def quality_column(model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is of good quality; texts without words score like the worst bins they fall in."""
    common_data = shared(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t) for t in byte_texts(texts)], float).reshape(-1, len(FEATURES))
        odds = common_data.value.log_odds(common_data.value.bins(features))
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return scores(text)
