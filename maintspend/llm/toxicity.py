"""Toxicity of texts from subword embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams, a passage the
average of its words, and a softmax over the passage vector tells toxic from
clean. Unseen words and misspellings share most n-grams with known ones. Vectors
and softmax are trained together. Labels belong to whole documents while insults
fill only a few words, so a document is judged by its most toxic passage, in
training as in scoring.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.llm.sharing import shared
from maintspend.llm.words import balanced_sample, byte_texts, plain_words

BUCKETS = 1 << 18  # rows of the table of n-gram vectors; n-grams are hashed to them
PASSAGE = 4  # words that are averaged
PIECE = 24  # characters of a word that are taken together
SHARED = 4  # characters that neighbouring pieces share, so that every n-gram is whole in one
_KNOWN_WORDS = 200_000  # word scores that a task remembers at once


def text_words(text: bytes) -> list[bytes]:
    """All words of the text in order; long ones, as in scripts without spaces, as pieces that share their edges."""
    words = plain_words(text)
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [piece for word in words for piece in (_pieces(word) if len(word) > PIECE else [word])]


def _pieces(word: bytes) -> list[bytes]:
    letters = word.decode(errors="ignore")
    return [letters[i:i + PIECE].encode() for i in range(0, max(1, len(letters) - SHARED), PIECE - SHARED)]


def ngrams(word: bytes) -> list[int]:
    """Rows of the word's character n-grams (3 to 5, with edge marks) and of the whole word."""
    marked = f"<{word.decode(errors='ignore')}>"
    grams = {marked} | {marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


@dataclass
class ToxicityModel:
    """``vectors`` of the n-grams, ``softmax`` weights (dimensions x 2) and ``bias`` (2)."""

    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to the margin of toxic over clean: averages are linear, so they can follow."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def margin(self) -> float:
        return float(self.bias[1] - self.bias[0])


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each passage's words in a text with at least one word, and which of them count.

    Passages start every half passage, so that each spot is well inside one. A
    word counts once in a passage: repeats would crowd the others out.
    """
    at = np.arange(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2)[:, None] + np.arange(PASSAGE)
    counts = at < len(words)
    at = np.minimum(at, len(words) - 1)
    inside = words[at]
    for i in range(1, PASSAGE):
        for k in range(i):
            counts[:, i] &= inside[:, i] != inside[:, k]
    return at, counts


def train(texts: list[bytes], labels: np.ndarray, dimensions: int = 8, steps: int = 60,
          rate: float = 0.3, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by AdaGrad on each document's most toxic passage."""
    rng = np.random.default_rng(seed)
    numbers: dict[bytes, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in text_words(t)], np.int64) for t in texts]
    used = [i for i, d in enumerate(docs) if len(d)]
    model = ToxicityModel(rng.normal(0, 0.1, (BUCKETS, dimensions)), rng.normal(0, 0.1, (dimensions, 2)), np.zeros(2))
    if not used or len(set(labels[used].tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model.softmax[:], model.bias[:] = 0, (0, np.log(share / (1 - share)))
        return model
    grams, ends = array("i"), array("q", [0])
    for word in numbers:
        grams.extend(ngrams(word))
        ends.append(len(grams))
    flat, at = np.asarray(grams), np.asarray(ends)
    size = np.diff(at)
    found = [passages(docs[i]) for i in used]
    words = np.concatenate([docs[i][at] for i, (at, _) in zip(used, found)])
    counts = np.concatenate([c for _, c in found])
    passage_at = np.append(0, np.cumsum([len(c) for _, c in found]))
    owner = np.repeat(np.arange(len(used)), np.diff(passage_at))
    y = labels[used].astype(float)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    seen = [np.full_like(p, 1e-8) for p in (model.vectors, model.softmax, model.bias)]
    for _ in range(steps):
        word_scores = np.add.reduceat(model.gram_scores()[flat], at[:-1]) / size
        scores = (word_scores[words] * counts).sum(axis=1) / PASSAGE
        top = np.flatnonzero(scores == np.maximum.reduceat(scores, passage_at[:-1])[owner])
        best = top[np.unique(owner[top], return_index=True)[1]]
        error = (1 / (1 + np.exp(-np.clip(scores[best] + model.margin(), -30, 30))) - y) * weight
        # Back through passage, word and n-gram averages to the vectors.
        per_word = np.bincount(words[best][counts[best]], np.repeat(error / PASSAGE, counts[best].sum(axis=1)), len(size)) / size
        hit = np.flatnonzero(per_word)
        per_gram = np.bincount(flat[_ranges(at[hit], size[hit])], np.repeat(per_word[hit], size[hit]), BUCKETS)
        rows = np.flatnonzero(per_gram)
        difference = model.softmax[:, 1] - model.softmax[:, 0]
        down = per_gram[rows] @ model.vectors[rows]
        for part, index, gradient in ((0, rows, np.outer(per_gram[rows], difference)),
                                      (1, slice(None), np.column_stack([-down, down])),
                                      (2, slice(None), np.array([-error.sum(), error.sum()]))):
            seen[part][index] += gradient ** 2
            (model.vectors, model.softmax, model.bias)[part][index] -= rate * gradient / np.sqrt(seen[part][index])
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
        text_col: str = "text", per_class: int = 1500) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each label, chosen by a hash of their ids.

    Training runs in one task, so the texts never reach Spark's driver, only the model does, with
    the vectors reduced to the one number per n-gram that scores depend on.
    """
    chosen = balanced_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_class)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, text) for batch in batches for label, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)))]
        model = train([text for _, text in rows], np.array([label for label, _ in rows], int))
        model = ToxicityModel(model.gram_scores()[:, None], np.array([[0.0, 1.0]]), model.bias)
        yield pa.record_batch({name: pa.array([getattr(model, name).tobytes()]) for name in ("vectors", "softmax", "bias")})

    # Sorting makes the model the same every time.
    parts = chosen.select(F.col(label_col).cast("int"), text_col, id_col).repartition(1).sortWithinPartitions(id_col, text_col) \
        .select(label_col, text_col).mapInArrow(trained, "vectors binary, softmax binary, bias binary").first()
    if parts is None:
        return train([], np.array([], int))
    vectors, softmax, bias = (np.frombuffer(part) for part in parts)
    return ToxicityModel(vectors.reshape(BUCKETS, -1), softmax.reshape(-1, 2), bias)


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic: that of its most toxic passage.

    Null texts and texts without words score 0.
    """
    common_data = shared(
        (model.gram_scores().astype(np.float32), model.margin()))
    known: dict[bytes, float] = {}

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        grams, margin = common_data.value
        out = np.zeros(len(texts))
        for row, text in enumerate(byte_texts(texts)):
            words = text_words(text)
            if not words:
                continue
            if len(known) > _KNOWN_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = float(grams[ngrams(word)].mean())
            at, counts = passages(np.fromiter(map(hash, words), np.int64, len(words)))
            means = (np.fromiter(map(known.__getitem__, words), float, len(words))[at] * counts).sum(axis=1) / PASSAGE
            out[row] = 1 / (1 + np.exp(-np.clip(means.max() + margin, -30, 30)))
        return pa.array(out)

    return scores(text)
