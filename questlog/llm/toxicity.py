"""Toxicity scores from a bag of subwords.

Every word is the average of the vectors of its byte n-grams (with marks for the word's ends), a
document is the average of its words, and a linear softmax on that average gives the score.
Vectors and softmax are trained together. An unseen misspelling shares most n-grams with the
word it distorts, so it lands close to it.

The model is fitted on at most ``max_documents`` labelled rows, chosen by hash, so that training
fits one machine at any corpus size; scoring covers every row and whole texts.

Defined cases: null labels are ignored; a text without words gets the score of the average
vector zero, which is the softmax bias; without any labelled row every score is 0; repeated rows
are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.llm.words import (ALPHANUMERIC, Texts, pieces, sums_within, texts_of, word_values,
                                words_of)

MAX_DOCUMENTS = 5_000
BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5)
DIMENSION = 8
STEPS = 250
BATCH = 100
THRESHOLD = 0.3
#: N-grams seen in fewer training documents than this stay neutral; they would only be memorised.
LEAST_DOCUMENTS = 5


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every word, and where each word's n-grams begin."""
    texts = texts_of(words)
    lengths = np.diff(texts.offsets)
    # Write each word between two marks: <word>.
    offsets = texts.offsets + 2 * np.arange(len(texts.offsets))
    data = np.zeros(offsets[-1], np.uint64)
    data[np.arange(len(texts.data)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = \
        texts.data
    data[offsets[:-1]], data[offsets[1:] - 1] = 60, 62
    owner = np.repeat(np.arange(len(lengths)), lengths + 2)
    buckets, owners = [], []
    for size in GRAM_SIZES:
        count = max(len(data) - size + 1, 0)
        whole = owner[:count] == owner[len(owner) - count:]
        value = np.full(count, size, np.uint64)
        for i in range(size):
            value = (value ^ data[i:i + count]) * np.uint64(0x100000001B3)
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        buckets.append((value[whole] >> np.uint64(40)) % np.uint64(BUCKETS))
        owners.append(owner[:count][whole])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (np.concatenate(buckets)[order].astype(np.int64),
            np.searchsorted(owners[order], np.arange(len(lengths) + 1)))


class SubwordModel:
    """Trained scores per n-gram bucket; the softmax over two classes is a logistic function."""

    def __init__(self, gram_scores: np.ndarray, bias: float):
        self.gram_scores, self.bias = gram_scores, bias

    def score(self, texts: Texts) -> np.ndarray:
        words = words_of(texts, ALPHANUMERIC)
        encoded = word_values(texts, words).dictionary_encode()
        grams, first = subwords(encoded.dictionary)
        each = sums_within(self.gram_scores[grams], first) / np.maximum(np.diff(first), 1)
        total = sums_within(each[encoded.indices.to_numpy()], words.first)
        mean = total / np.maximum(np.diff(words.first), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50)))


def train(texts: Texts, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> SubwordModel:
    """Fit n-gram vectors and the softmax jointly by Adam on the log loss."""
    if not len(labels):
        return SubwordModel(np.zeros(BUCKETS), -50.0)
    rng = np.random.default_rng(seed)
    words = words_of(texts, ALPHANUMERIC)
    encoded = word_values(texts, words).dictionary_encode()
    ids = encoded.indices.to_numpy()
    grams, first = subwords(encoded.dictionary)
    params = [rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32),
              rng.normal(0, 0.1, (DIMENSION, 2)).astype(np.float32),
              np.log(np.maximum(np.bincount(labels, minlength=2), 0.5) / len(labels))
              .astype(np.float32)]
    pairs = np.unique(np.repeat(np.arange(len(labels)), np.diff(words.first)) << 32 | ids)
    seen_in = np.bincount(pairs & 0xFFFFFFFF, minlength=len(encoded.dictionary))
    common = np.bincount(grams, np.repeat(seen_in, np.diff(first)), BUCKETS) >= LEAST_DOCUMENTS
    params[0][~common] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    order = np.concatenate([rng.permutation(len(labels))
                            for _ in range(-(-steps * BATCH // len(labels)))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * BATCH:step * BATCH]
        grads = _gradients(params, rows, labels, words.first, ids, grams, first)
        grads[0][~common] = 0
        rate = 0.05 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    vectors, softmax, bias = params
    toward = softmax[:, 1].astype(np.float64) - softmax[:, 0]
    return SubwordModel(vectors @ toward, float(bias[1] - bias[0]))


def _gradients(params, rows, labels, doc_first, ids, grams, first):
    vectors, softmax, bias = params
    counts = np.diff(doc_first)[rows]
    at = np.concatenate([np.arange(doc_first[r], doc_first[r + 1]) for r in rows])
    used, word = np.unique(ids[at], return_inverse=True)
    doc = np.repeat(np.arange(len(rows)), counts)
    sizes = np.diff(first)[used]
    gram = np.concatenate([grams[first[u]:first[u + 1]] for u in used]) if len(used) else \
        np.zeros(0, np.int64)
    word_of_gram = np.repeat(np.arange(len(used)), sizes)
    starts = np.cumsum(sizes) - sizes
    word_vectors = (np.add.reduceat(vectors[gram], starts) / sizes[:, None] if len(used)
                    else np.zeros((0, DIMENSION)))
    share = (1 / counts[doc]).astype(np.float32)
    means = np.zeros((len(rows), DIMENSION), np.float32)
    for d in range(DIMENSION):
        means[:, d] = np.bincount(doc, share * word_vectors[word, d], len(rows))
    logits = means @ softmax + bias
    odds = np.exp(logits - logits.max(1, keepdims=True))
    error = odds / odds.sum(1, keepdims=True)
    error[np.arange(len(rows)), labels[rows]] -= 1
    error /= len(rows)
    back = error @ softmax.T
    grad = np.zeros_like(vectors)
    for d in range(DIMENSION):
        per_word = np.bincount(word, share * back[doc, d], len(used)) / sizes
        grad[:, d] = np.bincount(gram, per_word[word_of_gram], BUCKETS)
    return grad, means.T @ error, error.sum(0)


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
        max_documents: int = MAX_DOCUMENTS) -> SubwordModel:
    """Train on labelled documents for which ``learn`` holds, at most ``max_documents``."""
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if learn is not None:
        known = known.where(learn)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("toxic").cast("int")).toArrow().sort_by("doc_id"))
    return train(texts_of(rows["text"]), rows["toxic"].to_numpy().astype(np.int64))


def toxicity_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = model.score(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
