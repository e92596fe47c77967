"""Toxicity scores from bags of subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling or an unseen inflection shares most of its vector with the known
form.  Word vectors are averaged over a window of words and a linear softmax
turns the average into a probability; the score of a text is that of its most
toxic window, so one abusive sentence counts as much in a long text as in a
short one.  Embeddings and softmax are trained jointly with numpy on a bounded
sample of labelled texts; scoring runs over whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.subwords import BUCKETS, Words, by_size, positions
from tessera.llm.tokens import forget_words
from tessera.llm.workers import send, with_fields

SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000
WINDOW = 10
DIMENSIONS = 8
EPOCHS = 16
#: Texts that score at least this much count as toxic.
REJECTED = 0.3


@dataclass
class ToxicityModel:
    """``weight`` is each n-gram's embedding projected on the difference of the
    two softmax columns: all that scoring needs of the embeddings."""

    weight: np.ndarray
    bias: float
    window: int

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last-plus-one word of each text's most toxic window, and
        its logit; a text without words has an empty window and the bias."""
        each = words.sums(self.weight) / np.maximum(words.gram_counts(), 1)
        # A word repeated on the spot adds nothing: junk like "go go go" isn't ten insults.
        again = (each[1:] == each[:-1]) & (words.doc[1:] == words.doc[:-1])
        each = np.where(np.append(False, again)[: len(each)], 0, each)
        total = np.concatenate(([0.0], np.cumsum(each, dtype=np.float64)))
        ends = np.searchsorted(words.doc, np.arange(words.n_texts), side="right")
        begins = np.concatenate(([0], ends[:-1])).astype(int)
        first = np.arange(len(words))
        last = np.minimum(first + self.window, ends[words.doc])
        # A text's last windows would be shorter than the others: they start earlier instead.
        first = np.maximum(np.minimum(first, last - self.window), begins[words.doc])
        value = (total[last] - total[first]) / np.maximum(last - first, 1)
        logit = np.full(words.n_texts, self.bias)
        low, high = begins.copy(), begins.copy()
        filled = np.flatnonzero(ends > begins)
        if len(filled):
            top = np.zeros(words.n_texts)
            top[filled] = np.maximum.reduceat(value, begins[filled])
            logit += top
            best = np.flatnonzero(value == top[words.doc])[::-1]  # reversed: the first of equal windows is written last
            low[words.doc[best]], high[words.doc[best]] = first[best], last[best]
        return low, high, logit

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.windows(Words(texts, digits=True))[2], -40, 40)))


def train(texts: list[str], toxic: np.ndarray, window: int = WINDOW, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Fit n-gram embeddings and the softmax on labelled texts.

    The first quarter of the epochs averages random windows of every text;
    afterwards each text is represented by the window that scores highest so
    far, which is where a toxic text differs from a clean one.
    """
    random = np.random.default_rng(seed)
    words = Words(texts, digits=True)
    counts = np.maximum(words.gram_counts(), 1)
    embedding = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embedding[BUCKETS] = 0
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2)
    seen = np.full(BUCKETS + 1, 1e-6, np.float32)
    label = np.asarray(toxic).astype(int)
    ends = np.searchsorted(words.doc, np.arange(len(texts)), side="right")
    begins = np.concatenate(([0], ends[:-1])).astype(int)
    usable = np.flatnonzero(ends > begins)

    def model() -> ToxicityModel:
        weight = embedding @ (softmax[:, 1] - softmax[:, 0])
        return ToxicityModel(weight.astype(np.float32), float(offset[1] - offset[0]), window)

    for epoch in range(epochs if len(usable) else 0):
        if epoch < epochs // 4:
            low = begins + (random.random(len(texts)) * np.maximum(ends - begins - window + 1, 1)).astype(int)
            high = np.minimum(low + window, ends)
        else:
            low, high, _ = model().windows(words)
        order = random.permutation(usable)
        for batch in np.array_split(order, max(1, len(order) // 32)):
            word, text = positions(low[batch], high[batch])
            place, owner = positions(words.start[word], words.start[word + 1])
            share = (1 / counts[word] / (high - low)[batch][text])[owner]
            grams = words.grams[:, place].ravel()
            kept = grams < BUCKETS
            grams, share, sample = grams[kept], np.tile(share, len(words.grams))[kept], np.tile(text[owner], len(words.grams))[kept]
            used, slot = np.unique(grams, return_inverse=True)
            mix = [np.bincount(sample, share * embedding[grams, d], len(batch)) for d in range(DIMENSIONS)]
            bag = np.stack(mix, axis=1)
            logits = bag @ softmax + offset
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(batch)), label[batch]] -= 1
            pull = np.stack([np.bincount(slot, share * wrong[sample, c], len(used)) for c in (0, 1)], axis=1)
            step = pull @ softmax.T
            seen[used] += (step**2).mean(axis=1)
            softmax -= 0.05 * (bag.T @ wrong)
            offset -= 0.02 * wrong.sum(axis=0)
            embedding[used] -= 0.3 * step / np.sqrt(seen[used])[:, None]
    return model()


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> pd.DataFrame:
    """At most ``per_class`` texts of each label, chosen by a hash of their id;
    of rows with equal ids one is taken.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Texts above
    ``SAMPLE_CHARS`` characters are left out of the sample, which bounds what
    the driver holds.  Ids are chosen before the texts are read, so the
    corpus is scanned once and never shuffled.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = documents.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    # At most 2 * per_class rows of two numbers: small at any input size.
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return found.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas().sort_values("doc_id")


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents."""
    sample = labelled_sample(documents, labels, per_class)
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``documents`` with a ``double`` column ``score``: the probability that
    the whole text is toxic.  A null or empty text gets the model's prior.
    A column of that name already present is replaced."""
    kept = documents.drop(score)
    schema = with_fields(kept, **{score: "double"})
    sent = send(kept, model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            for rows in by_size(batch):
                yield rows.assign(**{score: sent.value.score(rows["text"].tolist())})

    return kept.mapInPandas(scored, schema)
