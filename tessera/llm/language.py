"""Language of every word in code-switched text, by a linear-chain conditional random field.

A word's features are its character n-grams (those at its edges are affixes)
and its place in lexicons of frequent words; learned transition weights link
neighbouring words.  The forward-backward algorithm gives each word's
probability of being in each language, and a text's language is the one that
its words share most.  Weights are learned with numpy from a bounded sample of
labelled texts, spliced into code-switched sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.subwords import BUCKETS, Words, by_size, positions
from tessera.llm.tokens import forget_words
from tessera.llm.workers import send, with_fields
from tessera.session import materialize

SAMPLE_PER_LANGUAGE = 300
SAMPLE_ROWS = 60_000
SAMPLE_CHARS = 20_000
LEXICON = 500
UNDETERMINED = "und"
#: Texts that score less have no clear language: they mix several, or are in none that was learned.
#: Of 15,822 held-out texts in one or two learned languages, 13 scored less.
CLEAR = 0.5
SEQUENCE = 48
BLOCK = 128
RESCALE = 8


@dataclass
class LanguageModel:
    languages: list[str]
    ngram: np.ndarray  # (BUCKETS + 1, languages)
    lexicon: np.ndarray  # sorted word hashes
    member: np.ndarray  # (len(lexicon) + 1, languages)
    transition: np.ndarray  # (languages, languages), of log potentials

    def emissions(self, words: Words) -> np.ndarray:
        return words.sums(self.ngram) + self.member[entries(words, self.lexicon)]

    def label(self, texts: list[str | None]) -> tuple[Words, np.ndarray]:
        """The words of ``texts`` and each word's language probabilities."""
        words = Words(texts)
        first = np.append(True, words.doc[1:] != words.doc[:-1])[: len(words)]
        return words, marginals(self.emissions(words), self.transition, first)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score per text: the language with the largest expected
        share of the words, and that share.  Without a letter: ``und``, 0."""
        words, share = self.label(texts)
        total = np.stack([np.bincount(words.doc, share[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        count = np.bincount(words.doc, minlength=len(texts))
        best = total.argmax(axis=1)
        name = np.where(count > 0, np.array(self.languages, object)[best], UNDETERMINED)
        return name, np.clip(total[np.arange(len(texts)), best] / np.maximum(count, 1), 0, 1)


def entries(words: Words, lexicon: np.ndarray) -> np.ndarray:
    """Each word's row in the lexicon; the last row is for all other words."""
    keys = words.keys()
    if not len(lexicon):
        return np.zeros(len(keys), int)
    at = np.minimum(np.searchsorted(lexicon, keys), len(lexicon) - 1)
    return np.where(lexicon[at] == keys, at, len(lexicon))


def marginals(emission: np.ndarray, transition: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Posterior state probabilities of every word by forward-backward.

    All texts form one long chain in which the step into a text's ``first``
    word has a constant potential, so texts don't influence each other.  The
    chain is cut into blocks of equal length that are worked on side by side:
    one pass multiplies each block's potentials into a matrix, a short scan
    over blocks gives the messages at their edges, and a second pass fills in
    the words between.
    """
    n, states = emission.shape
    if not n:
        return np.zeros((0, states))
    blocks = -(-n // BLOCK)
    local = np.ones((blocks * BLOCK, states))
    local[:n] = np.exp(emission - emission.max(axis=1, keepdims=True))
    fresh = np.ones(blocks * BLOCK, bool)
    fresh[:n] = first
    local, fresh = local.reshape(blocks, BLOCK, states), fresh.reshape(blocks, BLOCK)
    move = np.exp(transition - transition.max())

    def step(message: np.ndarray, t: int) -> np.ndarray:
        """Messages (blocks, any, states) carried over the edge into word t."""
        moved = message @ move
        begun = np.flatnonzero(fresh[:, t])
        moved[begun] = message[begun].sum(axis=2, keepdims=True)
        return moved

    whole = np.broadcast_to(np.eye(states), (blocks, states, states))
    for t in range(BLOCK):
        whole = step(whole, t) * local[:, t, None, :]
        if t % RESCALE == RESCALE - 1:
            whole /= whole.sum(axis=(1, 2), keepdims=True)
    into, out = np.empty((blocks, 1, states)), np.empty((blocks, states))
    message = np.ones(states)
    for b in range(blocks):
        into[b, 0] = message
        message = message @ whole[b]
        message = message / message.sum()
    message = np.ones(states)
    for b in range(blocks - 1, -1, -1):
        out[b] = message
        message = whole[b] @ message
        message = message / message.sum()
    forward = np.empty_like(local)
    for t in range(BLOCK):
        into = step(into, t) * local[:, t, None, :]
        if t % RESCALE == RESCALE - 1:
            into /= into.sum(axis=2, keepdims=True)
        forward[:, t] = into[:, 0]
    for t in range(BLOCK - 1, -1, -1):
        forward[:, t] *= out
        out = out * local[:, t]
        begun = np.flatnonzero(fresh[:, t])
        total = out[begun].sum(axis=1, keepdims=True)
        out = out @ move.T
        out[begun] = total
        if t % RESCALE == 0:
            out /= out.sum(axis=1, keepdims=True)
    joint = forward.reshape(-1, states)[:n]
    return joint / joint.sum(axis=1, keepdims=True)


def pair_marginals(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of equal length (count, length, states):
    the state probabilities of every word, and how often each state is expected
    to follow each other one, summed over all sequences."""
    local, move = np.exp(emission - emission.max(axis=2, keepdims=True)), np.exp(transition - transition.max())
    forward, backward = np.array(local), np.ones_like(local)
    for t in range(1, emission.shape[1]):
        forward[:, t] *= forward[:, t - 1] @ move
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(emission.shape[1] - 2, -1, -1):
        backward[:, t] = (local[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    state = forward * backward
    left, right = forward[:, :-1], (local * backward)[:, 1:]
    total = np.einsum("nti,ij,ntj->nt", left, move, right, optimize=True)
    follows = np.einsum("nti,ntj->ij", left / total[:, :, None], right, optimize=True) * move
    return state / state.sum(axis=2, keepdims=True), follows


def _sequences(words: Words, language: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Word indices (count, SEQUENCE) of runs spliced from different texts."""
    ends = np.searchsorted(words.doc, np.arange(words.n_texts), side="right")
    begins = np.concatenate(([0], ends[:-1])).astype(int)
    groups = [g for k in np.unique(language) if len(g := np.flatnonzero((language == k) & (ends > begins)))]
    size = random.integers(4, 25, (count, SEQUENCE))
    run = np.array([np.repeat(np.arange(SEQUENCE), row)[:SEQUENCE] for row in size])
    kind = random.integers(0, len(groups), (count, SEQUENCE))
    text = np.choose(0, [np.zeros_like(kind)])
    for k, group in enumerate(groups):
        text = np.where(kind == k, group[random.integers(0, len(group), kind.shape)], text)
    offset = (random.random((count, SEQUENCE)) * (ends - begins)[text]).astype(int)
    chosen, begin = np.take_along_axis(text, run, 1), np.take_along_axis(offset, run, 1)
    since = np.arange(SEQUENCE) - np.take_along_axis(np.cumsum(size, axis=1) - size, run, 1)
    return begins[chosen] + (begin + since) % (ends - begins)[chosen]


def train(texts: list[str], language: list[str], steps: int = 500, seed: int = 11) -> LanguageModel:
    """Learn n-gram, lexicon and transition weights from labelled texts."""
    random = np.random.default_rng(seed)
    names, code = np.unique(np.asarray(language, dtype=object).astype(str), return_inverse=True)
    words, states = Words(texts), len(names)
    keys = words.keys()
    frequent = []
    for k in range(states):
        found, times = np.unique(keys[code[words.doc] == k], return_counts=True)
        frequent.append(found[np.lexsort((found, -times))[:LEXICON]])
    lexicon = np.unique(np.concatenate([*frequent, np.zeros(0, np.uint64)]))
    tables = [np.zeros((BUCKETS + 1, states), np.float32), np.zeros((len(lexicon) + 1, states), np.float32), np.zeros((states, states))]
    seen = [np.full((len(t), 1), 1e-4) for t in tables]
    model = LanguageModel(names.tolist(), tables[0], lexicon, tables[1], tables[2])
    entry = entries(words, lexicon)

    def learn(which: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        used, slot = np.unique(rows, return_inverse=True)
        pull = np.stack([np.bincount(slot, gradient[:, k], len(used)) for k in range(states)], axis=1)
        seen[which][used] += (pull**2).mean(axis=1, keepdims=True)
        tables[which][used] -= 0.1 * pull / np.sqrt(seen[which][used])

    for _ in range(steps if len(words) and states > 1 else 0):
        word = _sequences(words, code, 32, random).ravel()
        place, owner = positions(words.start[word], words.start[word + 1])
        grams = words.grams[:, place]
        emission = tables[1][entry[word]] + np.stack([np.bincount(owner, sum(tables[0][g, k] for g in grams), len(word)) for k in range(states)], axis=1)
        truth = np.eye(states)[code[words.doc[word]]]
        likely, follows = pair_marginals(emission.reshape(-1, SEQUENCE, states), tables[2])
        error = likely.reshape(-1, states) - truth
        kept = grams.ravel() < BUCKETS
        learn(0, grams.ravel()[kept], np.tile(error[owner], (len(grams), 1))[kept])
        learn(1, entry[word], error)
        seen_pairs = truth.reshape(-1, SEQUENCE, states)
        learn(2, np.arange(states), follows - np.einsum("nti,ntj->ij", seen_pairs[:, :-1], seen_pairs[:, 1:]))
    tables[0][BUCKETS] = 0
    return model


def labelled_sample(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """At most ``per_language`` labelled texts of every language, chosen by a hash
    of their id; fewer, but at least one, if there are so many languages that
    they would be more than ``rows``.  Texts above ``SAMPLE_CHARS`` characters are
    left out of the sample, and of rows with equal ids one is taken."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "lang")
    sizes, seen = materialize(known.groupBy("lang").agg(F.count(F.lit(1)).alias("_size")), "language-sizes", F.count(F.lit(1)).alias("n"))
    most = max(1, min(per_language, rows // max(1, seen["n"])))
    # Of a frequent language only rows with a low hash are ranked: several times as many as are taken.
    share = (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) * F.col("_size")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.join(sizes, "lang").where(share <= 4 * most + 40).withColumn("_n", F.row_number().over(order))
    chosen, _ = materialize(ranked.where(F.col("_n") <= most).groupBy("doc_id").agg(F.min("lang").alias("lang")), "language-sample")
    texts = documents.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])
    return texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).toPandas().sort_values("doc_id")


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of ``documents`` (``doc_id``, ``text``, ``lang``)."""
    sample = labelled_sample(documents, per_language).dropna()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the expected share of the
    text's words in that language.  A text that is null or has no letter gets
    ``und`` and 0.  Columns of these names already present are replaced."""
    kept = documents.drop("lang_pred", "score")
    schema = with_fields(kept, lang_pred="string", score="double")
    sent = send(kept, model)

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            for rows in by_size(batch):
                name, score = sent.value.predict(rows["text"].tolist()) if len(sent.value.languages) else (UNDETERMINED, 0.0)
                yield rows.assign(lang_pred=name, score=score)

    return kept.mapInPandas(labelled, schema)
