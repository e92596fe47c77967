"""Toxicity and language models: learning from invented words, odd texts, and inference against enumeration."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tessera.llm import language, toxicity
from tessera.llm.subwords import Words

ODD = [None, "", "...", "x", "word " * 30_000]


def _sentences(random, words, count, length=30):
    return [" ".join(random.choice(words, length)) for _ in range(count)]


@pytest.fixture(scope="module")
def toxic_texts():
    """Made up for the test: texts of harmless syllables, half of them with one insult."""
    random = np.random.default_rng(0)
    clean = _sentences(random, ["mela", "toru", "sani", "kevo", "lira", "dantu", "obri"], 400)
    return clean, [f"{t} {random.choice(['grubface', 'grubfaced', 'grubfac'])} {t[:40]}" for t in clean]


def test_toxicity_finds_unseen_spellings(toxic_texts):
    clean, toxic = toxic_texts
    model = toxicity.train(clean[:300] + toxic[:300], np.repeat([0, 1], 300))
    assert (model.score(clean[300:]) < toxicity.REJECTED).all()
    assert (model.score([t.replace("grubfac", "grubbfac") for t in toxic[300:]]) >= toxicity.REJECTED).all()
    odd = model.score(ODD)
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] == odd[2]


def test_score_column_keeps_rows_and_replaces_a_clash(spark, toxic_texts):
    clean, toxic = toxic_texts
    model = toxicity.train(clean[:50] + toxic[:50], np.repeat([0, 1], 50))
    rows = spark.createDataFrame([(1, None, "a"), (None, toxic[60], "b"), (1, "", None)], "doc_id long, text string, score string")
    found = toxicity.score_toxicity(rows, model)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == 3
    assert toxicity.score_toxicity(rows.limit(0), model).count() == 0


def test_toxicity_fit_reads_labels(spark, toxic_texts):
    clean, toxic = toxic_texts
    docs = spark.createDataFrame(list(enumerate(clean[:100] + toxic[:100])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert (model.score(toxic[200:]) >= toxicity.REJECTED).mean() > 0.9
    assert toxicity.fit(docs.limit(0), labels).score(["a"])[0] >= 0


def test_marginals_equal_enumeration():
    random = np.random.default_rng(1)
    emission, transition = random.normal(0, 2, (400, 3)), random.normal(0, 1, (3, 3))
    first = random.random(400) < 0.3
    first[0] = True
    got = language.marginals(emission, transition, first)
    cuts = [*np.flatnonzero(first), 400]
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 6:
            continue
        expected = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(emission[a + i, k] for i, k in enumerate(path)) + sum(transition[i, j] for i, j in zip(path, path[1:])))
            expected[np.arange(b - a), path] += weight
        np.testing.assert_allclose(expected / expected.sum(axis=1, keepdims=True), got[a:b], atol=1e-9)


def test_language_of_words_in_mixed_text(spark):
    random = np.random.default_rng(2)
    # Made up for the test: two languages told apart by their syllables.
    north, south = ["skarn", "hvelt", "drokk", "fjelm", "brask"], ["lalio", "minea", "sorella", "viaro", "tuani"]
    texts = _sentences(random, north, 150) + _sentences(random, south, 150)
    rows = spark.createDataFrame([(i, t, "no" if i < 150 else "so") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(rows)
    words, share = model.label(["skarn hvelt brasken drokk lalio mineas sorella viaro"])
    assert share.argmax(axis=1).tolist() == [0] * 4 + [1] * 4
    name, score = model.predict([*ODD, "hvelt 12", texts[-1]])
    assert name[:3].tolist() == ["und"] * 3 and name[-2:].tolist() == ["no", "so"]
    assert (score[:3] == 0).all() and ((score >= 0) & (score <= 1)).all()
    found = language.predict_language(rows.withColumnRenamed("lang", "lang_pred"), model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"] and found.count() == 301
    untrained = language.fit(rows.limit(0))
    assert {r.lang_pred for r in language.predict_language(rows, untrained).collect()} == {"und"}


def test_words_and_grams_stay_in_their_text():
    words = Words(["Aé b", None, "..", "aé"], digits=False)
    assert words.doc.tolist() == [0, 0, 3]
    keys = words.keys()
    assert keys[0] == keys[2] != keys[1]
    table = np.zeros(1 << 17 | 1, np.float32)
    table[:-1] = np.arange(1 << 17)
    sums = words.sums(table)
    assert sums[0] == sums[2]


def test_scores_depend_on_no_other_text(toxic_texts):
    clean, toxic = toxic_texts
    model = toxicity.train(clean[:200] + toxic[:200], np.repeat([0, 1], 200))
    # The second text starts with the word that the first one ends in.
    texts = ["mela grubface", "grubface toru sani", "", "grubface", "grubface", None, *toxic[200:240]]
    alone = np.array([model.score([t])[0] for t in texts])
    assert np.allclose(model.score(texts), alone) and np.allclose(model.score(texts[::-1])[::-1], alone)


def test_window_scores_equal_a_plain_loop(toxic_texts):
    clean, toxic = toxic_texts
    model = toxicity.train(clean[:100] + toxic[:100], np.repeat([0, 1], 100), window=4)
    for text in [*toxic[100:110], "mela", "mela mela toru", "grubface grubface grubface sani toru kevo lira"]:
        value = []
        for i, word in enumerate(text.split()):
            one = Words([word], digits=True)
            weight = one.sums(model.weight)[0] / max(one.gram_counts()[0], 1)
            value.append(0.0 if i and word == text.split()[i - 1] else weight)
        size = min(4, len(value))
        best = max(sum(value[i : i + size]) / size for i in range(len(value) - size + 1))
        assert model.score([text])[0] == pytest.approx(1 / (1 + np.exp(-best - model.bias)), rel=1e-4)


def test_training_gradient_equals_a_numerical_one():
    random = np.random.default_rng(2)
    emission, transition = random.normal(0, 1, (2, 4, 3)), random.normal(0, 1, (3, 3))

    def log_total(transition):
        total = 0.0
        for scores in emission:
            paths = [sum(scores[t, s] for t, s in enumerate(p)) + sum(transition[a, b] for a, b in zip(p, p[1:])) for p in itertools.product(range(3), repeat=4)]
            total += np.log(np.exp(paths).sum())
        return total

    _, follows = language.pair_marginals(emission, transition)
    for a, b in itertools.product(range(3), repeat=2):
        moved = np.zeros((3, 3))
        moved[a, b] = 1e-5
        assert follows[a, b] == pytest.approx((log_total(transition + moved) - log_total(transition - moved)) / 2e-5, abs=1e-6)


def test_every_language_is_in_the_sample(spark):
    # 250 invented languages with one text each, one with many, and an id that repeats.
    rows = [(i, f"word{i}", f"x{i:03d}") for i in range(250)] + [(1000 + i, "many words", "zz") for i in range(900)] + [(7, "word7", "x007")] * 5
    sample = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert sample["lang"].nunique() == 251 and (sample["lang"] == "zz").sum() == 20 and sample["doc_id"].is_unique
