"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_documents_without_a_clear_language_are_dropped(spark):
    random = np.random.default_rng(3)
    # Made up for the test: three languages told apart by their syllables.
    words = {"no": ["skarn", "hvelt", "drokk", "fjelm"], "so": ["lalio", "minea", "sorella", "viaro"], "ea": ["tchup", "oqquz", "yzgyx", "uqqap"]}
    made = [(" ".join(random.choice(own, 30)), lang) for lang, own in words.items() for _ in range(100)]
    mixed = " ".join(" ".join(random.choice(own, 20)) for own in words.values())
    rows = [(i, text, lang) for i, (text, lang) in enumerate(made)] + [(900, mixed, None), (901, "12 + 3", None), (902, made[0][0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.drop_without_language(spark, docs, "").collect()}
    assert kept == {i: lang for i, (_, lang) in enumerate(made)} | {902: "no"}


def test_one_row_of_each_near_duplicate_class_stays(spark):
    random = np.random.default_rng(4)
    one, two, three, four = (" ".join(random.choice([f"w{i}" for i in range(500)], 80)) for _ in range(4))
    rows = [(7, one), (7, one), (7, one + " end"), (9, one), (None, one), (None, two), (None, two), (5, three), (5, four), (6, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(None, two), (5, three), (5, four)} < set(kept)
    assert {i for i, text in kept if text.startswith(one)} == {7}
