"""Token alignment, hard negatives and repeated word windows against plain
versions.  All texts and vectors here are made up."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import align, negatives, repeats

ODD_TEXTS = [None, "", " ", "\n", "plain words, plain words.", "plain words, plain words.", "  two  spaces \n\n and breaks\n", "tab\tand return;\r\nnext }\r x",
             "a ▁ lower block", "<s> </s> <|endoftext|> <0x41>", "naïve 東京 🙂🙂 don't", "un\x1cit", "x" * 300, "é " * 50, "1234567 12 3"]


def _aligned(texts):
    """Tokens, links and groups of every text, from the tokenizers' own results."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = align.byte_letters()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        left = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        right = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            yield [], [], [], ""
            continue
        ends = [dict(zip(accumulate(map(len, side)), range(1, len(side) + 1))) for side in (left, right)]
        i, j, links, groups = 0, 0, [], []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(f"{','.join(map(str, a[i : ends[0][end]]))}|{','.join(map(str, b[j : ends[1][end]]))}")
            i, j = ends[0][end], ends[1][end]
            links.append((a[i - 1], b[j - 1]))
        yield a, b, links, ";".join(groups)


@pytest.mark.parametrize("fan_in", [256, 2])
def test_alignment_equals_plain_version(spark, monkeypatch, fan_in):
    monkeypatch.setattr(align, "FAN_IN", fan_in)  # 2: runs are merged in several passes
    texts = ODD_TEXTS + [f"{w} number {i}" for i, w in enumerate(["some", "unhappiness", "words"] * 10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    documents, pairs = align.align_tokens(rows, with_groups=True)
    plain = list(_aligned(texts))
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = {(i, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                 sha256(groups.encode()).hexdigest() if groups else "", groups) for i, (a, b, links, groups) in enumerate(plain)}
    assert {tuple(r) for r in documents.collect()} == expected
    assert {((r.a, r.b), r.links, r.best) for r in pairs.collect()} == {(x, n, n == best[x[1]]) for x, n in counts.items()}


def test_alignment_of_no_rows_and_of_repeated_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert align.align_tokens(nothing)[0].count() == 0
    same = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a c")], "doc_id long, text string")
    got = align.align_tokens(same)[0].toPandas()
    assert len(got) == 3 and got["n_a"].tolist() == [2, 2, 2]


def _negatives(rows, positives=5, wanted=5):
    known = [(i, label, np.array(v)) for i, label, v in rows if label is not None and v is not None]
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, other == label) for i, other, v in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:wanted]
            yield from ((anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1))


@pytest.mark.parametrize("block", [20_000, 7])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_GROUP", max(3, block // 10))
    random = np.random.default_rng(4)
    # Few different values make many ties; label 0 has most rows, label 9 one.
    rows = [(i, int(random.integers(0, 3)) ** 2 if i else 9, random.integers(-2, 5, 4).tolist()) for i in range(150)]
    rows += [(1000, None, [1, 1, 1, 1]), (1010, 1, None), (1020, 1, [0, 0, 0, 0]), (1030, 0, [-3, -3, -3, -3])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>").repartition(5)
    got = [tuple(r) for r in negatives.hard_negatives(table.where("id % 10 = 0"), table).collect()]
    assert len(got) == len(set(got)) and set(got) == set(_negatives(rows))


def test_negatives_of_no_rows(spark):
    nothing = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert negatives.hard_negatives(nothing, nothing).count() == 0


def _without_repeats(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for own in words:
        gone = {i + k for i in range(len(own) - window + 1) if counts[tuple(own[i : i + window])] > 1 for k in range(window)}
        yield len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("most", [2_500_000, 40])
@pytest.mark.parametrize("window", [35, 8])
def test_repeated_windows_equal_plain_version(spark, most, window):
    random = np.random.default_rng(window)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n", "short text", "short text", passage, "again " * 100]
    texts += [f"{' '.join(random.choice(['a', 'b', 'é', 'd\x1fd'], 30))}\t{passage if i % 2 else passage[:100]}\n\n u{i}  {' '.join(random.choice(['x', 'y'], 12))}" for i in range(40)]
    texts += texts[-3:]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _key string").repartition(6)
    got = repeats.drop_repeated_windows(table, window, most_windows=most, bucket_chars=3000).collect()
    assert {r["_key"] for r in got} == {"kept"}
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in got} == {(i, *found) for i, found in enumerate(_without_repeats(texts, window))}


def test_repeated_windows_of_no_rows(spark):
    assert repeats.drop_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
