"""Hard negatives: for every anchor and each of its best matches, the rows of
other labels that score just below the match.

Rows meet anchors in blocks.  A first round finds every anchor's positives, its
best rows of the same label, in blocks of that label only.  Their scores say which
rows can be negatives at all, so a second round lets each block keep only the few
best candidates under every positive.  These pairs are shuffled once under the key
(anchor, descending score, id) and arrive sorted.  A streaming iterator then opens a
window at each positive and hands out the negatives that follow, until the window
has enough of them or scores leave it.  No task holds all pairs of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.knn import SCORES_AT_ONCE, matrix
from tessera.llm.workers import send
from tessera.session import materialize

POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share of the positive's score, in percent.
LEAST_PERCENT = 80
ANCHORS_PER_GROUP = 4096
ROWS_PER_BLOCK = 20_000
PAIR = "anchor_id long, id long, score long"


def _first(rows: np.ndarray, scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each of ``rows``; ties go to the first columns."""
    scores = np.where(allowed, scores, -np.inf)
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]] if scores.shape[1] > k else -np.inf
    row, column = np.nonzero((scores >= least) & allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return rows[row[kept]], column[kept]


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of a few anchors at a time with all ``rows``."""
    width = max(anchors["vector"].str.len().max(), rows["vector"].str.len().max())
    left, right = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width >= 2**53:
        raise OverflowError("the vectors' components are too large for exact products")
    step = max(1, SCORES_AT_ONCE // len(rows))
    for at in range(0, len(left), step):
        yield slice(at, at + step), left[at : at + step].astype(float) @ right.T.astype(float)


def best_of_label(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each anchor's ``k`` best ``rows`` other than itself; all have its label."""
    found = [pd.DataFrame({"anchor_id": [], "id": [], "score": []}, dtype="int64")]
    if len(anchors) and len(rows):
        rows = rows.sort_values("id")
        own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        for part, scores in _scored(anchors, rows):
            row, column = _first(np.arange(len(scores)), scores, ids != own[part][:, None], k)
            found.append(pd.DataFrame({"anchor_id": own[part][row], "id": ids[column], "score": scores[row, column].astype(np.int64)}))
    return pd.concat(found)


def candidates(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, least_percent: int) -> pd.DataFrame:
    """For each anchor and score in its ``limits``, its ``k`` best ``rows`` of
    other labels that score from ``least_percent`` of that limit up to it."""
    found = [pd.DataFrame({"anchor_id": [], "id": [], "score": []}, dtype="int64")]
    if len(anchors) and len(rows):
        rows = rows.sort_values("id")
        own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        labels, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
        for part, scores in _scored(anchors, rows):
            limits = anchors["limits"].iloc[part]
            different = other != labels[part][:, None]
            for place in range(limits.str.len().max()):
                has = np.flatnonzero(limits.str.len() > place)
                limit = np.array([limits.iloc[i][place] for i in has], float)[:, None]
                near = different[has] & (scores[has] <= limit) & (100 * scores[has] >= least_percent * limit)
                row, column = _first(has, scores[has], near, k)
                found.append(pd.DataFrame({"anchor_id": own[part][row], "id": ids[column], "score": scores[row, column].astype(np.int64)}))
    return pd.concat(found).drop_duplicates()


def open_windows(batches: Iterator[pd.DataFrame], negatives: int, least_percent: int) -> Iterator[pd.DataFrame]:
    """Negatives of each positive, from pairs in order of anchor, descending
    score, positives first, and id.  Only the windows open at one place are kept."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for anchor_id, id_, score, positive in zip(*(batch[c].tolist() for c in ("anchor_id", "id", "score", "positive"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if positive:
                windows.append([id_, score, 0])
                continue
            windows = [w for w in windows if w[2] < negatives and least_percent * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], id_, window[1], score))
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Up to ``negatives`` rows for each of the anchors' best ``positives``.

    Both tables have ``id``, ``label`` and an integer array ``vector``; rows with a
    null in any of them take no part, nor does a row with the anchor's own id.
    Scores are inner products, ties go to the smaller id.  Positives are the best
    rows of the anchor's label.  Their negatives are the best rows of other labels
    that score between ``least_percent`` of the positive's score and that score.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and
    both scores.  Ids should be unique; rows with equal ids count as one another's.
    """
    columns = ["id", "label", "vector"]
    send(rows)
    rows, seen = materialize(rows.select(columns).dropna(), "rows", F.count(F.lit(1)).alias("n"))
    anchors, asked = materialize(anchors.select(columns).dropna(), "anchors", F.count(F.lit(1)).alias("n"))
    blocks, groups = max(1, -(-seen["n"] // ROWS_PER_BLOCK)), max(1, -(-asked["n"] // ANCHORS_PER_GROUP))

    def dealt(parts: int):
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def all_of(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # A label's rows fill as many blocks as they need, so one very frequent label is no single task.
    sizes = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_BLOCK).cast("int").alias("parts"))
    split = rows.join(sizes.hint("rebalance"), "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    sent = anchors.join(sizes, "label").withColumn("group", dealt(groups)).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = sent.groupBy("label", "group", "block").cogroup(split.withColumn("group", all_of(groups)).groupBy("label", "group", "block"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = met.applyInPandas(lambda a, b: best_of_label(a, b, positives), PAIR).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best, _ = materialize(best.drop("place"), "positives")

    limits = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("limits"))
    left = anchors.join(limits, "id").withColumn("group", dealt(groups)).withColumn("block", all_of(blocks))
    right = rows.withColumn("block", dealt(blocks)).withColumn("group", all_of(groups))
    near = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInPandas(lambda a, b: candidates(a, b, negatives, least_percent), PAIR)
    pairs = best.withColumn("positive", F.lit(True)).unionByName(near.withColumn("positive", F.lit(False)))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return ordered.mapInPandas(lambda batches: open_windows(batches, negatives, least_percent), schema)
