"""Similarity scores from pair moments.

A pair of items is summarised by n co-ratings and the sums Σx, Σy, Σx², Σy²,
Σxy over them.  Both scores are closed-form expressions of those six
columns, so one aggregation serves every score and every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept in every published score, so that ties are stable
# across engines and floating-point orderings.
SCORE_DECIMALS = 6

# A Pearson variance factor at or below this share of n·Σx² counts as zero.
PEARSON_ZERO_VARIANCE = 1e-9

SIMILARITY_METHODS = ("cosine", "pearson")


def cosine_score(sum_xx: Column, sum_yy: Column, sum_xy: Column) -> Column:
    """Σxy / (√Σx² · √Σy²), 0 when the denominator is 0, rounded."""
    denominator = F.sqrt(sum_xx) * F.sqrt(sum_yy)
    raw = F.when(denominator != 0, sum_xy / denominator).otherwise(F.lit(0.0))
    return F.round(raw, SCORE_DECIMALS)


def pearson_score(n: Column, sum_x: Column, sum_y: Column, sum_xx: Column,
                  sum_yy: Column, sum_xy: Column) -> Column:
    """Population Pearson correlation over the co-ratings, rounded.

    (nΣxy − ΣxΣy) / √((nΣx² − (Σx)²)(nΣy² − (Σy)²)); 0 when either factor is
    at most a tiny share of n·Σx² (resp. n·Σy²), which covers one co-rating
    and constant ratings, so the score is never NaN.
    """
    n = n.cast("double")
    fx = n * sum_xx - sum_x * sum_x
    fy = n * sum_yy - sum_y * sum_y
    numerator = n * sum_xy - sum_x * sum_y
    degenerate = (fx <= F.lit(PEARSON_ZERO_VARIANCE) * n * sum_xx) | (
        fy <= F.lit(PEARSON_ZERO_VARIANCE) * n * sum_yy
    )
    raw = F.when(degenerate, F.lit(0.0)).otherwise(numerator / F.sqrt(fx * fy))
    return F.round(raw, SCORE_DECIMALS)


def similarity_score(method: str, n: Column, sum_x: Column, sum_y: Column,
                     sum_xx: Column, sum_yy: Column, sum_xy: Column) -> Column:
    """The score named by ``method``; an unknown method is an error."""
    if method == "cosine":
        return cosine_score(sum_xx, sum_yy, sum_xy)
    if method == "pearson":
        return pearson_score(n, sum_x, sum_y, sum_xx, sum_yy, sum_xy)
    raise ValueError(f"unknown similarity method {method!r}; use one of {SIMILARITY_METHODS}")
