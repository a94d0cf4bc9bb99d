"""Rounding and threshold helpers for comparing scores and ranks.

Floating-point sums vary in their last bits with summation order. Rounding before every comparison makes
ties and threshold checks independent of partitioning; reported values stay unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9
RANK_DECIMALS = 12

# Minimum match score required to serve a stored answer.
CONFIDENT_SCORE = 0.6


def round_score(score: Column | str) -> Column:
    return F.round(score, SCORE_DECIMALS)


def round_rank(rank: Column | str) -> Column:
    return F.round(rank, RANK_DECIMALS)


def is_confident(
    score: Column | str, threshold: float | Column = CONFIDENT_SCORE
) -> Column:
    """Return whether the rounded match score meets the confidence threshold (inclusive)."""
    return round_score(score) >= threshold
