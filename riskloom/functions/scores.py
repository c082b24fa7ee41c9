"""Convert high-risk probabilities to predicted classes, credit scores and score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import clamp, finite

# Credit score range and the bands used for reporting.
MIN_SCORE = 300
MAX_SCORE = 850
BAND_WIDTH = 50
SCORE_BANDS = tuple(range(MIN_SCORE, MAX_SCORE, BAND_WIDTH))

HIGH_RISK_THRESHOLD = 0.5


def credit_score(probability: Column) -> Column:
    """Compute ``850 - 550 * probability``, rounded down and clamped to the score range.

    A null or non-finite probability returns null rather than the minimum or maximum score.
    """
    raw_score = MAX_SCORE - probability * (MAX_SCORE - MIN_SCORE)
    score = F.floor(clamp(raw_score, MIN_SCORE, MAX_SCORE)).cast("int")
    return F.when(finite(probability).isNotNull(), score)


def score_band(score: Column) -> Column:
    """Return the lower bound of the score's band. The last band includes ``MAX_SCORE``."""
    return F.when(score == MAX_SCORE, SCORE_BANDS[-1]).otherwise(
        score - score % BAND_WIDTH
    )


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (probability > HIGH_RISK_THRESHOLD).cast("int")
