"""Ensemble combinations as column arithmetic: voting, blending and stacking inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blending weights of the voting and stacking forecasts (chosen by hand, not fitted).
BLEND_WEIGHTS = (0.94, 0.06)


def vote(predictions: Sequence[Column]) -> Column:
    """Unweighted mean of several predictions."""
    total = predictions[0]
    for p in predictions[1:]:
        total = total + p
    return total / F.lit(float(len(predictions)))


def blend(voting: Column, stacking: Column, weights: tuple[float, float] = BLEND_WEIGHTS) -> Column:
    """weights[0] * voting + weights[1] * stacking."""
    return F.lit(weights[0]) * voting + F.lit(weights[1]) * stacking
