"""Threshold labels used by the quality and anomaly operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality levels by minimum score, highest first.
QUALITY_BANDS = ((95, "EXCELLENT"), (85, "GOOD"), (75, "ACCEPTABLE"))


def quality_level(score: Column) -> Column:
    """EXCELLENT from 95, GOOD from 85, ACCEPTABLE from 75, otherwise (or null) POOR."""
    expr = None
    for bound, label in QUALITY_BANDS:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("POOR"))


def z_status(z: Column, high: float = 2.5, moderate: float = 1.5) -> Column:
    """'High Anomaly' above ``high``, 'Moderate Anomaly' above ``moderate``, else 'Normal'."""
    return (F.when(z > high, F.lit("High Anomaly"))
            .when(z > moderate, F.lit("Moderate Anomaly"))
            .otherwise(F.lit("Normal")))


def severity(z_rounded: Column) -> Column:
    """Severity of a baseline anomaly from its rounded z-score."""
    return (F.when(z_rounded > 3, F.lit("CRITICAL"))
            .when(z_rounded > 2.5, F.lit("HIGH"))
            .otherwise(F.lit("MEDIUM")))
