"""Acquisition tiers, coaching actions and report row colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpace.config import (
    COLOR_GREEN,
    COLOR_GREEN_HIGH,
    COLOR_OTHER,
    COLOR_RED,
    COLOR_YELLOW,
    COLOR_YELLOW_HIGH,
    FALLBACK_ACTION,
    GRAY,
    GRAY_ACTION,
    GREEN,
    HIGH,
    LOW,
    MID,
    RECOMMENDATIONS,
    RED,
    YELLOW,
)
from tillpace.functions import round_half_even


def rate_per_100(count: Column, txns: Column) -> Column:
    """count / txns * 100 rounded half to even to 3 places; NULL when txns is 0."""
    return round_half_even(F.try_divide(count.cast("double"), txns.cast("double")) * 100.0, 3)


def conversion_rate(count: Column, txns: Column) -> Column:
    """count / txns rounded half to even to 4 places, from the raw ratio; 0 when undefined."""
    return round_half_even(F.coalesce(F.try_divide(count.cast("double"), txns.cast("double")), F.lit(0.0)), 4)


def acq_tier(rate: Column, p25: Column, p75: Column) -> Column:
    """Low if NULL, High if at least p75, Low if below p25, else Mid (first match wins)."""
    return (
        F.when(rate.isNull(), F.lit(LOW))
        .when(rate >= p75, F.lit(HIGH))
        .when(rate < p25, F.lit(LOW))
        .otherwise(F.lit(MID))
    )


def recommendation(speed: Column, acq: Column) -> Column:
    """Coaching action code for a (speed tier, acquisition tier) pair."""
    expr = F.when(speed == GRAY, F.lit(GRAY_ACTION))
    for s, a, action in RECOMMENDATIONS:
        expr = expr.when((speed == s) & (acq == a), F.lit(action))
    return expr.otherwise(F.lit(FALLBACK_ACTION))


def row_color(speed: Column, acq: Column) -> Column:
    """Background colour of a report row."""
    return (
        F.when((speed == GREEN) & (acq == HIGH), F.lit(COLOR_GREEN_HIGH))
        .when(speed == GREEN, F.lit(COLOR_GREEN))
        .when((speed == YELLOW) & (acq == HIGH), F.lit(COLOR_YELLOW_HIGH))
        .when(speed == YELLOW, F.lit(COLOR_YELLOW))
        .when(speed == RED, F.lit(COLOR_RED))
        .otherwise(F.lit(COLOR_OTHER))
    )


