"""Versioned former-staff lists, normalised for exact matching against staff names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.functions import normalize_name


def exclusion_names_by_version(exclusion_lists: DataFrame) -> DataFrame:
    """One row per list version and distinct normalised name; a NULL entry gives ''.

    A NULL or empty list contributes no rows, so that version excludes nobody.
    """
    return (
        exclusion_lists.select("version", "committed_at", F.explode("former_staff").alias("raw"))
        .select("version", "committed_at", normalize_name(F.col("raw")).alias("name"))
        .distinct()
    )


def latest_list(exclusion_lists: DataFrame) -> DataFrame:
    """One row with the highest version and its list (no row when there is no version).

    A global aggregate, so the result is a single row whatever the number of versions.
    """
    return exclusion_lists.agg(
        F.max("version").alias("version"),
        F.max_by("former_staff", "version").alias("former_staff"),
    ).where(F.col("version").isNotNull())


def current_exclusions(exclusion_lists: DataFrame) -> DataFrame:
    """Normalised names of the latest former-staff list version: columns version, name.

    Repeated entries give one row; a NULL entry gives the empty name ''.
    """
    latest = latest_list(exclusion_lists)
    return (
        latest.select("version", F.explode("former_staff").alias("raw"))
        .select("version", normalize_name(F.col("raw")).alias("name"))
        .distinct()
    )
