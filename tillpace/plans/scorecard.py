"""The staff scorecard: speed and loyalty sign-ups per staff member, tiered and annotated.

Plan shape. Transactions are read once, typed, stripped of deliveries and non-stop
orders, and aggregated straight away into speed partials keyed by (staff, in-store flag,
hour of day). Those partials hold at most 50 rows per staff spelling, so everything after
that point - the whole-table in-store test, the removal of former staff, the overall and
peak speed summaries - runs on a tiny table. Fee lines are read once and rolled up to
(staff, receipt), then to staff. Former staff are removed at staff grain, which is the
same as removing their rows because the match depends on the staff text alone. The two
staff-grain sides are joined, the quartiles are taken from a one-row aggregate, and that
row is broadcast to set the tiers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import ScorecardConfig
from tillpace.functions import hour_in
from tillpace.operators.acquisitions import (
    acquisition_summary,
    merge_receipt_rollup,
    peak_acquisitions,
    peak_receipts_any_fee,
    receipt_rollup,
    staff_fee_metrics,
)
from tillpace.operators.channels import any_in_store, drop_delivery_and_nonstop, prefer_in_store
from tillpace.operators.exclusion import drop_excluded
from tillpace.operators.quartiles import exact_quantiles
from tillpace.operators.speed import finish_speed, merge_partials, speed_partials
from tillpace.operators.tiers import acq_tier, conversion_rate, rate_per_100, recommendation
from tillpace.session import snapshot
from tillpace.sources.exclusions import current_exclusions
from tillpace.sources.fees import parse_fee_lines, with_fee_peak_flag
from tillpace.sources.tables import RawTables
from tillpace.sources.transactions import parse_transactions

SCORECARD_COLUMNS = [
    "staff",
    "txns",
    "avg_mmss",
    "pct_within_target",
    "speed_tier",
    "acquisitions",
    "acq_per_100",
    "conversion_rate",
    "acq_tier",
    "recommendation",
]
SPEED_COLUMNS = ["staff", "txns", "avg_seconds", "avg_mmss", "pct_within_target", "speed_tier"]
PARTIAL_KEYS = ["staff", "in_store", "day", "hour"]


def channel_partials(channel_rows: DataFrame, config: ScorecardConfig) -> DataFrame:
    """Speed partials keyed by :data:`PARTIAL_KEYS` from rows that passed the delivery and
    non-stop rules; mergeable across any split of the rows."""
    rows = channel_rows.withColumn("day", F.to_date("completed_at"))
    return speed_partials(rows, PARTIAL_KEYS, config, config.sweep_targets, time_span="completed_at")


def with_rates(speed: DataFrame, counts: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Speed figures with the sign-ups of ``counts`` and their rates; 0 where it has no row."""
    joined = speed.join(counts.select(*keys, F.col(count_col).alias("_count")), keys, "left")
    acquisitions = F.coalesce(F.col("_count"), F.lit(0)).cast("long")
    return joined.select(
        *keys,
        "txns",
        "avg_mmss",
        "pct_within_target",
        "speed_tier",
        acquisitions.alias("acquisitions"),
        rate_per_100(acquisitions, F.col("txns")).alias("acq_per_100"),
        conversion_rate(acquisitions, F.col("txns")).alias("conversion_rate"),
    )


FILTERED_COLUMNS = [
    "export_id",
    "receipt_id",
    "staff",
    "txn_seconds",
    "completed_at",
    "hour",
    "order_type",
    "order_source",
    "order_method",
    "is_peak",
]


class Scorecard:
    """All views of one scorecard run over a set of raw tables.

    ``exclusions`` is a DataFrame with a ``name`` column of normalised former-staff
    names, ``"current"`` for the latest list version, or ``None`` to exclude nobody
    (as the report pages do). The small tables that several views share are computed when
    first needed and belong to this object, so a new one always reads its inputs anew.
    """

    def __init__(
        self,
        tables: RawTables,
        config: ScorecardConfig | None = None,
        exclusions="current",
        partials: DataFrame | None = None,
        fee_rollup: DataFrame | None = None,
    ):
        """``partials`` and ``fee_rollup`` may be given as saved state (for example by an
        incremental refresh); the scorecard is then finished from them instead of from
        ``tables.txn_times`` and ``tables.fee_lines``."""
        self.tables = tables
        self.config = config or ScorecardConfig()
        self._given_partials = partials
        self._given_rollup = fee_rollup
        if isinstance(exclusions, str):
            if exclusions != "current":
                raise ValueError(f"unknown exclusion setting: {exclusions}")
            exclusions = current_exclusions(tables.exclusion_lists)
        self.exclusions = exclusions

    def with_exclusions(self, exclusions: DataFrame | None) -> "Scorecard":
        """The same run for other former staff, sharing this one's partial tables."""
        other = Scorecard(self.tables, self.config, exclusions, self._given_partials, self._given_rollup)
        other.hour_partials, other.all_fee_metrics = self.hour_partials, self.all_fee_metrics
        return other

    def _exclude(self, df: DataFrame) -> DataFrame:
        return df if self.exclusions is None else drop_excluded(df, self.exclusions)

    # ---- transactions -------------------------------------------------------------

    @cached_property
    def parsed_transactions(self) -> DataFrame:
        return parse_transactions(self.tables.tx_exports, self.tables.txn_times, self.config)

    @cached_property
    def channel_rows(self) -> DataFrame:
        """Typed rows that pass the delivery and non-stop rules, flagged ``in_store``."""
        return drop_delivery_and_nonstop(self.parsed_transactions, self.config)

    @cached_property
    def partials(self) -> DataFrame:
        """Speed partials per (staff, in_store, day, hour); day and hour are NULL for
        untimed rows. Every speed view is a re-grouping of this one table."""
        if self._given_partials is not None:
            partials = merge_partials(
                self._given_partials, PARTIAL_KEYS, self.config.sweep_targets
            )
        else:
            partials = channel_partials(self.channel_rows, self.config)
        return snapshot(partials)

    @cached_property
    def hour_partials(self) -> DataFrame:
        """Speed partials per (staff, in_store, hour), before exclusions.

        Much smaller than the transactions and read by several branches of every scorecard;
        computing it once lets the transactions be scanned and parsed once.
        """
        keys = ["staff", "in_store", "hour"]
        if self._given_partials is not None:
            return merge_partials(self.partials, keys, self.config.sweep_targets)
        return snapshot(speed_partials(self.channel_rows, keys, self.config, self.config.sweep_targets))

    @cached_property
    def in_store_test(self) -> DataFrame:
        """One row: any_in_store, in_store_rows, other_rows (before exclusions)."""
        return any_in_store(self.hour_partials, rows_col="rows")

    @cached_property
    def kept_partials(self) -> DataFrame:
        """Day partials after the in-store preference and the removal of former staff."""
        return self._exclude(prefer_in_store(self.partials, any_in_store(self.partials, rows_col="rows")))

    @cached_property
    def kept_hour_partials(self) -> DataFrame:
        """Hour partials after the in-store preference and the removal of former staff."""
        return self._exclude(prefer_in_store(self.hour_partials, self.in_store_test))

    @cached_property
    def kept_day_partials(self) -> DataFrame:
        """Day partials of timed rows after the in-store preference and exclusions."""
        timed = self.kept_partials.where(F.col("day").isNotNull())
        return merge_partials(timed, ["staff", "in_store", "day"], self.config.sweep_targets)

    @cached_property
    def filtered_transactions(self) -> DataFrame:
        """Row-level transactions that count for the scorecard, with ``is_peak``."""
        kept = self._exclude(prefer_in_store(self.channel_rows, any_in_store(self.channel_rows)))
        return kept.withColumn("is_peak", hour_in(F.col("completed_at"), self.config.peak_hours)).select(
            *FILTERED_COLUMNS
        )

    def speed_for_hours(self, hours=None) -> DataFrame:
        """Speed summary per staff member, over all rows or over rows in ``hours``."""
        partials = self.kept_hour_partials
        if hours is not None:
            partials = partials.where(F.col("hour").isin(list(hours)))
        merged = merge_partials(partials, ["staff"], self.config.sweep_targets)
        return finish_speed(merged, ["staff"], self.config).select(*SPEED_COLUMNS)

    @cached_property
    def speed_summary(self) -> DataFrame:
        return self.speed_for_hours(None)

    @cached_property
    def peak_speed_summary(self) -> DataFrame:
        return self.speed_for_hours(self.config.peak_hours)

    # ---- fees ---------------------------------------------------------------------

    @cached_property
    def fee_lines(self) -> DataFrame:
        """Parsed lines of accepted workbooks, with ``is_peak`` for the configured hours."""
        lines = parse_fee_lines(self.tables.fee_files, self.tables.fee_lines, self.config)
        return with_fee_peak_flag(lines, self.config.peak_hours)

    @cached_property
    def receipt_rollup(self) -> DataFrame:
        """Fee lines rolled up to (staff, receipt), before exclusions."""
        if self._given_rollup is not None:
            return merge_receipt_rollup(self._given_rollup)
        return receipt_rollup(self.fee_lines)

    @cached_property
    def all_fee_metrics(self) -> DataFrame:
        """Per staff member, before exclusions: every fee count the views use."""
        return snapshot(staff_fee_metrics(self.receipt_rollup))

    @cached_property
    def fee_metrics(self) -> DataFrame:
        """The fee counts without former staff."""
        return self._exclude(self.all_fee_metrics)

    @cached_property
    def acquisition_summary(self) -> DataFrame:
        return acquisition_summary(self.fee_metrics)

    @cached_property
    def peak_acquisitions(self) -> DataFrame:
        return peak_acquisitions(self.fee_metrics)

    @cached_property
    def peak_receipts_any_fee(self) -> DataFrame:
        return peak_receipts_any_fee(self.fee_metrics)

    # ---- scorecards ---------------------------------------------------------------

    def _with_rates(self, speed: DataFrame, counts: DataFrame, count_col: str) -> DataFrame:
        return with_rates(speed, counts, count_col, ["staff"])

    def _tiered(self, rated: DataFrame, thresholds: DataFrame) -> DataFrame:
        tier = acq_tier(F.col("acq_per_100"), F.col("p25"), F.col("p75"))
        return (
            rated.crossJoin(F.broadcast(thresholds.select("p25", "p75")))
            .withColumn("acq_tier", tier)
            .withColumn("recommendation", recommendation(F.col("speed_tier"), F.col("acq_tier")))
            .select(*SCORECARD_COLUMNS)
        )

    @cached_property
    def overall_rates(self) -> DataFrame:
        return self._with_rates(self.speed_summary, self.acquisition_summary, "acquisitions")

    @cached_property
    def thresholds(self) -> DataFrame:
        """One row: p25, p75 and eligible_staff over staff with at least ``min_txns``."""
        eligible = self.overall_rates.where(F.col("txns") >= self.config.min_txns)
        return exact_quantiles(eligible, "acq_per_100", self.config.quantiles)

    @cached_property
    def overall_scorecard(self) -> DataFrame:
        return self._tiered(self.overall_rates, self.thresholds)

    def peak_counts(self) -> tuple[DataFrame, str]:
        """The per-staff peak sign-up count in use and its column name."""
        if self.config.peak_fee_scope == "all":
            counts, col = self.peak_receipts_any_fee, "peak_receipts"
        else:
            counts, col = self.peak_acquisitions, "peak_acquisitions"
        if self.config.peak_requires_overall:
            counts = counts.join(self.acquisition_summary.select("staff"), "staff", "left_semi")
        return counts, col

    @cached_property
    def peak_scorecard(self) -> DataFrame:
        counts, col = self.peak_counts()
        rated = self._with_rates(self.peak_speed_summary, counts, col)
        return self._tiered(rated, self.thresholds)

    @cached_property
    def scorecard_thresholds(self) -> DataFrame:
        """The thresholds row with the run time, as the workbook stores it."""
        return self.thresholds.select("p25", "p75", "eligible_staff", F.current_timestamp().alias("generated_at"))


def scorecard(tables: RawTables, config: ScorecardConfig | None = None, exclusions="current") -> Scorecard:
    """Build the lazy views of one scorecard run."""
    return Scorecard(tables, config, exclusions)
