"""Runnable reports: each function reads the raw tables from a folder and returns a lazy
DataFrame. ``folder`` holds tx_exports, txn_times, fee_files, fee_lines and
exclusion_lists as Parquet.

The scorecard reports share one :class:`~tillpace.plans.scorecard.Scorecard`; call the
plan functions directly to reuse one across several outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.config import ScorecardConfig
from tillpace.plans import audits, followups, history, past_reports, reports, shifts, trends
from tillpace.plans.scorecard import Scorecard
from tillpace.session import new_work_folder, snapshot
from tillpace.sinks.pages import write_pages
from tillpace.sinks.tables import publish_tables, read_published
from tillpace.sources import exclusions as excl
from tillpace.sources import fees, transactions
from tillpace.sources.raw_files import file_intake, raw_tables
from tillpace.sources.tables import load_tables

LUNCH_HOURS = (11, 12, 13)


def _sc(spark: SparkSession, folder: str, config: ScorecardConfig | None = None, exclusions="current") -> Scorecard:
    return Scorecard(load_tables(spark, folder), config, exclusions)


# ---- inputs ------------------------------------------------------------------------


def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return transactions.parse_transactions(t.tx_exports, t.txn_times)


def export_completion_column(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.export_completion_column(load_tables(spark, folder).tx_exports)


def fee_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_file_quarantine(load_tables(spark, folder).fee_files)


def fee_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    return fees.fee_file_selection(load_tables(spark, folder).fee_files)


def parse_fee_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return fees.parse_fee_lines(t.fee_files, t.fee_lines)


def current_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    return excl.current_exclusions(load_tables(spark, folder).exclusion_lists)


def staff_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return audits.staff_name_normalization(load_tables(spark, folder))


def filtered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).filtered_transactions


def any_in_store(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).in_store_test


# ---- scorecards --------------------------------------------------------------------


def speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).speed_summary


def peak_speed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).peak_speed_summary


def acquisition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).acquisition_summary


def peak_acquisitions(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).peak_acquisitions


def peak_receipts_any_fee(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).peak_receipts_any_fee


def scorecard_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).scorecard_thresholds


def overall_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).overall_scorecard


def peak_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder).peak_scorecard


def peak_scorecard_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder, ScorecardConfig().legacy_peak()).peak_scorecard


def overall_scorecard_all_staff(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder, exclusions=None).overall_scorecard


def peak_scorecard_all_staff(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder, exclusions=None).peak_scorecard


def page_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder, exclusions=None).thresholds


def lunch_peak_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _sc(spark, folder, ScorecardConfig().with_peak_hours(LUNCH_HOURS)).peak_scorecard


# ---- report views ------------------------------------------------------------------


def tier_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_matrix(_sc(spark, folder))


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_order(_sc(spark, folder))


def workbook_vs_pages(spark: SparkSession, folder: str) -> DataFrame:
    sc = _sc(spark, folder)
    return reports.workbook_vs_pages(sc, sc.with_exclusions(None))


def staff_only_in_fees(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_only_in_fees(_sc(spark, folder))


def receipt_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.receipt_match_rate(_sc(spark, folder))


def scorecard_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes both report pages to a new work folder and returns their rows."""
    rows = snapshot(reports.scorecard_pages(_sc(spark, folder, exclusions=None)))
    write_pages(rows, new_work_folder(spark, "pages"))
    return rows


def run_scorecard_workbook(spark: SparkSession, folder: str, output: str) -> str:
    """Write the overall, peak and thresholds tables of one run under ``output``, and the
    fee workbooks that it skipped with the reasons.

    The tables come from one scorecard, so they share inputs and quartiles; the peak table
    is written with its full schema even when empty. Returns the published run id.
    """
    sc = _sc(spark, folder)
    return publish_tables(
        {"overall": sc.overall_scorecard, "peak": sc.peak_scorecard, "thresholds": sc.scorecard_thresholds,
         "skipped_files": fees.fee_file_quarantine(sc.tables.fee_files)},
        output,
    )


def scorecard_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch report, written to a fresh work folder; returns the overall table
    as written."""
    output = new_work_folder(spark, "scorecard-workbook")
    run_scorecard_workbook(spark, folder, output)
    return read_published(spark, output, "overall")


def run_scorecard_from_raw_files(files: DataFrame, output: str) -> str:
    """Build the whole report from delivered files (file_id, path, received_at, content).

    Publishes the overall, peak and thresholds tables and the skipped files with the
    reasons. Returns the published run id.
    """
    tables, decoded = raw_tables(files)
    sc = Scorecard(tables)
    intake = file_intake(files, tables, decoded, sc.parsed_transactions)
    return publish_tables(
        {"overall": sc.overall_scorecard, "peak": sc.peak_scorecard, "thresholds": sc.scorecard_thresholds,
         "skipped_files": intake.where(F.col("reason").isNotNull())},
        output,
    )


def scorecard_from_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The published overall and peak scorecards of the files delivered to ``folder``."""
    output = new_work_folder(spark, "raw-scorecard")
    run_scorecard_from_raw_files(_raw_files(spark, folder), output)
    views = [read_published(spark, output, v).select(F.lit(v).alias("view"), "*") for v in ("overall", "peak")]
    return views[0].unionByName(views[1])


def raw_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read from each delivered file, or why it was skipped."""
    files = _raw_files(spark, folder)
    tables, decoded = raw_tables(files)
    return file_intake(files, tables, decoded, Scorecard(tables).parsed_transactions)


def _raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/raw_files.parquet")


def run_workbook_tables(spark: SparkSession, folder: str, output: str) -> str:
    """Write the three tables in staff order with positions, replacing earlier ones."""
    sc = _sc(spark, folder)
    return publish_tables(
        {
            "overall": reports.workbook_overall_table(sc),
            "peak": reports.workbook_peak_table(sc),
            "thresholds": sc.scorecard_thresholds,
        },
        output,
    )


def workbook_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The overall table as written by :func:`run_workbook_tables` to a fresh folder."""
    output = new_work_folder(spark, "workbook-tables")
    run_workbook_tables(spark, folder, output)
    return read_published(spark, output, "overall")


def run_scorecard_pages(spark: SparkSession, folder: str, output: str) -> dict[str, str]:
    """Write one HTML page per view (nobody excluded) under ``output``."""
    return write_pages(reports.scorecard_pages(_sc(spark, folder, exclusions=None)), output)


# ---- audits ------------------------------------------------------------------------


def transaction_validation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.transaction_validation(load_tables(spark, folder))


def fee_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fee_line_validation(load_tables(spark, folder))


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_transactions(load_tables(spark, folder))


def repeated_fee_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_fee_lines(_sc(spark, folder))


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audits.name_variant_groups(load_tables(spark, folder))


def fee_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fee_name_audit(_sc(spark, folder))


def late_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_transaction_rows(_sc(spark, folder))


def late_fee_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_fee_lines(_sc(spark, folder))


def exclusion_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exclusion_list_changes(load_tables(spark, folder))


def unmatched_fee_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_fee_receipts(_sc(spark, folder))


def shared_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_receipts(_sc(spark, folder))


def ff_refund_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ff_refund_lines(_sc(spark, folder))


def staff_activity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.staff_activity(_sc(spark, folder))


def channel_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.channel_audit(_sc(spark, folder))


def exclusion_matches(spark: SparkSession, folder: str) -> DataFrame:
    sc = _sc(spark, folder)
    return audits.exclusion_matches(sc, sc.exclusions)


# ---- trends ------------------------------------------------------------------------


def weekly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekly_scorecard(_sc(spark, folder))


def monthly_tier_progress(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_tier_progress(_sc(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hourly_profile(_sc(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_summary(_sc(spark, folder))


def target_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return trends.target_sweep(_sc(spark, folder))


def peak_vs_offpeak(spark: SparkSession, folder: str) -> DataFrame:
    return trends.peak_vs_offpeak(_sc(spark, folder))


def scorecards_by_exclusion_version(spark: SparkSession, folder: str) -> DataFrame:
    return trends.scorecards_by_exclusion_version(_sc(spark, folder, exclusions=None))


def coaching_followup(spark: SparkSession, folder: str) -> DataFrame:
    return followups.coaching_followup(_sc(spark, folder))


def exclusion_effect_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return followups.exclusion_effect_by_tier(_sc(spark, folder, exclusions=None))


def merged_spelling_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return followups.merged_spelling_scorecard(_sc(spark, folder))


def run_transaction_history(spark: SparkSession, folder: str, output: str) -> str:
    """Write the merged history of sales under ``output``; returns the published run id."""
    return publish_tables({"history": history.transaction_history(load_tables(spark, folder))}, output)


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history as written by :func:`run_transaction_history` to a fresh folder."""
    output = new_work_folder(spark, "history")
    run_transaction_history(spark, folder, output)
    return read_published(spark, output, "history")


def fee_history(spark: SparkSession, folder: str) -> DataFrame:
    """The merged history of fee lines, as written to a fresh folder."""
    return _written(spark, "fee-history", history.fee_history(load_tables(spark, folder)))


def published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every past overall report, as written to a fresh folder."""
    return _written(spark, "past-reports", past_reports.published_reports(_sc(spark, folder, exclusions=None)))


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    output = new_work_folder(spark, name)
    publish_tables({name: table}, output)
    return read_published(spark, output, name)


def signup_time_cost(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.signup_time_cost(_sc(spark, folder))


def shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.shift_summary(_sc(spark, folder))


def former_staff_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return followups.former_staff_leaks(_sc(spark, folder))


def approx_acquisitions(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_acquisitions(_sc(spark, folder))


def approx_rate_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_rate_quartiles(_sc(spark, folder))
