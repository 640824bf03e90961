"""Report views built on the scorecards: orderings, tier counts, comparisons and page rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.functions import html_escape, round_half_even, trim_ws
from tillpace.operators.ordering import rank_in_order
from tillpace.operators.tiers import row_color
from tillpace.plans.scorecard import SCORECARD_COLUMNS, Scorecard

PAGE_COLUMNS = [
    "view",
    "position",
    "staff_html",
    "txns_text",
    "avg_text",
    "pct_text",
    "speed_tier",
    "acq_text",
    "per100_text",
    "conversion_text",
    "acq_tier",
    "action",
    "color",
]


def _report_keys():
    # Speed tier by name (Gray, Green, Red, Yellow), best rate first, then staff text.
    return [F.col("speed_tier").asc(), F.col("acq_per_100").desc(), F.col("staff").asc()]


def report_order(sc: Scorecard) -> DataFrame:
    """The overall scorecard's report positions: tier name, rate descending, staff."""
    ranked = rank_in_order(sc.overall_scorecard, _report_keys())
    return ranked.select("position", "staff", "speed_tier", "acq_per_100", "acq_tier")


def tier_matrix(sc: Scorecard) -> DataFrame:
    """Staff, transactions and sign-ups per (speed tier, acquisition tier) cell of both views."""

    def cells(df: DataFrame, view: str) -> DataFrame:
        return df.groupBy("speed_tier", "acq_tier").agg(
            F.count(F.lit(1)).alias("staff"),
            F.sum("txns").cast("long").alias("txns"),
            F.sum("acquisitions").cast("long").alias("acquisitions"),
        ).select(F.lit(view).alias("view"), "speed_tier", "acq_tier", "staff", "txns", "acquisitions")

    return cells(sc.overall_scorecard, "overall").unionByName(cells(sc.peak_scorecard, "peak"))


def workbook_vs_pages(workbook: Scorecard, pages: Scorecard) -> DataFrame:
    """Per staff text, where the workbook (former staff removed) and the pages (nobody
    removed) scorecards disagree on presence or tiers."""
    w = workbook.overall_scorecard.select(
        "staff", F.lit(True).alias("in_workbook"),
        F.col("speed_tier").alias("workbook_speed_tier"), F.col("acq_tier").alias("workbook_acq_tier"),
    )
    p = pages.overall_scorecard.select(
        "staff", F.lit(True).alias("in_pages"),
        F.col("speed_tier").alias("pages_speed_tier"), F.col("acq_tier").alias("pages_acq_tier"),
    )
    j = w.join(p, "staff", "full_outer")
    in_w = F.coalesce(F.col("in_workbook"), F.lit(False))
    in_p = F.coalesce(F.col("in_pages"), F.lit(False))
    changed = (~in_w) | (~in_p) | (F.col("workbook_speed_tier") != F.col("pages_speed_tier")) | (
        F.col("workbook_acq_tier") != F.col("pages_acq_tier")
    )
    return j.select(
        "staff",
        in_w.alias("in_workbook"),
        in_p.alias("in_pages"),
        "workbook_speed_tier",
        "pages_speed_tier",
        "workbook_acq_tier",
        "pages_acq_tier",
        F.coalesce(changed, F.lit(True)).alias("changed"),
    )


def staff_only_in_fees(sc: Scorecard) -> DataFrame:
    """Staff with loyalty sign-ups but no counted transactions, whom the scorecard drops."""
    return sc.acquisition_summary.join(sc.speed_summary.select("staff"), "staff", "left_anti").select(
        "staff", "acquisitions", "fee_total"
    )


def page_rows(scorecard_df: DataFrame, view: str) -> DataFrame:
    """Formatted, coloured report rows of one view, with their position on the page."""
    ranked = rank_in_order(scorecard_df, _report_keys())
    return ranked.select(
        F.lit(view).alias("view"),
        "position",
        html_escape(F.col("staff")).alias("staff_html"),
        F.col("txns").cast("string").alias("txns_text"),
        F.col("avg_mmss").alias("avg_text"),
        F.format_string("%.1f%%", F.col("pct_within_target")).alias("pct_text"),
        "speed_tier",
        F.col("acquisitions").cast("string").alias("acq_text"),
        F.format_string("%.3f", F.col("acq_per_100")).alias("per100_text"),
        F.format_string("%.2f%%", F.col("conversion_rate") * 100.0).alias("conversion_text"),
        "acq_tier",
        F.col("recommendation").alias("action"),
        row_color(F.col("speed_tier"), F.col("acq_tier")).alias("color"),
    )


def scorecard_pages(pages: Scorecard) -> DataFrame:
    """Rows of both report pages; ``pages`` must be a scorecard that excludes nobody."""
    return page_rows(pages.overall_scorecard, "overall").unionByName(page_rows(pages.peak_scorecard, "peak"))


def workbook_overall_table(sc: Scorecard) -> DataFrame:
    """The overall table as the workbook holds it: staff order, with its position."""
    ranked = rank_in_order(sc.overall_scorecard, [F.col("staff").asc()])
    return ranked.select("position", *SCORECARD_COLUMNS)


def workbook_peak_table(sc: Scorecard) -> DataFrame:
    """The peak table as the workbook holds it: staff order, with its position."""
    ranked = rank_in_order(sc.peak_scorecard, [F.col("staff").asc()])
    return ranked.select("position", *SCORECARD_COLUMNS)


def receipt_match_rate(sc: Scorecard) -> DataFrame:
    """Per staff member with sign-ups: distinct loyalty receipts, how many match the
    receipt of a counted transaction (any staff member), and the matched share.

    Receipts are compared trimmed and exactly; a low share points at sign-ups credited
    without a sale in the exports, or at exports that do not line up with the fee files.
    """
    sales = sc.filtered_transactions.select(trim_ws(F.col("receipt_id")).alias("receipt")).distinct()
    credited = (
        sc._exclude(sc.fee_lines.where(F.col("is_ff") & F.col("receipt").isNotNull()))
        .select("staff", "receipt")
        .distinct()
    )
    matched = credited.join(sales.withColumn("_sale", F.lit(True)), "receipt", "left")
    per_staff = matched.groupBy("staff").agg(
        F.count(F.lit(1)).alias("acquisitions"),
        F.count_if(F.col("_sale").isNotNull()).alias("matched"),
    )
    return per_staff.select(
        "staff",
        "acquisitions",
        "matched",
        (F.col("acquisitions") - F.col("matched")).alias("unmatched"),
        round_half_even(F.col("matched") / F.col("acquisitions"), 4).alias("match_rate"),
    )
