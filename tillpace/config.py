"""Parameters and rule tables of the staff scorecard.

Every threshold, pattern and lookup table the jobs use lives here, so a caller can
change the target time, the peak hours or the counted fee without touching a plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Completion-time header names an export may carry, in order of preference.
COMPLETION_HEADERS = (
    "TransactionCompleted",
    "Transaction Completed",
    "Transaction_Completed",
    "CompletedAt",
)

# Columns every transaction export is expected to carry, besides the completion time.
EXPECTED_TX_COLUMNS = (
    "TransactionBy",
    "TransactionTime",
    "OrderType",
    "OrderSource",
    "OrderMethod",
)

# Header names a fee workbook's sheet must hold for its lines to be usable.
REQUIRED_FEE_COLUMNS = ("TransactionDate", "CashValue", "Budtender")

# Speed tier names.
GRAY, GREEN, YELLOW, RED = "Gray", "Green", "Yellow", "Red"
# Acquisition tier names.
LOW, MID, HIGH = "Low", "Mid", "High"

# Coaching action per (speed tier, acquisition tier); Gray maps to one action for any tier.
RECOMMENDATIONS = (
    (GREEN, HIGH, "mentor"),
    (GREEN, MID, "pitch_more"),
    (GREEN, LOW, "pitch_more"),
    (YELLOW, HIGH, "trim_time"),
    (YELLOW, MID, "improve_both"),
    (YELLOW, LOW, "improve_both"),
    (RED, HIGH, "speed_training"),
    (RED, MID, "formal_plan"),
    (RED, LOW, "formal_plan"),
)
GRAY_ACTION = "monitor"
FALLBACK_ACTION = "review"

# Days after which an action is rechecked; the other actions set no date.
RECHECK_DAYS = {"improve_both": 7, "formal_plan": 14}

# What each action asks of the staff member, in this library's own words.
ACTION_NOTES = {
    "mentor": "On target for speed and sign-ups: keep going and coach a colleague.",
    "pitch_more": "Fast at the till: offer the loyalty programme to every customer.",
    "trim_time": "Strong sign-ups: keep the offer, save a few seconds per sale.",
    "improve_both": "Work on speed and on the offer together; review in a week.",
    "speed_training": "Customers sign up, but they wait too long: watch three sales together and pick one step to shorten.",
    "formal_plan": "Below target on both: two-week improvement plan with check-ins.",
    "monitor": "Too few transactions to judge yet; look again next period.",
    "review": "Review by hand.",
}

# Row colours of the report pages, by speed tier and acquisition tier.
COLOR_GREEN_HIGH = "#d5f5e3"
COLOR_GREEN = "#e8f8f5"
COLOR_YELLOW_HIGH = "#fcf3cf"
COLOR_YELLOW = "#fef5e7"
COLOR_RED = "#f5b7b1"
COLOR_OTHER = "#eceff1"

# Fee workbook file-name patterns: the one the report used by default and the one its
# documentation names.
DEFAULT_FEE_PATTERN = "Fee_*Transactions*.xlsx"
DOCUMENTED_FEE_PATTERN = "Fee _ Donation Transactions *.xlsx"

# First bytes of a real workbook (a zip archive), in hex.
WORKBOOK_MAGIC_HEX = "504b0304"


@dataclass(frozen=True)
class ScorecardConfig:
    """Thresholds and patterns of one scorecard run."""

    target_seconds: float = 90.0
    min_txns: int = 30
    green_pct: float = 70.0
    yellow_pct: float = 50.0
    yellow_seconds: float = 120.0
    quantiles: tuple[float, float] = (0.25, 0.75)
    peak_hours: tuple[int, ...] = (15, 16, 17, 18, 19)
    delivery_text: str = "delivery"
    in_store_text: str = "in-store"
    loyalty_fee_text: str = "frequent flyer"
    report_sheet: str = "Report"
    missing_staff: str | None = "nan"  # None leaves missing names NULL
    # Legacy peak counting: any fee type counts in the peak view ...
    peak_fee_scope: str = "ff"
    # ... and only for staff who have a loyalty fee overall.
    peak_requires_overall: bool = False
    sweep_targets: tuple[int, ...] = field(default=(60, 90, 120))

    def with_peak_hours(self, hours) -> "ScorecardConfig":
        return replace(self, peak_hours=tuple(int(h) for h in hours))

    def legacy_peak(self) -> "ScorecardConfig":
        return replace(self, peak_fee_scope="all", peak_requires_overall=True)


DEFAULT_CONFIG = ScorecardConfig()
