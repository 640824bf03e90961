"""tillpace: staff speed and loyalty sign-up scorecards on Apache Spark.

From point-of-sale transaction exports, fee and donation workbooks and a versioned list
of former staff, the jobs clean and filter the records, measure each staff member's
service speed and loyalty-programme conversion overall and at peak hours, assign
threshold and quartile tiers, and attach a coaching action.
"""

from tillpace.config import DEFAULT_CONFIG, ScorecardConfig
from tillpace.plans.scorecard import Scorecard, scorecard
from tillpace.sources.tables import RawTables, load_tables

__all__ = ["DEFAULT_CONFIG", "RawTables", "Scorecard", "ScorecardConfig", "load_tables", "scorecard"]
