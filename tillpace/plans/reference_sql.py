"""DuckDB statements that state what the scorecard queries return, for checking them.

Each query has its own ``<name>.sql`` file beside the plans holding its final SELECT; the
shared steps live in ``scorecard_base.sql``. The statements read the raw tables under
their own names (tx_exports, txn_times, fee_files, fee_lines, exclusion_lists).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Unicode white space, as a regular-expression character class body.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Staff-name normalisation as a DuckDB lambda: trim, lower-case, delete all but letters,
# digits, underscores and white space, collapse white space.
NORM = (
    "lambda s: regexp_replace(regexp_replace(lower(regexp_replace(coalesce(s, ''), "
    f"'^[{WS}]+|[{WS}]+$', '', 'g')), '[^\\p{{L}}\\p{{N}}_{WS}]', '', 'g'), '[{WS}]+', ' ', 'g')"
)

CURRENT_NAMES = "SELECT name FROM x_current_names"
NO_NAMES = "SELECT name FROM x_current_names WHERE false"


def sql_text(name: str) -> str:
    """Contents of ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _expression(name: str) -> str:
    lines = [ln for ln in sql_text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def scorecard_sql(name: str, exclusions: bool = True, peak_hours=(15, 16, 17, 18, 19)) -> str:
    """The full DuckDB statement of query ``name`` over the raw tables."""
    return compose_sql(sql_text(name), exclusions, peak_hours)


def nested_sql(name: str, **views: str) -> str:
    """The statement of query ``name`` over the results of other statements."""
    return "WITH " + ",\n".join(f"{view} AS (\n{text}\n)" for view, text in views.items()) + "\n" + sql_text(name)


def coaching_followup_sql() -> str:
    return nested_sql("coaching_followup", weekly_scorecard=scorecard_sql("weekly_scorecard"))


def exclusion_effect_sql() -> str:
    return nested_sql(
        "exclusion_effect_by_tier",
        all_staff=scorecard_sql("overall_scorecard", exclusions=False),
        by_version=scorecard_sql("scorecards_by_exclusion_version", exclusions=False),
    )


def compose_sql(final: str, exclusions: bool = True, peak_hours=(15, 16, 17, 18, 19)) -> str:
    """The shared steps followed by ``final``, a SELECT over them, as one statement."""
    text = sql_text("scorecard_base") + "\n" + final
    return (
        text.replace("@EXCLUDED@", CURRENT_NAMES if exclusions else NO_NAMES)
        .replace("@PEAK_HOURS@", ", ".join(str(int(h)) for h in peak_hours))
        .replace("@RECOMMENDATION@", _expression("recommendation"))
        .replace("@NORM@", NORM)
        .replace("@WS@", WS)
    )
