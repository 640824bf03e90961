"""HTML report pages: one UTF-8 page per view, rows in report order.

Lines are built as columns on the executors; each page is then written by one task,
because a page is one file and holds one line per staff member of its view.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import ACTION_NOTES
from tillpace.functions import html_escape

VIEW_TITLES = {"overall": "Staff scorecard - overall", "peak": "Staff scorecard - peak hours"}
# Column headings and the columns that fill them.
_COLUMNS = {
    "Staff": "staff_html", "Sales": "txns_text", "Mean time": "avg_text", "Within target": "pct_text", "Speed": "speed_tier",
    "Sign-ups": "acq_text", "Per 100 sales": "per100_text", "Conversion": "conversion_text", "Sign-up tier": "acq_tier",
    "Next step": "_note",
}
_LOOK = ".card caption{font-size:1.4rem;margin-bottom:1rem} .card td{white-space:nowrap} .card td:last-child{white-space:normal}"


def _header(title: str) -> str:
    heads = "".join(f'<th scope="col">{h}</th>' for h in _COLUMNS)
    return (
        f'<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>{title}</title><style>{_LOOK}</style></head>'
        f'<body><table class="card"><caption>{title}</caption><thead><tr>{heads}</tr></thead><tbody>'
    )


FOOTER = "</tbody></table></body></html>"


def page_lines(rows: DataFrame, views=("overall", "peak")) -> DataFrame:
    """Columns view, seq, line: a header, one line per row by position, and a footer.

    A view without rows still gets its header and footer.
    """
    spark = rows.sparkSession
    notes = F.create_map(*[F.lit(x) for x in chain.from_iterable(ACTION_NOTES.items())])
    rows = rows.withColumn("_note", html_escape(F.coalesce(notes[F.col("action")], F.col("action"))))
    cells = [F.concat(F.lit("<td>"), F.col(c), F.lit("</td>")) for c in _COLUMNS.values()]
    body = rows.select(
        "view",
        F.col("position").cast("long").alias("seq"),
        F.concat(F.lit('<tr bgcolor="'), F.col("color"), F.lit('">'), *cells, F.lit("</tr>")).alias("line"),
    )
    frame = spark.createDataFrame(
        [(v, -1, _header(VIEW_TITLES.get(v, v))) for v in views] + [(v, 2**62, FOOTER) for v in views],
        "view string, seq long, line string",
    )
    return body.unionByName(frame)


def write_pages(rows: DataFrame, folder: str, views=("overall", "peak")) -> dict[str, str]:
    """Write each view's page as one text file under ``folder/<view>``; returns the folders."""
    lines = page_lines(rows, views)
    out = {}
    for view in views:
        target = f"{folder.rstrip('/')}/{view}"
        (
            lines.where(F.col("view") == view)
            .repartition(1)
            .sortWithinPartitions("seq")
            .select("line")
            .write.mode("errorifexists")
            .text(target)
        )
        out[view] = target
    return out
