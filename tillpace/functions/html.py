"""HTML text escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def html_escape(c: Column) -> Column:
    """Write & < > as entities; everything else, quotes included, is unchanged."""
    s = F.replace(c, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    return F.replace(s, F.lit(">"), F.lit("&gt;"))
