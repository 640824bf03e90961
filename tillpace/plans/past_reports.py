"""Every past overall report, from only what had been delivered by its date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.functions import normalize_name
from tillpace.operators.quartiles import exact_quantiles
from tillpace.operators.speed import finish_speed, merge_partials, speed_partials
from tillpace.operators.tiers import acq_tier, recommendation
from tillpace.plans.scorecard import SCORECARD_COLUMNS, Scorecard, with_rates
from tillpace.session import snapshot
from tillpace.sources.exclusions import exclusion_names_by_version
from tillpace.sources.fees import accepted_fee_files


def _next_monday(at: Column) -> Column:
    """The first Monday 00:00 after ``at``: the date of the first report that can use it."""
    return F.date_add(F.date_trunc("week", at).cast("date"), 7)


def published_reports(sc: Scorecard) -> DataFrame:
    """One overall scorecard for every Monday after a week with a delivery.

    Sales and sign-ups are summed once by the report that first has them; later reports add
    these sums up, so the transactions are read once however many reports there are. ``sc``
    supplies the tables and rules; its own former-staff setting doesn't matter.
    """
    t, config = sc.tables, sc.config
    arrivals = [t.tx_exports.select(_next_monday("received_at").alias("d")), t.fee_files.select(_next_monday("received_at").alias("d")),
                t.exclusion_lists.select(_next_monday("committed_at").alias("d"))]
    dates = arrivals[0].union(arrivals[1]).union(arrivals[2]).where("d is not null").distinct()
    every = F.broadcast(dates.agg(F.sort_array(F.collect_list("d")).alias("dates")))  # one row of weeks

    def in_later_reports(first: DataFrame) -> DataFrame:
        """A row for every report from the one that ``since`` names on; from all for NULL."""
        later = F.filter("dates", lambda d: F.col("since").isNull() | (d >= F.col("since")))
        return first.crossJoin(every).withColumn("report_date", F.explode(later)).drop("dates", "since")

    exports = t.tx_exports.select("export_id", _next_monday("received_at").alias("since"))
    rows = sc.channel_rows.join(exports, "export_id", "left")
    partials = in_later_reports(snapshot(speed_partials(rows, ["since", "staff", "in_store"], config)))
    stores = partials.groupBy("report_date").agg(F.bool_or("in_store").alias("any_in_store"))
    partials = partials.join(F.broadcast(stores), "report_date").where("in_store or not any_in_store").drop("any_in_store")

    files = accepted_fee_files(t.fee_files, config).select("file_id", _next_monday("received_at").alias("since"))
    receipts = sc.fee_lines.where(F.col("is_ff") & F.col("receipt").isNotNull()).join(files, "file_id").groupBy("staff", "receipt").agg(F.min("since").alias("since"))
    signups = in_later_reports(receipts.groupBy("staff", "since").agg(F.count("*").alias("new"))).groupBy("report_date", "staff").agg(F.sum("new").alias("signups"))

    lists = in_later_reports(t.exclusion_lists.select("version", _next_monday("committed_at").alias("since")))
    versions = lists.groupBy("report_date").agg(F.max("version").alias("version"))
    former = versions.join(exclusion_names_by_version(t.exclusion_lists).select("version", "name"), "version").select("report_date", "name")

    speed = finish_speed(merge_partials(partials, ["report_date", "staff"]), ["report_date", "staff"], config)
    speed = speed.withColumn("name", normalize_name(F.col("staff"))).join(former, ["report_date", "name"], "left_anti").drop("name")
    rated = with_rates(speed, signups, "signups", ["report_date", "staff"])
    thresholds = exact_quantiles(rated.where(F.col("txns") >= config.min_txns), "acq_per_100", config.quantiles, keys=["report_date"])
    edge = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    tiered = rated.join(thresholds.select("report_date", "p25", "p75"), "report_date", "left").withColumn("acq_tier", acq_tier(F.col("acq_per_100"), edge("p25"), edge("p75")))
    return tiered.withColumn("recommendation", recommendation(F.col("speed_tier"), F.col("acq_tier"))).select("report_date", *SCORECARD_COLUMNS)
