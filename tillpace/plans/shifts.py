"""What staff do in a shift, and what sign-ups cost them in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpace.functions import mean_of_sum, merged_sums, trim_ws
from tillpace.operators.speed import finish_speed, merge_partials, speed_partials
from tillpace.plans.scorecard import Scorecard

SHIFT_GAP = "interval 4 hours"


def shift_summary(sc: Scorecard) -> DataFrame:
    """Sales, speed and sign-ups of every shift of every staff member.

    A shift ends when more than ``SHIFT_GAP`` pass without a sale or sign-up. All that a
    person does within one clock hour belongs to one shift, so rows are summed by hour first
    and only the hours are put in order.
    """
    hour = lambda c: F.date_trunc("hour", F.col(c)).cast("timestamp_ntz").alias("at")
    sales = sc.filtered_transactions.where("completed_at is not null")
    sales = speed_partials(sales.withColumn("at", hour("completed_at")), ["staff", "at"], sc.config, time_span="completed_at").drop("within_target")
    lines = sc._exclude(sc.fee_lines.where(F.col("is_ff") & F.col("fee_at").isNotNull()))
    receipts = lines.groupBy("staff", hour("fee_at"), "receipt").agg(F.min("fee_at").alias("first_at"), F.max("fee_at").alias("last_at"))
    spans = ["staff", "at", "first_at", "last_at"]
    hours = sales.select(*spans).unionByName(receipts.select(*spans)).groupBy("staff", "at").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = Window.partitionBy("staff").orderBy("at")
    begins = F.coalesce(F.col("first_at") > F.lag("last_at").over(in_order) + F.expr(SHIFT_GAP), F.lit(True))
    hours = hours.withColumn("begins", begins.cast("int")).withColumn("shift", F.sum("begins").over(in_order))
    counted = sales.drop("first_at", "last_at")
    shifts = hours.join(counted, ["staff", "at"], "left").groupBy("staff", "shift").agg(
        F.min("first_at").alias("shift_start"), F.max("last_at").alias("shift_end"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("txns"),
        mean_of_sum(merged_sums(F.col("seconds_sum")), F.sum("timed_rows")).alias("avg_seconds"),
    )
    signups = receipts.join(hours.select("staff", "at", "shift"), ["staff", "at"]).groupBy("staff", "shift").agg(F.count_distinct("receipt").alias("signups"))
    return shifts.join(signups, ["staff", "shift"], "left").select(
        "staff", "shift_start", "shift_end", "txns", "avg_seconds", F.coalesce("signups", F.lit(0)).cast("long").alias("acquisitions"))


def signup_time_cost(sc: Scorecard) -> DataFrame:
    """Mean times of sales with and without a loyalty sign-up, and the tier without the former.

    A sale is a sign-up sale if any loyalty line names its receipt. Sales are summed by
    receipt before they meet the fee lines, so no line counts a sale twice.
    """
    receipts = sc.fee_lines.where(F.col("is_ff") & F.col("receipt").isNotNull()).select("receipt").distinct().withColumn("signup", F.lit(True))
    sales = sc.filtered_transactions.withColumn("receipt", trim_ws(F.col("receipt_id")))
    partials = speed_partials(sales, ["staff", "receipt"], sc.config).join(receipts, "receipt", "left")
    partials = merge_partials(partials.withColumn("signup", F.coalesce("signup", F.lit(False))), ["staff", "signup"])

    def summary(of: DataFrame, name: str) -> DataFrame:
        found = finish_speed(merge_partials(of, ["staff"]), ["staff"], sc.config)
        return found.select("staff", *[F.col(c).alias(f"{name}_{c}") for c in ("txns", "avg_seconds", "speed_tier")])

    both = summary(partials, "all").join(summary(partials.where("signup"), "signup"), "staff", "left").join(summary(partials.where("not signup"), "other"), "staff", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return both.select(
        "staff", count("signup_txns").alias("signup_sales"), count("other_txns").alias("other_sales"), "signup_avg_seconds", "other_avg_seconds",
        (F.col("signup_avg_seconds") - F.col("other_avg_seconds")).alias("extra_seconds"), F.col("all_speed_tier").alias("speed_tier"),
        F.coalesce("other_speed_tier", F.lit("Gray")).alias("other_speed_tier"))
