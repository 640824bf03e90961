"""Data-quality and maintenance views over the raw inputs.

They count, never remove: the scorecard keeps every row these views flag. Each one
aggregates on a well-spread key first (a full row, a receipt, a staff spelling) and only
then on the coarse key it reports, so hot staff or files never land in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import ScorecardConfig
from tillpace.functions import stable_sum, merged_sums, normalize_name, parse_plain_number, parse_wallclock, sum_to_double, trim_ws
from tillpace.operators.channels import prefer_in_store, with_channel_flags
from tillpace.operators.exclusion import mark_excluded
from tillpace.operators.ordering import previous_in_order
from tillpace.operators.speed import merge_partials
from tillpace.plans.scorecard import Scorecard
from tillpace.sources.exclusions import exclusion_names_by_version
from tillpace.sources.fees import accepted_fee_files
from tillpace.sources.tables import TXN_TIMES_SCHEMA, RawTables
from tillpace.sources.transactions import export_completion_column


def _count(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_copies")).otherwise(0)).cast("long")


def _digest() -> F.Column:
    """64 bits for what a transaction row holds beside its export and receipt.

    NULLs are hashed by their place, too. Digests are only compared among rows of one
    receipt, so that two different rows are practically never taken for equal.
    """
    names = [f.name for f in TXN_TIMES_SCHEMA.fields if f.name not in ("export_id", "receipt_id")]
    return F.xxhash64(*[part for name in names for part in (F.col(name), F.col(name).isNull())])


def transaction_validation(tables: RawTables) -> DataFrame:
    """Per export: rows, missing staff, missing or unparseable durations, unparseable
    times (only where the export has a completion column), and repeated rows.

    Texts are judged where they are read; only the verdicts and a digest are grouped.
    """
    has_time = export_completion_column(tables.tx_exports).select(
        "export_id", F.col("completion_header").isNotNull().alias("has_time")
    )
    t = F.col("transaction_time")
    c = F.col("transaction_completed")
    verdicts = {
        "null_staff": F.col("transaction_by").isNull(),
        "missing_duration": t.isNull(),
        "bad_duration": t.isNotNull() & parse_plain_number(t).isNull(),
        "_bad_time_text": c.isNotNull() & parse_wallclock(c).isNull(),
    }
    bits = sum((F.when(verdict, 1 << i).otherwise(0) for i, verdict in enumerate(verdicts.values())), F.lit(0))
    judged = tables.txn_times.select("export_id", "receipt_id", _digest().alias("_digest"), bits.alias("_bits"))
    distinct_rows = judged.groupBy("export_id", "receipt_id", "_digest", "_bits").agg(F.count(F.lit(1)).alias("_copies"))
    per_export = distinct_rows.groupBy("export_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        *[_count(F.col("_bits").bitwiseAND(1 << i) > 0).alias(name) for i, name in enumerate(verdicts)],
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
    )
    zero = F.lit(0).cast("long")
    return has_time.join(per_export, "export_id", "left").select(
        "export_id",
        F.coalesce(F.col("rows"), zero).alias("rows"),
        F.coalesce(F.col("null_staff"), zero).alias("null_staff"),
        F.coalesce(F.col("missing_duration"), zero).alias("missing_duration"),
        F.coalesce(F.col("bad_duration"), zero).alias("bad_duration"),
        F.when(F.col("has_time"), F.coalesce(F.col("_bad_time_text"), zero)).otherwise(zero).alias("bad_time"),
        (~F.col("has_time")).alias("no_time_column"),
        F.coalesce(F.col("repeated"), zero).alias("repeated"),
    )


def fee_line_validation(tables: RawTables, config: ScorecardConfig | None = None) -> DataFrame:
    """Per accepted fee file: Report and other-sheet rows, missing fields, bad or negative
    cash, loyalty lines and repeated Report rows."""
    config = config or ScorecardConfig()
    cols = tables.fee_lines.columns
    distinct_rows = tables.fee_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    report = F.col("sheet") == config.report_sheet
    cash = F.col("cash_value")
    finite = cash.isNotNull() & ~F.isnan(cash) & (F.abs(cash) != float("inf"))
    is_ff = F.coalesce(F.lower(F.col("fee_donation_name")).contains(config.loyalty_fee_text), F.lit(False))
    per_file = distinct_rows.groupBy("file_id").agg(
        _count(report).alias("report_rows"),
        _count(~report).alias("other_sheet_rows"),
        _count(report & F.col("receipt_id").isNull()).alias("null_receipt"),
        _count(report & F.col("fee_donation_name").isNull()).alias("null_fee_name"),
        _count(report & F.col("transaction_date").isNull()).alias("null_fee_at"),
        _count(report & F.col("budtender").isNull()).alias("null_staff"),
        _count(report & ~finite).alias("bad_cash"),
        _count(report & finite & (cash < 0)).alias("negative_cash"),
        _count(report & is_ff).alias("ff_lines"),
        (
            F.sum(F.when(report, F.col("_copies")).otherwise(0)) - F.count(F.when(report, F.lit(1)))
        ).cast("long").alias("repeated"),
    )
    names = [
        "report_rows", "other_sheet_rows", "null_receipt", "null_fee_name", "null_fee_at",
        "null_staff", "bad_cash", "negative_cash", "ff_lines", "repeated",
    ]
    accepted = accepted_fee_files(tables.fee_files, config).select("file_id")
    return accepted.join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names]
    )


def repeated_transactions(tables: RawTables) -> DataFrame:
    """Receipts on two or more transaction rows: rows, exports, and whether all rows agree
    on every column but the export. Rows are compared by digests, never moved whole."""
    per_export = tables.txn_times.select("receipt_id", "export_id", _digest().alias("_digest")).groupBy("receipt_id", "export_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_digest").alias("least"), F.max("_digest").alias("most")
    )
    per_receipt = per_export.groupBy("receipt_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("exports"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    return per_receipt.where(F.col("rows") >= 2).select(
        "receipt_id", "rows", "exports", (F.col("least") == F.col("most")).alias("identical")
    )


def repeated_fee_lines(sc: Scorecard) -> DataFrame:
    """Parsed fee lines that occur two or more times: copies and files they appear in."""
    key = ["receipt", "fee_name", "fee_at", "cash_value", "staff"]
    return (
        sc.fee_lines.groupBy(*key, "file_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


def _raw_spellings(tables: RawTables, config: ScorecardConfig) -> DataFrame:
    """Per raw staff text (NULL as 'nan'): its transaction rows and fee lines, all sheets."""
    missing = F.lit(config.missing_staff)
    tx = tables.txn_times.groupBy(F.coalesce(F.col("transaction_by"), missing).alias("raw")).agg(
        F.count(F.lit(1)).alias("tx_rows")
    )
    fees = tables.fee_lines.groupBy(F.coalesce(F.col("budtender"), missing).alias("raw")).agg(
        F.count(F.lit(1)).alias("fee_rows")
    )
    return tx.join(fees, "raw", "full_outer").select(
        "raw",
        F.coalesce(F.col("tx_rows"), F.lit(0)).cast("long").alias("tx_rows"),
        F.coalesce(F.col("fee_rows"), F.lit(0)).cast("long").alias("fee_rows"),
        F.col("tx_rows").isNotNull().alias("_in_tx"),
        F.col("fee_rows").isNotNull().alias("_in_fees"),
    )


def staff_name_normalization(tables: RawTables, config: ScorecardConfig | None = None) -> DataFrame:
    """Every raw staff spelling with its normalised form and where it occurs."""
    config = config or ScorecardConfig()
    raw = _raw_spellings(tables, config)
    source = (
        F.when(F.col("_in_tx") & F.col("_in_fees"), F.lit("both"))
        .when(F.col("_in_tx"), F.lit("transactions"))
        .otherwise(F.lit("fees"))
    )
    return raw.select("raw", normalize_name(F.col("raw")).alias("normalized"), source.alias("source"))


def name_variant_groups(tables: RawTables, config: ScorecardConfig | None = None) -> DataFrame:
    """Normalised names spelled several raw ways, with row counts and the main spelling."""
    config = config or ScorecardConfig()
    raw = _raw_spellings(tables, config).withColumn("normalized", normalize_name(F.col("raw")))
    return (
        raw.groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("tx_rows").cast("long").alias("tx_rows"),
            F.sum("fee_rows").cast("long").alias("fee_rows"),
            # Most transaction rows first; ties go to the smallest text by code point.
            F.min_by(F.col("raw"), F.struct((-F.col("tx_rows")).alias("n"), F.col("raw").alias("r"))).alias("top_spelling"),
        )
        .where(F.col("spellings") >= 2)
    )


def fee_name_audit(sc: Scorecard) -> DataFrame:
    """Per fee name (NULL its own value): loyalty flag, lines, distinct receipts, cash."""
    per_receipt = sc.fee_lines.groupBy("fee_name", "is_ff", "receipt").agg(
        F.count(F.lit(1)).alias("_lines"),
        stable_sum(F.col("cash_value")).alias("_cash"),
    )
    return per_receipt.groupBy("fee_name", "is_ff").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.col("receipt")).alias("receipts"),
        sum_to_double(merged_sums(F.col("_cash"))).alias("cash_total"),
    ).select("fee_name", "is_ff", "lines", "receipts", "cash_total")


def late_transaction_rows(sc: Scorecard) -> DataFrame:
    """Per export in arrival order: its rows, time span, and rows completed before the
    preceding export had been received."""
    exports = previous_in_order(
        sc.tables.tx_exports.select("export_id", "received_at"),
        ["received_at", "export_id"],
        "received_at",
        F.to_date("received_at"),
        "prev_received_at",
    )
    per_export = (
        sc.parsed_transactions.select("export_id", "completed_at")
        .join(exports.select("export_id", "prev_received_at"), "export_id")
        .groupBy("export_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("completed_at").alias("first_completed"),
            F.max("completed_at").alias("last_completed"),
            F.count_if(F.col("completed_at") < F.col("prev_received_at")).alias("late_rows"),
        )
    )
    zero = F.lit(0).cast("long")
    return exports.join(per_export, "export_id", "left").select(
        "export_id",
        "received_at",
        F.coalesce(F.col("rows"), zero).alias("rows"),
        "first_completed",
        "last_completed",
        F.coalesce(F.col("late_rows"), zero).alias("late_rows"),
    )


def late_fee_lines(sc: Scorecard) -> DataFrame:
    """Per accepted fee file in arrival order: its lines, fee-time span, and lines dated
    before the preceding accepted file had been received."""
    files = previous_in_order(
        accepted_fee_files(sc.tables.fee_files, sc.config).select("file_id", "received_at"),
        ["received_at", "file_id"],
        "received_at",
        F.to_date("received_at"),
        "prev_received_at",
    )
    per_file = (
        sc.fee_lines.select("file_id", "fee_at")
        .join(files.select("file_id", "prev_received_at"), "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("fee_at").alias("first_fee_at"),
            F.max("fee_at").alias("last_fee_at"),
            F.count_if(F.col("fee_at") < F.col("prev_received_at")).alias("late_lines"),
        )
    )
    zero = F.lit(0).cast("long")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "received_at",
        F.coalesce(F.col("lines"), zero).alias("lines"),
        "first_fee_at",
        "last_fee_at",
        F.coalesce(F.col("late_lines"), zero).alias("late_lines"),
    )


def exclusion_list_changes(tables: RawTables) -> DataFrame:
    """Names each former-staff list version added or removed against the next lower one."""
    versions = previous_in_order(
        tables.exclusion_lists.select("version", "committed_at"),
        ["version"],
        "version",
        F.floor(F.col("version") / 1024),
        "prev_version",
    )
    names = exclusion_names_by_version(tables.exclusion_lists).select("version", "name")
    current = names.join(versions, "version")
    previous = names.select(F.col("version").alias("prev_version"), "name")
    added = current.join(previous, ["prev_version", "name"], "left_anti").select(
        "version", "name", F.lit("added").alias("change"), "committed_at"
    )
    removed = (
        previous.join(versions.where(F.col("prev_version").isNotNull()), "prev_version")
        .join(names, ["version", "name"], "left_anti")
        .select("version", "name", F.lit("removed").alias("change"), "committed_at")
    )
    return added.unionByName(removed)


def unmatched_fee_receipts(sc: Scorecard) -> DataFrame:
    """Loyalty receipts (no exclusions) that match no transaction receipt, per staff text."""
    tx_receipts = sc.tables.txn_times.select(trim_ws(F.col("receipt_id")).alias("receipt")).distinct()
    ff = sc.fee_lines.where(F.col("is_ff") & F.col("receipt").isNotNull())
    return (
        ff.join(tx_receipts, "receipt", "left_anti")
        .groupBy("receipt", "staff")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("fee_at").alias("first_fee_at"))
    )


def _kept_loyalty_lines(sc: Scorecard) -> DataFrame:
    lines = sc.fee_lines.where(F.col("is_ff"))
    return sc._exclude(lines)


def shared_receipts(sc: Scorecard) -> DataFrame:
    """Loyalty receipts credited to two or more staff texts, each of whom counts it."""
    pairs = _kept_loyalty_lines(sc).where(F.col("receipt").isNotNull()).select("receipt", "staff").distinct()
    return (
        pairs.groupBy("receipt")
        .agg(F.count(F.lit(1)).alias("staff_count"), F.sort_array(F.collect_list("staff")).alias("staff"))
        .where(F.col("staff_count") >= 2)
    )


def ff_refund_lines(sc: Scorecard) -> DataFrame:
    """Per staff member: negative loyalty-fee lines, their total and distinct receipts."""
    refunds = _kept_loyalty_lines(sc).where(F.col("cash_value") < 0)
    per_receipt = refunds.groupBy("staff", "receipt").agg(
        F.count(F.lit(1)).alias("_lines"), stable_sum(F.col("cash_value")).alias("_cash")
    )
    return per_receipt.groupBy("staff").agg(
        F.sum("_lines").cast("long").alias("refund_lines"),
        sum_to_double(merged_sums(F.col("_cash"))).alias("refund_total"),
        F.count(F.col("receipt")).alias("refund_receipts"),
    )


def staff_activity(sc: Scorecard) -> DataFrame:
    """Per staff spelling: span and days of counted, timed activity (no exclusions), and
    whether the current former-staff list removes it."""
    # Day partials of timed rows before exclusions carry counts and time spans per day.
    kept = prefer_in_store(sc.partials, sc.in_store_test).where(F.col("day").isNotNull())
    per_day = kept.groupBy("staff", "day").agg(
        F.sum("rows").alias("_rows"), F.min("first_at").alias("_first"), F.max("last_at").alias("_last")
    )
    per_staff = per_day.groupBy("staff").agg(
        F.min("_first").alias("first_completed"),
        F.max("_last").alias("last_completed"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_rows").cast("long").alias("txns"),
    )
    names = sc.exclusions if sc.exclusions is not None else sc.tables.exclusion_lists.sparkSession.createDataFrame([], "name string")
    return mark_excluded(per_staff, names).select(
        "staff", "first_completed", "last_completed", "active_days", "txns", "excluded"
    )


def channel_audit(sc: Scorecard) -> DataFrame:
    """Per channel combination (exact text, NULL its own value): its fate under the
    delivery, non-stop and in-store rules, row count, and whether it is kept."""
    # Count rows per combination first, then run the text rules once per combination.
    counted = sc.parsed_transactions.groupBy("order_type", "order_source", "order_method").agg(
        F.count(F.lit(1)).alias("rows")
    )
    flagged = with_channel_flags(counted, sc.config)
    fate = (
        F.when(F.col("is_delivery"), F.lit("delivery"))
        .when(F.col("is_nonstop"), F.lit("nonstop"))
        .when(F.col("in_store"), F.lit("in_store"))
        .otherwise(F.lit("other"))
    )
    combos = flagged.withColumn("fate", fate)
    any_in = combos.agg(F.coalesce(F.max(F.col("fate") == "in_store"), F.lit(False)).alias("_any"))
    kept = (F.col("fate") == "in_store") | ((F.col("fate") == "other") & ~F.col("_any"))
    return combos.crossJoin(F.broadcast(any_in)).select(
        "order_type", "order_source", "order_method", "fate", "rows", kept.alias("kept")
    )


def exclusion_matches(sc: Scorecard, names: DataFrame) -> DataFrame:
    """Per former-staff name: counted transactions and fee lines it removes, and the raw
    spellings it matches. Counts come from per-spelling totals, so each raw spelling is
    normalised once."""
    kept = prefer_in_store(sc.hour_partials, sc.in_store_test)
    tx = merge_partials(kept, ["staff"]).select("staff", F.col("rows").alias("tx_rows"))
    fees = sc.fee_lines.groupBy("staff").agg(F.count(F.lit(1)).alias("fee_lines"))
    spellings = tx.join(fees, "staff", "full_outer").withColumn("name", normalize_name(F.col("staff")))
    wanted = names.select("name").distinct()
    matched = spellings.join(F.broadcast(wanted), "name").groupBy("name").agg(
        F.sum("tx_rows").alias("tx_rows"),
        F.sum("fee_lines").alias("fee_lines"),
        F.sort_array(F.collect_list("staff")).alias("raw_spellings"),
    )
    zero = F.lit(0).cast("long")
    return wanted.join(matched, "name", "left").select(
        "name",
        F.coalesce(F.col("tx_rows"), zero).cast("long").alias("tx_rows"),
        F.coalesce(F.col("fee_lines"), zero).cast("long").alias("fee_lines"),
        F.coalesce(F.col("raw_spellings"), F.array().cast("array<string>")).alias("raw_spellings"),
    )
