"""Incremental scorecard refresh on Structured Streaming.

New deliveries land as Parquet files in one folder per raw table (``landing/<table>/``).
File streams pick them up; each micro-batch is reduced to mergeable state and appended
to a state folder in the shared work folder:

* speed partials per (staff, in-store flag, day, hour) of the batch's transaction lines;
* a (staff, receipt) roll-up of the batch's fee lines (line counts, loyalty counts,
  cash sums, first and last fee time, peak flags).

Because the in-store preference, former-staff removal and the quartiles are global, the
scorecard is never updated by deltas: after each batch it is finished in batch from the
state and the overall, peak and thresholds tables are published again. Every so many batches
the state is merged into a snapshot, so a publication reads one row for each key and the
newest batches, however long the stream has run. A batch takes files up to a number of bytes,
so publications follow the amount delivered, not the number of files it was cut into.

Exactly once. The stream checkpoints record which files each batch read, so a restart
resumes where it stopped. A retried batch writes its state under a new attempt id and
readers keep one attempt per batch, so nothing is counted twice and nothing is deleted.
Export headers, fee-file metadata and former-staff lists are small metadata tables read
in batch from their landing folders whenever the scorecard is finished; they land before
the lines that refer to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillpace.config import ScorecardConfig
from tillpace.functions import merged_sums, sum_to_double
from tillpace.operators.acquisitions import merge_receipt_rollup, receipt_rollup
from tillpace.operators.channels import drop_delivery_and_nonstop
from tillpace.operators.speed import finish_speed, merge_partials
from tillpace.plans.scorecard import PARTIAL_KEYS, Scorecard, channel_partials
from tillpace.sinks.tables import publish_tables, read_published
from tillpace.sources.fees import parse_fee_lines, with_fee_peak_flag
from tillpace.sources.tables import SCHEMAS, RawTables
from tillpace.sources.transactions import parse_transactions


@dataclass(frozen=True)
class RefreshFolders:
    """Where deliveries land and where the refresh keeps its state and outputs."""

    landing: str
    work: str

    def table(self, name: str) -> str:
        return f"{self.landing.rstrip('/')}/{name}"

    def state(self, name: str) -> str:
        return f"{self.work.rstrip('/')}/state/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work.rstrip('/')}/checkpoints/{name}"

    @property
    def outputs(self) -> str:
        return f"{self.work.rstrip('/')}/published"


def read_landed(spark: SparkSession, folders: RefreshFolders, name: str) -> DataFrame:
    """Everything landed so far for raw table ``name``; empty before the first file."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(folders.table(name))
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS[name])


def landed_tables(spark: SparkSession, folders: RefreshFolders) -> RawTables:
    return RawTables(**{name: read_landed(spark, folders, name) for name in SCHEMAS})


@dataclass(frozen=True)
class StateStore:
    """Mergeable state of one stream: a merged snapshot, and the batches since it.

    ``snapshots`` names every finished snapshot and the last batch it holds. The batches that
    follow it are kept in a folder of their own, so a reader opens the newest snapshot and
    that folder, and nothing older.
    """

    spark: SparkSession
    path: str

    def current(self) -> tuple[int, str | None]:
        """The last batch within the newest snapshot (-1 before the first), and its folder."""
        try:
            known = self.spark.read.schema("last_batch long, folder string").parquet(f"{self.path}/snapshots")
        except AnalysisException:
            return -1, None
        newest = known.orderBy(F.desc("last_batch"), "folder").first()
        return (newest.last_batch, newest.folder) if newest else (-1, None)

    def _since(self, last_batch: int) -> str:
        return f"{self.path}/since-{last_batch}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch's state under a fresh attempt id; earlier attempts stay.

        A second, tiny table names the attempts that were written completely. It is appended
        to last, so a crash in between leaves an attempt that no reader takes. A repeated
        batch that the snapshot holds already is left out.
        """
        last_batch, _ = self.current()
        if batch_id <= last_batch:
            return
        attempt = uuid.uuid4().hex
        rows = df.withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "attempt": F.lit(attempt)})
        rows.write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{self._since(last_batch)}/rows")
        marker = self.spark.range(1).select(F.lit(int(batch_id)).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
        marker.write.mode("append").parquet(f"{self._since(last_batch)}/complete")

    def _complete(self, last_batch: int) -> DataFrame | None:
        """One complete attempt of each batch since the snapshot: the smallest attempt id."""
        try:
            complete = self.spark.read.schema("batch_id long, attempt string").parquet(f"{self._since(last_batch)}/complete")
        except AnalysisException:
            return None
        return complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, schema: StructType) -> DataFrame:
        """All state so far; rows of one key may come from the snapshot and from batches."""
        last_batch, folder = self.current()
        merged = self.spark.read.schema(schema).parquet(folder) if folder else self.spark.createDataFrame([], schema)
        kept = self._complete(last_batch)
        if kept is None:
            return merged
        full = StructType(list(schema.fields)).add("batch_id", "long").add("attempt", "string")
        rows = self.spark.read.schema(full).parquet(f"{self._since(last_batch)}/rows")
        return merged.unionByName(rows.join(kept, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt"))

    def compact(self, schema: StructType, merge: Callable[[DataFrame], DataFrame], after: int) -> bool:
        """Merge everything into a new snapshot once ``after`` batches have come since the last.

        The snapshot counts from the moment it is named, after all of it is written. A crash
        before that leaves the old one with its batches in force, one after it the new one; so
        no batch is lost or counted twice. Superseded files stay where they are.
        """
        last_batch, _ = self.current()
        kept = self._complete(last_batch)
        found = kept.agg(F.count("*").alias("n"), F.max("batch_id").alias("last")).first() if kept is not None else None
        if not found or found.n < after:
            return False
        folder = f"{self.path}/merged-{found.last}-{uuid.uuid4().hex}"
        merge(self.read(schema)).select(*schema.names).write.parquet(folder)
        self.spark.createDataFrame([(found.last, folder)], "last_batch long, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/snapshots")
        return True


class ScorecardRefresh:
    """Streams of deliveries into mergeable state, and the scorecard finished from it."""

    def __init__(self, spark: SparkSession, folders: RefreshFolders, config: ScorecardConfig | None = None,
                 files_per_batch: int | None = None, compact_after: int = 20, bytes_per_batch: int = 1 << 30):
        """``files_per_batch``, if given, limits batches instead of ``bytes_per_batch``."""
        self.spark = spark
        self.folders = folders
        self.config = config or ScorecardConfig()
        self.files_per_batch = files_per_batch
        self.bytes_per_batch = bytes_per_batch
        self.last_run: str | None = None  # the newest publication of this object
        self.compact_after = compact_after

    # ---- per-batch state ---------------------------------------------------------

    def speed_state(self, lines: DataFrame) -> DataFrame:
        exports = read_landed(self.spark, self.folders, "tx_exports")
        parsed = parse_transactions(exports, lines, self.config)
        return channel_partials(drop_delivery_and_nonstop(parsed, self.config), self.config)

    def fee_state(self, lines: DataFrame) -> DataFrame:
        files = read_landed(self.spark, self.folders, "fee_files")
        parsed = with_fee_peak_flag(parse_fee_lines(files, lines, self.config), self.config.peak_hours)
        return receipt_rollup(parsed)

    def _state_schema(self, kind: str) -> StructType:
        empty = self.spark.createDataFrame([], SCHEMAS["txn_times" if kind == "speed" else "fee_lines"])
        return (self.speed_state(empty) if kind == "speed" else self.fee_state(empty)).schema

    @property
    def speed_store(self) -> StateStore:
        return StateStore(self.spark, self.folders.state("speed_partials"))

    @property
    def fee_store(self) -> StateStore:
        return StateStore(self.spark, self.folders.state("fee_rollup"))

    def saved_speed_state(self) -> DataFrame:
        return self.speed_store.read(self._state_schema("speed"))

    def saved_fee_state(self) -> DataFrame:
        return self.fee_store.read(self._state_schema("fees"))

    def _merged_speed(self, state: DataFrame) -> DataFrame:
        return merge_partials(state, PARTIAL_KEYS, self.config.sweep_targets)

    # ---- finishing -----------------------------------------------------------------

    def scorecard(self, exclusions="current") -> Scorecard:
        """The scorecard over everything processed so far."""
        return Scorecard(
            landed_tables(self.spark, self.folders), self.config, exclusions,
            partials=self.saved_speed_state(), fee_rollup=self.saved_fee_state(),
        )

    def publish(self) -> str:
        """Recompute and publish the overall, peak and thresholds tables."""
        sc = self.scorecard()
        self.last_run = publish_tables(
            {"overall": sc.overall_scorecard, "peak": sc.peak_scorecard, "thresholds": sc.scorecard_thresholds},
            self.folders.outputs,
        )
        return self.last_run

    # ---- streams -------------------------------------------------------------------

    def _stream(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(self.folders.table(table))

    def _run(self, table: str, handle) -> None:
        query = (
            self._stream(table).writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.folders.checkpoint(table))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def process_transactions(self, publish: bool = True) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.speed_store.append(self.speed_state(batch), batch_id)
            self.speed_store.compact(self._state_schema("speed"), self._merged_speed, self.compact_after)
            if publish:
                self.publish()

        self._run("txn_times", handle)

    def process_fees(self, publish: bool = True) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.fee_store.append(self.fee_state(batch), batch_id)
            self.fee_store.compact(self._state_schema("fees"), merge_receipt_rollup, self.compact_after)
            if publish:
                self.publish()

        self._run("fee_lines", handle)

    def process_metadata(self, table: str, publish: bool = True) -> None:
        """Consume new rows of a metadata table (exports, fee files or list versions).

        Their content is read in batch whenever the scorecard is finished; a new former-
        staff list version changes the scorecard by itself, so its batches republish.
        """

        def handle(batch: DataFrame, batch_id: int) -> None:
            if publish:
                self.publish()

        self._run(table, handle)

    def process_exclusion_lists(self) -> None:
        self.process_metadata("exclusion_lists")

    def refresh(self) -> DataFrame:
        """Process every delivery that has landed, publishing after each batch, and
        return the published overall scorecard. Without new batches, it is published once."""
        before = self.last_run
        self.process_metadata("tx_exports", publish=False)
        self.process_metadata("fee_files", publish=False)
        self.process_transactions()
        self.process_fees()
        self.process_exclusion_lists()
        if self.last_run == before:
            self.publish()
        return read_published(self.spark, self.folders.outputs, "overall")

    # ---- views of the state ----------------------------------------------------------

    def speed_partials_view(self) -> DataFrame:
        """Speed partial sums per (staff, in_store, is_peak) over everything processed."""
        state = self.saved_speed_state()
        is_peak = F.coalesce(F.col("hour").isin(list(self.config.peak_hours)), F.lit(False))
        return state.groupBy("staff", "in_store", is_peak.alias("is_peak")).agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("timed_rows").cast("long").alias("timed_rows"),
            F.when(F.sum("timed_rows") > 0, sum_to_double(merged_sums(F.col("seconds_sum")))).alias("seconds_sum"),
            F.sum("within_target").cast("long").alias("within_target"),
        )

    def receipt_keys_view(self) -> DataFrame:
        """Distinct (staff, receipt, is_ff, is_peak) of processed fee lines with a receipt."""
        r = self.saved_fee_state().where(F.col("receipt").isNotNull())
        merged = r.groupBy("staff", "receipt").agg(
            *[F.sum(c).alias(c) for c in ("lines", "ff_lines", "ff_peak_lines", "peak_lines")]
        )
        ff_off = F.col("ff_lines") - F.col("ff_peak_lines")
        other_peak = F.col("peak_lines") - F.col("ff_peak_lines")
        other_off = F.col("lines") - F.col("ff_lines") - other_peak
        combos = F.array(
            F.when(F.col("ff_peak_lines") > 0, F.struct(F.lit(True).alias("is_ff"), F.lit(True).alias("is_peak"))),
            F.when(ff_off > 0, F.struct(F.lit(True).alias("is_ff"), F.lit(False).alias("is_peak"))),
            F.when(other_peak > 0, F.struct(F.lit(False).alias("is_ff"), F.lit(True).alias("is_peak"))),
            F.when(other_off > 0, F.struct(F.lit(False).alias("is_ff"), F.lit(False).alias("is_peak"))),
        )
        return (
            merged.select("staff", "receipt", F.explode(F.filter(combos, lambda c: c.isNotNull())).alias("k"))
            .select("staff", "receipt", F.col("k.is_ff").alias("is_ff"), F.col("k.is_peak").alias("is_peak"))
        )

    def weekly_speed_view(self) -> DataFrame:
        """Per ISO week and staff member: speed figures over counted, timed transactions.

        Late rows land in the partials of the day they belong to, so an earlier week is
        revised however late its rows arrive.
        """
        sc = self.scorecard()
        week = F.date_trunc("week", F.col("day")).cast("date")
        merged = merge_partials(sc.kept_day_partials.withColumn("week_start", week), ["week_start", "staff"])
        return finish_speed(merged, ["week_start", "staff"], self.config).select(
            "week_start", "staff", "txns", "avg_seconds", "pct_within_target", "speed_tier"
        )


__all__ = ["PARTIAL_KEYS", "RefreshFolders", "ScorecardRefresh", "StateStore"]
