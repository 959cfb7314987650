"""Running reports as entries and ledger rows stream in.

Each is a stateful streaming aggregation in update mode: Spark keeps the
running totals in its state store, partitioned by the report key, and after
every micro-batch the rows of the keys that changed are published to a new
attempt folder under sink/epoch=<n> (see sinks). The checkpoint holds state
and progress together, so a restart counts no row twice. Nothing is dropped for lateness: a late entry
updates its old month. The current report is the newest published row per
key (latest_per_key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apportion.functions import entry_status, month_of, to_money_sum
from apportion.model import CENTERS, COHORTS, LEDGER, MONEY_SUM, SCHEMAS, Dataset
from apportion.operators.joins import join_dimension
from apportion.streaming.sinks import latest_per_key, read_epochs, write_epoch

CENTER_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("cost_center", T.StringType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("total_spend", MONEY_SUM, True),
    ]
)
COHORT_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("cohort_code", T.StringType(), True),
        T.StructField("program_name", T.StringType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("allocated_total", MONEY_SUM, True),
    ]
)
GAPS_SCHEMA = T.StructType(
    [
        T.StructField("cost_entry_id", T.LongType(), True),
        T.StructField("incurred_on", T.DateType(), True),
        T.StructField("vendor", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("amount_usd", SCHEMAS["cost_entries"]["amount_usd"].dataType, True),
        T.StructField("cost_center", T.StringType(), True),
        T.StructField("allocated_total", MONEY_SUM, True),
        T.StructField("allocation_gap", MONEY_SUM, True),
        T.StructField("status", T.StringType(), True),
    ]
)


def read_ledger_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[LEDGER])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _publish(frame: DataFrame, sink: str, checkpoint: str, prepare=None, available_now: bool = True) -> StreamingQuery:
    def run(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(prepare(batch) if prepare else batch, sink, epoch_id)

    writer = (
        frame.writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _center_names(ds: Dataset) -> DataFrame:
    return ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))


def start_center_monthly(
    ds: Dataset, entry_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running spend per center name and month of arriving entries."""
    named = join_dimension(
        entry_stream,
        _center_names(ds),
        [("center_id", "_center_key")],
        "inner",
        small=ds.is_small(CENTERS),
        salt_by=["id"],
    )
    running = named.groupBy("cost_center", month_of(F.col("incurred_on")).alias("month")).agg(
        to_money_sum(F.sum("amount_usd")).alias("total_spend")
    )
    return _publish(running, sink, checkpoint, available_now=available_now)


def start_cohort_monthly(
    ds: Dataset, ledger_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running money per cohort and month of arriving ledger rows; entries
    and cohorts are fixed tables."""
    entries = ds.entries.select(F.col("id").alias("_entry_key"), "incurred_on")
    dated = ledger_stream.join(entries, F.col("cost_entry_id") == F.col("_entry_key"), "inner")
    cohorts = ds.cohorts.select(F.col("id").alias("_cohort_key"), "cohort_code", "program_name")
    coded = join_dimension(
        dated, cohorts, [("cohort_id", "_cohort_key")], "inner", small=ds.is_small(COHORTS), salt_by=["id"]
    )
    running = coded.groupBy("cohort_code", "program_name", month_of(F.col("incurred_on")).alias("month")).agg(
        to_money_sum(F.sum("allocated_amount")).alias("allocated_total")
    )
    return _publish(running, sink, checkpoint, available_now=available_now)


def start_allocation_gaps(
    ds: Dataset,
    entry_stream: DataFrame,
    ledger_stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Live per-entry status while entries and ledger rows both arrive.

    Both streams become events keyed by entry id: an entry event carries the
    entry's details, a ledger event its amount. Keyed state sums the amounts
    and keeps the details, so a ledger row may arrive before its entry.
    """
    named = join_dimension(
        entry_stream,
        _center_names(ds),
        [("center_id", "_center_key")],
        "inner",
        small=ds.is_small(CENTERS),
        salt_by=["id"],
    )
    details = F.struct("incurred_on", "vendor", "category", "amount_usd", "cost_center")
    entry_events = named.select(
        F.col("id").alias("cost_entry_id"),
        details.alias("entry"),
        F.lit(None).cast(SCHEMAS[LEDGER]["allocated_amount"].dataType).alias("amount"),
    )
    ledger_events = ledger_stream.select(
        "cost_entry_id",
        F.lit(None).cast(named.select(details.alias("e")).schema["e"].dataType).alias("entry"),
        F.col("allocated_amount").alias("amount"),
    )
    state = entry_events.unionByName(ledger_events).groupBy("cost_entry_id").agg(
        F.max("entry").alias("entry"),
        F.sum("amount").alias("allocated_total"),
    )

    def prepare(batch: DataFrame) -> DataFrame:
        total = F.coalesce(F.col("allocated_total"), F.lit(0).cast(MONEY_SUM))
        return batch.where(F.col("entry").isNotNull()).select(
            "cost_entry_id",
            "entry.incurred_on",
            "entry.vendor",
            "entry.category",
            "entry.amount_usd",
            "entry.cost_center",
            to_money_sum(total).alias("allocated_total"),
            to_money_sum(F.col("entry.amount_usd") - total).alias("allocation_gap"),
            entry_status(total, F.col("entry.amount_usd")).alias("status"),
        )

    return _publish(state, sink, checkpoint, prepare=prepare, available_now=available_now)


def current_center_monthly(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink, CENTER_MONTHLY_SCHEMA), ["cost_center", "month"])


def current_cohort_monthly(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(
        read_epochs(spark, sink, COHORT_MONTHLY_SCHEMA), ["cohort_code", "program_name", "month"]
    )


def current_allocation_gaps(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_epochs(spark, sink, GAPS_SCHEMA), ["cost_entry_id"])
