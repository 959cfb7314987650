"""Allocating cost entries as they arrive.

Entries are read as a stream; rules are fixed and broadcast (size checked).
An entry's shares depend on that entry alone, so each micro-batch is
allocated on its own: the range join, then one share per (entry, cohort)
with the latest-starting rule winning. No state is kept between epochs, and
entries of any date are allocated whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from apportion.model import ENTRIES, MONEY, RULES, SCHEMAS, Dataset
from apportion.operators.allocate import best_share_per_pair, rule_matches
from apportion.operators.joins import dealt_by
from apportion.streaming.sinks import read_epochs, write_epoch

SHARE_SCHEMA = T.StructType(
    [
        T.StructField("cost_entry_id", T.LongType(), True),
        T.StructField("cohort_id", T.LongType(), True),
        T.StructField("allocated_amount", MONEY, True),
        T.StructField("method", T.StringType(), True),
    ]
)


def read_entry_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[ENTRIES])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def start_stream_allocation(
    ds: Dataset, entry_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start allocating arriving entries; each epoch's shares go to one
    committed attempt folder under sink/epoch=<n>. Entries are dealt by id
    before they meet the rules, so a task's memory does not grow with what
    arrives at once."""

    def run(entries: DataFrame, epoch_id: int) -> None:
        arrived = dealt_by(entries.select("id", "center_id", "incurred_on", "amount_usd"), entries.count(), "id")
        write_epoch(best_share_per_pair(rule_matches(ds, arrived), ds.is_small(RULES)), sink, epoch_id)

    writer = entry_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_shares(spark: SparkSession, sink: str) -> DataFrame:
    return read_epochs(spark, sink, SHARE_SCHEMA).drop("epoch")
