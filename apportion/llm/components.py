"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every id in links (bigint columns a and b): id, label.

    A component's label is its smallest id. Every pass takes the smallest
    label among an id's neighbours and then the label of that label, so the
    number of passes grows with the logarithm of the longest chain. Each pass
    is stored, and nothing but a count of changes reaches the driver. Links
    with a null end are ignored.
    """
    links = links.select("a", "b").filter("a is not null and b is not null and a != b")
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ends)).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id"))
        least = near.agg(F.min("label").alias("near"))
        step = labels.join(least, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        moved = step.join(jump, "label", "left")
        moved = moved.select("id", "old", F.least("label", F.coalesce("next", "label")).alias("label"))
        labels = stored(moved, "labels")
        if labels.filter("label != old").isEmpty():
            return labels.select("id", "label")
        labels = labels.select("id", "label")
