"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import staged


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in links (a, b).

    Each round gives every id the smallest label among its neighbours and then the label
    of that label, so labels travel twice as far each time. Neighbour labels are combined
    before the shuffle, so an id with very many links is no heavier than others.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                    .select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("component"))
        of_label = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        stepped = staged(lower.join(of_label, "component").select("id", "before", F.least("component", "next").alias("component")), "labels")
        labels = stepped.select("id", "component")
        if stepped.where("component != before").isEmpty():
            return labels
