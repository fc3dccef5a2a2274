"""Loading bank-day aggregates into a relational table over JDBC, first write winning.

The target needs a unique key on (bank_id, transaction_date). Existing keys are read
back once (two columns only), the batch's new keys are appended in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import breakdown_text
from ledgerline.operators.maintenance import insert_if_absent


def load_new_keys(spark: SparkSession, batch: DataFrame, url: str, table: str, properties: dict,
                  batch_size: int = 1000, partitions: int = 8) -> DataFrame:
    """Append the batch rows whose key the target lacks; returns the rows sent."""
    try:
        existing = spark.read.jdbc(url, f"(SELECT bank_id, transaction_date FROM {table}) keys",
                                   properties=properties)
        new = insert_if_absent(existing, batch)
    except Exception as err:
        if "exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
        new = batch
    rows = new
    if dict(new.dtypes).get("transaction_type_breakdown", "").startswith("map"):
        rows = new.withColumn("transaction_type_breakdown", breakdown_text(F.col("transaction_type_breakdown")))
    staged = rows.repartition(partitions, "bank_id").persist()
    (staged.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))
    return staged
