"""Database tables over JDBC: parallel range-partitioned reads and checked writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """Load a database table.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one.  Filters and column selections
    applied to the result are pushed into the SQL Spark sends.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists", **options: str) -> None:
    """Write a result table over JDBC; by default fail if the table already exists.

    ``mode="overwrite"`` replaces it.  Each task writes its own partition in
    batches, so the write is as parallel as the DataFrame.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
