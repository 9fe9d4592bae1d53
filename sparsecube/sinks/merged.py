"""A cell table that lines are merged into, safe against a stop at any moment.

A merge never touches the files that readers use. It writes the partitions it changes to a
folder of its own and then commits a new list of which write holds each partition; the list is
a small versioned table, and readers follow its newest complete version. A merge that stops
before its commit has changed nothing, and running it again gives the same table. Folders that
no list names any more can be removed once no reader uses them; nothing here removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparsecube.operators.cells import latest_by_slice
from sparsecube.sinks.storage import read_current, saved, write_version
from sparsecube.sinks.tables import slice_block
from sparsecube.sources.tables import bounded_broadcast

PARTITION = ("code", "slice_block")


def read_cells(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The lines of the table at ``base``, of which ``schema`` names the columns; none before the first merge.

    Joining the list on partition columns lets Spark read only the folders it names.
    """
    listed = read_current(spark, f"{base}/partitions")
    if listed is None:
        return spark.createDataFrame([], schema)
    held = T.StructType([*schema, T.StructField("slice_block", T.IntegerType()), T.StructField("write", T.StringType())])
    lines = spark.read.schema(held).parquet(f"{base}/lines")
    return lines.join(bounded_broadcast(listed), [*PARTITION, "write"], "left_semi").select(*schema.names)


def merge_cells(updates: DataFrame, base: str) -> DataFrame:
    """Merge ``updates`` into the table at ``base`` and return it.

    Of each line (``code``, ``slice_id``, ``line_no``) the latest ``landed_at`` wins, and
    lines never disappear otherwise. Only partitions that ``updates`` touch are written.
    """
    spark, write = updates.sparkSession, uuid.uuid4().hex
    updates = updates.withColumn("slice_block", slice_block("slice_id"))
    touched = saved(updates.select(*PARTITION).distinct())
    current = read_cells(spark, base, updates.drop("slice_block").schema).withColumn("slice_block", slice_block("slice_id"))
    current = current.join(bounded_broadcast(touched), list(PARTITION), "left_semi").select(*updates.columns)
    merged = latest_by_slice(current.unionAll(updates)).withColumn("write", F.lit(write))
    merged.write.mode("append").partitionBy("write", *PARTITION).parquet(f"{base}/lines")

    new = touched.withColumn("write", F.lit(write))
    listed = read_current(spark, f"{base}/partitions")
    if listed is not None:
        new = new.unionByName(listed.join(touched, list(PARTITION), "left_anti"))
    write_version(new, f"{base}/partitions")
    return read_cells(spark, base, updates.drop("slice_block").schema)
