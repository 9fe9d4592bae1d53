"""Landing observation lines continuously, as slices arrive.

Landed files are read as a Structured Streaming source. Each micro-batch is
merged into the cell table: for every line key the latest landing wins, and
rows are never removed otherwise. A merge is committed as a whole or not at
all. The stream's own checkpoint records which files each batch consumed; a
restarted stream replays at most the unfinished batch, and replaying it merges
to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparsecube.operators.cells import consolidate_slices
from sparsecube.sinks.merged import merge_cells, read_cells
from sparsecube.sinks.storage import checkpoint_root

# Bytes of landed files in a batch.
BATCH_SIZE = 1 << 30

LANDED_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("slice_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("value_text", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def stream_land_cells(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing stream over every landed file under the folder
    ``source_dir`` whose name matches ``file_glob`` and return the resulting
    cell table (read back from ``table_path``).

    A batch takes files up to ``BATCH_SIZE``, or ``max_files_per_trigger`` files if that is
    given: every batch rewrites the partitions it touches, so small files are merged together.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    stream = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", file_glob).option(*limit).parquet(source_dir)
    checkpoint_root(spark)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: merge_cells(consolidate_slices(batch), table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_cells(spark, table_path, consolidate_slices(spark.createDataFrame([], LANDED_SCHEMA)).schema)
