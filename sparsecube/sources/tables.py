"""Reading the landed tables and sizing the small sides of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The landed inputs of a catalogue, one Parquet table each.
TABLES = (
    "county_gazetteer",
    "domain_nodes",
    "indicator_list",
    "indicator_meta",
    "obs_cells",
    "slice_log",
    "responses",
    "registry_prev",
)

# Row bound under which a lookup side is shipped whole to every task.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so the check is cheap whatever the
    size. Beyond the bound the frame is returned as it is and Spark plans a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
