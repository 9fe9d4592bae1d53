"""The inputs every job starts from, read from a folder of landed tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet table per
landed input. Derived inputs (current metadata documents, classified
dimensions) are plain lazy DataFrames, so each job's plan reads only the
columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsecube.operators.dimensions import classify_dimensions
from sparsecube.sources.metadata import current_documents
from sparsecube.sources.tables import read_table

# The largest locality cube of the catalogue, used by the locality reports.
LARGEST_LOCALITY_CUBE = "POP0000H"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Current metadata document per code."""
    return current_documents(table(spark, root, "indicator_meta"))


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "county_gazetteer")


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension of the catalogue with its inferred role and flags."""
    return classify_dimensions(documents(spark, root), gazetteer(spark, root))


def cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "obs_cells")
