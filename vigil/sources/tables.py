"""Load the clinical tables from a folder of Parquet files or delimited text.

Each table is read with its declared schema, so a file whose column types
differ fails at read time instead of silently changing a join or a compare.
Numeric values that are NaN are read as null: one NaN would otherwise turn
every mean or extreme of its group into NaN.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vigil.sources.schemas import schema_of


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes) if fixes else df


FORMATS = ("parquet", "csv")


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{table}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<data_dir>/<table>.<fmt>`` with the table's declared schema.

    ``csv`` is headed delimited text (a file or a folder of parts); a field
    that does not parse as its declared type, such as a malformed
    timestamp, fails the job.  Text may lack columns that the job does not use.
    """
    if fmt == "parquet":
        df = spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table, fmt))
    elif fmt == "csv":
        from vigil.sources.text import read_delimited

        df = read_delimited(spark, table_path(data_dir, table, fmt), schema_of(table), optional=True)
    else:
        raise ValueError(f"unknown table format {fmt!r}; use one of {FORMATS}")
    return nan_to_null(df)


class ClinicalTables:
    """Lazy accessor for the clinical tables of one folder, in one format."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        if fmt not in FORMATS:
            raise ValueError(f"unknown table format {fmt!r}; use one of {FORMATS}")
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.data_dir, table, self.fmt)
