"""Reading input tables.

A :class:`TableSet` is a folder holding one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder of part files).  Bronze feeds,
the control history, the run audit and the file ledger are all read this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSet:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return scan_bronze(self.spark, self.path(name))


def scan_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Scan a feed's Parquet file or folder.  Filters and projections applied
    later reach the scan through Catalyst."""
    return spark.read.parquet(path)


def scan_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Scan every Parquet file under ``path``, however deeply nested, without
    turning folder names into partition columns."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def read_control(spark: SparkSession, location: str, jdbc_properties: dict | None = None,
                 **match: str) -> DataFrame:
    """Control rows, optionally only those matching ``match`` (for instance
    ``source_name="sales"``).  ``location`` is a Parquet path, or with
    ``jdbc_properties`` (``url``, ``user``, ...) a database table; the
    filter is pushed down to either source."""
    if jdbc_properties:
        props = dict(jdbc_properties)
        url = props.pop("url")
        df = spark.read.jdbc(url, location, properties=props)
    else:
        df = spark.read.parquet(location)
    for column, value in match.items():
        df = df.where(F.col(column) == value)
    return df

