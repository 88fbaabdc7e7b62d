"""The input tables of one batch, held as Parquet files in one folder.

Each table is stored as it was read from its source: the CSV extracts with a
missing value as null and an empty field as "", nothing trimmed; the workbook
tables with their cells untrimmed.  :class:`Tables` loads them lazily and
offers the workbook tables the way a workbook reader presents them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargevol.functions.text import blank_to_null_sql, quote_name
from chargevol.layouts import TABLE_SCHEMAS

WORKBOOK_TABLES = (
    "cdm_master", "modality_map", "pat_map", "dept_map", "report_map_modality", "report_map_cdm",
)


def workbook_cells(df: DataFrame) -> DataFrame:
    """Every cell trimmed of outer white space, a blank cell as null."""
    return df.selectExpr(*[f"{blank_to_null_sql(c)} AS {quote_name(c)}" for c in df.columns])


class Tables:
    """Named tables of a folder holding ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """A table exactly as stored, read with its declared schema when known."""
        schema = TABLE_SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A table as its reader gives it: workbook tables trimmed, blank as null."""
        df = self.stored(name)
        return workbook_cells(df) if name in WORKBOOK_TABLES else df

    @cached_property
    def charge_detail(self) -> DataFrame:
        return self.stored("charge_detail")

    @cached_property
    def or_diagnostic(self) -> DataFrame:
        return self.stored("or_diagnostic")

    @cached_property
    def cdm_prefixed(self) -> DataFrame:
        return self.stored("cdm_prefixed")

    @cached_property
    def cdm_master(self) -> DataFrame:
        return self.read("cdm_master")

    @cached_property
    def modality_map(self) -> DataFrame:
        return self.read("modality_map")

    @cached_property
    def pat_map(self) -> DataFrame:
        return self.read("pat_map")

    @cached_property
    def dept_map(self) -> DataFrame:
        return self.read("dept_map")

    @cached_property
    def report_map_modality(self) -> DataFrame:
        return self.read("report_map_modality")

    @cached_property
    def report_map_cdm(self) -> DataFrame:
        return self.read("report_map_cdm")

    @cached_property
    def volume_history(self) -> DataFrame:
        return self.stored("volume_history")
