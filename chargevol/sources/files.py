"""The batch's inputs read from their delivered files.

:class:`FileTables` offers the same tables as
:class:`chargevol.sources.tables.Tables`, read from the CSV extracts and
spreadsheet workbooks a batch is delivered as, so every plan runs unchanged
on either.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.layouts import CDM_JOIN_COLUMNS, CHARGE_COLUMNS, MAPPING_TABLES, OR_COLUMNS, SLOT_COLUMNS
from chargevol.session import stage
from chargevol.sources.extracts import (
    PERIOD_NAMES,
    period_files,
    read_cdm_csv,
    read_charge_extract,
    read_or_extract,
    read_original_csv,
)
from chargevol.sources.workbooks import read_mapping_workbooks, read_workbook_table


@dataclass(frozen=True)
class BatchFiles:
    """Where a batch's input files are.

    ``charge_extract`` and ``or_extract`` are CSV files or folders of them;
    ``cdm_csv`` the prefixed charge master CSV; ``cdm_workbooks`` a folder of
    charge-master workbooks; ``mapping_workbooks`` a folder holding one
    workbook per mapping table, named after it (``pat_map.xlsx`` ...).
    ``multi_line`` parses each CSV file whole, by one task; set it to False to
    let several tasks read a large file.  Quoted values may hold line breaks either way.
    With ``original_headers`` the two extracts keep the headers of the system that delivers them:
    charge slots are found by position and all other columns by name.
    """

    charge_extract: str | tuple[str, ...] | None = None
    or_extract: str | tuple[str, ...] | None = None
    cdm_csv: str | tuple[str, ...] | None = None
    cdm_workbooks: str | None = None
    mapping_workbooks: str | None = None
    multi_line: bool = True
    original_headers: bool = False


class FileTables:
    """The batch's tables read from its files (same names as ``Tables``).

    Workbooks are decoded once and staged as a table in the shared folder, so
    every lookup join reads the staged table (with its real size) instead of
    decoding the workbooks again.
    """

    def __init__(self, spark: SparkSession, files: BatchFiles):
        self.spark = spark
        self.files = files

    def for_period(self, folder: str, label: str, names: tuple[str, str] = PERIOD_NAMES) -> FileTables:
        """The tables of one month's batch: its two extracts below ``folder``, and the same lookups.

        Fails if either extract is missing.  Workbooks are decoded once for all periods.
        """
        charges, operating_room = period_files(self.spark, folder, label, names)
        own = FileTables(self.spark, replace(self.files, charge_extract=charges, or_extract=operating_room))
        if self.files.cdm_workbooks:
            own.cdm_master = self.cdm_master
        if self.files.mapping_workbooks:
            own.mappings = self.mappings
        return own

    def _need(self, value, what: str):
        if value is None:
            raise ValueError(f"no {what} given for this batch")
        return list(value) if isinstance(value, tuple) else value

    @cached_property
    def charge_detail(self) -> DataFrame:
        path = self._need(self.files.charge_extract, "charge extract")
        if self.files.original_headers:
            return read_original_csv(self.spark, path, CHARGE_COLUMNS, SLOT_COLUMNS, self.files.multi_line)
        return read_charge_extract(self.spark, path, multi_line=self.files.multi_line)

    @cached_property
    def or_diagnostic(self) -> DataFrame:
        path = self._need(self.files.or_extract, "OR extract")
        if self.files.original_headers:
            return read_original_csv(self.spark, path, OR_COLUMNS, (), self.files.multi_line)
        return read_or_extract(self.spark, path, multi_line=self.files.multi_line)

    @cached_property
    def cdm_prefixed(self) -> DataFrame:
        path = self._need(self.files.cdm_csv, "prefixed charge master")
        return read_cdm_csv(self.spark, path, multi_line=self.files.multi_line)

    @cached_property
    def cdm_master(self) -> DataFrame:
        """The columns of the charge master that feeds use; workbooks may lack the others."""
        path = self._need(self.files.cdm_workbooks, "charge-master workbooks")
        return stage(read_workbook_table(self.spark, path, CDM_JOIN_COLUMNS), "cdm-master")

    @cached_property
    def mappings(self) -> DataFrame:
        path = self._need(self.files.mapping_workbooks, "mapping workbooks")
        return stage(read_mapping_workbooks(self.spark, path), "mappings")

    def mapping(self, name: str) -> DataFrame:
        key, value = MAPPING_TABLES[name]
        return self.mappings.where(F.col("lookup") == name).select(
            F.col("key_value").alias(key), F.col("mapped_value").alias(value)
        )

    @property
    def modality_map(self) -> DataFrame:
        return self.mapping("modality_map")

    @property
    def pat_map(self) -> DataFrame:
        return self.mapping("pat_map")

    @property
    def dept_map(self) -> DataFrame:
        return self.mapping("dept_map")

    @property
    def report_map_modality(self) -> DataFrame:
        return self.mapping("report_map_modality")

    @property
    def report_map_cdm(self) -> DataFrame:
        return self.mapping("report_map_cdm")
