"""Feed results over a folder of input tables.

Each function takes a session and the folder holding the batch's tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing is computed until
an action runs.  These are the building blocks the batch job publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargevol.layouts import CHARGE_COLUMNS
from chargevol.operators.charges import LINE_COLUMNS, charge_lines as long_charges
from chargevol.operators.charges import trimmed_extract
from chargevol.plans import feeds
from chargevol.plans.sql_fragments import (
    ALL_FEEDS_CTES,
    CDM_ROWS,
    CHARGE_LINES,
    DIRECT_ROWS,
    MODALITY_ROWS,
    PREFIXED_ROWS,
    TRIMMED_CHARGES,
    operating_room,
    with_ctes,
    workbook,
)
from chargevol.sources.tables import Tables

ENRICHED_MODALITY_COLUMNS = (
    "acc", "slot", "date", "org", "resource", "pat_type", "charge_code", "modality",
    "ip_or_op", "identifier", "dep_id", "start_date",
)
ENRICHED_CDM_COLUMNS = (
    "acc", "mrn", "slot", "charge_code", "charge_desc", "department_code", "general_cpt4_code",
    "suffix", "ip_or_op", "dept_name", "identifier", "code", "dep_id", "start_date",
)


def trim_charge_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge extract with all 21 columns trimmed of outer white space."""
    return trimmed_extract(Tables(spark, tables_dir).charge_detail)


def charge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per filled charge slot of the trimmed extract."""
    return long_charges(Tables(spark, tables_dir).charge_detail).select(*LINE_COLUMNS)


def nuclear_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed wide rows the nuclear-medicine feed keeps after its exclusions."""
    return feeds.nuclear_rows(Tables(spark, tables_dir).charge_detail).select(*CHARGE_COLUMNS)


def modality_enriched_of(t: Tables) -> DataFrame:
    lines = long_charges(t.charge_detail)
    return feeds.modality_enriched(lines, t.modality_map, t.pat_map, t.report_map_modality)


def cdm_enriched_of(t: Tables) -> DataFrame:
    lines = long_charges(t.charge_detail)
    return feeds.cdm_enriched(lines, t.cdm_master, t.pat_map, t.dept_map, t.report_map_cdm)


def enrich_charges_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-site charges with modality, setting, identifier and department."""
    return modality_enriched_of(Tables(spark, tables_dir)).select(*ENRICHED_MODALITY_COLUMNS)


def enrich_charges_cdm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-site charges translated through the distinct charge master."""
    return cdm_enriched_of(Tables(spark, tables_dir)).select(*ENRICHED_CDM_COLUMNS)


def cdm_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge master's distinct rows over the four joined columns."""
    return feeds.distinct_cdm(Tables(spark, tables_dir).cdm_master)


def direct_rows(t: Tables) -> DataFrame:
    return feeds.direct_volumes(long_charges(t.charge_detail))


def prefixed_rows(t: Tables) -> DataFrame:
    return feeds.prefixed_volumes(feeds.nuclear_lines(long_charges(t.charge_detail)), t.cdm_prefixed)


def modality_rows(t: Tables) -> DataFrame:
    return feeds.modality_volumes(modality_enriched_of(t), t.or_diagnostic)


def cdm_rows(t: Tables) -> DataFrame:
    return feeds.cdm_volumes(cdm_enriched_of(t), t.or_diagnostic)


def volumes_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile-van daily volumes: charge plus all modifiers, per raw date."""
    return feeds.upload_rows(direct_rows(Tables(spark, tables_dir)))


def volumes_prefixed_cdm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nuclear-medicine daily volumes through the prefixed charge master."""
    return feeds.upload_rows(prefixed_rows(Tables(spark, tables_dir)))


def volumes_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-site upload rows, then the operating-room rows of RM."""
    return feeds.upload_rows(modality_rows(Tables(spark, tables_dir)))


def volumes_by_cdm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-site upload rows, then the operating-room rows of QN."""
    return feeds.upload_rows(cdm_rows(Tables(spark, tables_dir)))


def volumes_operating_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-room volumes of both organisations, per stored date."""
    return feeds.upload_rows(feeds.operating_room_volumes(Tables(spark, tables_dir).or_diagnostic))


# --- reference SQL: each result stated independently over the input tables ---

TRIM_CHARGE_EXTRACT_SQL = with_ctes(TRIMMED_CHARGES) + "SELECT * FROM tc"

CHARGE_LINES_SQL = with_ctes(TRIMMED_CHARGES, CHARGE_LINES) + (
    "SELECT mrn, name, acc, date, org, resource, pat_type, location, visit, slot, charge_code, "
    "charge_mod_1, charge_mod_2, charge_mod_3, charge_mod_4 FROM lines"
)

NUCLEAR_EXCLUSIONS_SQL = with_ctes(TRIMMED_CHARGES) + (
    "SELECT * FROM tc WHERE location <> 'PP' AND visit <> '86'"
)

ENRICH_CHARGES_MODALITY_SQL = ALL_FEEDS_CTES + (
    "SELECT acc, slot, date, org, resource, pat_type, charge_code, modality, ip_or_op, "
    "identifier, dep_id, start_date FROM enriched_mod_dep"
)

ENRICH_CHARGES_CDM_SQL = ALL_FEEDS_CTES + (
    "SELECT acc, mrn, slot, charge_code, charge_desc, department_code, general_cpt4_code, "
    "suffix, ip_or_op, dept_name, identifier, code, dep_id, start_date FROM enriched_cdm_dep"
)

CDM_DISTINCT_SQL = with_ctes(workbook("cdm_master")) + (
    "SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code FROM w_cdm_master"
)

VOLUMES_DIRECT_SQL = ALL_FEEDS_CTES + DIRECT_ROWS
VOLUMES_PREFIXED_CDM_SQL = ALL_FEEDS_CTES + PREFIXED_ROWS
VOLUMES_BY_MODALITY_SQL = ALL_FEEDS_CTES + MODALITY_ROWS
VOLUMES_BY_CDM_SQL = ALL_FEEDS_CTES + CDM_ROWS
VOLUMES_OPERATING_ROOM_SQL = (
    operating_room("RM", "MSHRIS21008OR") + "\nUNION ALL\n" + operating_room("QN", "MSQRIS21008OR")
)
