"""Column layouts of the extracts, lookups, uploads and history.

The extracts arrive as all-text CSV files; column names here are the
normalised snake_case names used throughout the library.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The wide charge extract: nine shared columns, eight charge slots
# (positions 10-17) and four modifiers shared by all slots of a row.
SHARED_COLUMNS = (
    "mrn", "name", "acc", "date", "org", "resource", "pat_type", "location", "visit",
)
SLOT_COLUMNS = tuple(f"charge_{i}" for i in range(1, 9))
MODIFIER_COLUMNS = tuple(f"charge_mod_{i}" for i in range(1, 5))
CHARGE_COLUMNS = SHARED_COLUMNS + SLOT_COLUMNS + MODIFIER_COLUMNS

# The operating-room diagnostic extract.
OR_COLUMNS = (
    "mrn", "name", "acc", "date", "exam", "exam_modifier", "org", "resource", "extra",
)

# The prefixed charge master delivered as CSV.
CDM_CSV_COLUMNS = ("charge_code_out", "description", "optb_cpt4")

# The charge description master workbook (the columns this library keeps).
CDM_MASTER_COLUMNS = (
    "charge_code", "charge_desc", "department_code", "general_cpt4_code",
    "revenue_code", "unit_price", "status", "effective_date",
)
CDM_JOIN_COLUMNS = ("charge_code", "charge_desc", "department_code", "general_cpt4_code")

# Two-column mapping workbooks: key column, mapped column.
MAPPING_TABLES = {
    "modality_map": ("resource", "modality"),
    "pat_map": ("code", "ip_or_op"),
    "dept_map": ("dept", "dept_name"),
    "report_map_modality": ("identifier", "dep_id"),
    "report_map_cdm": ("identifier", "dep_id"),
}

# Every upload and every history row carries these eight fields.
UPLOAD_COLUMNS = (
    "partner", "site", "dept_id", "start_date", "end_date", "code", "volume", "budget",
)
HISTORY_PARTITIONS = ("feed", "batch_label")
HISTORY_COLUMNS = UPLOAD_COLUMNS + HISTORY_PARTITIONS


def text_schema(columns) -> T.StructType:
    """An all-text schema: every column a nullable string."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "volume" else T.StringType(), True)
        for c in UPLOAD_COLUMNS
    ]
)
HISTORY_SCHEMA = T.StructType(
    list(UPLOAD_SCHEMA.fields)
    + [T.StructField(c, T.StringType(), True) for c in HISTORY_PARTITIONS]
)
CHARGE_SCHEMA = text_schema(CHARGE_COLUMNS)
OR_SCHEMA = text_schema(OR_COLUMNS)
CDM_CSV_SCHEMA = text_schema(CDM_CSV_COLUMNS)

CDM_MASTER_SCHEMA = text_schema(CDM_MASTER_COLUMNS)

# Declared schemas of the stored input tables, by table name.
TABLE_SCHEMAS = {
    "charge_detail": CHARGE_SCHEMA,
    "or_diagnostic": OR_SCHEMA,
    "cdm_prefixed": CDM_CSV_SCHEMA,
    "cdm_master": CDM_MASTER_SCHEMA,
    **{name: text_schema(columns) for name, columns in MAPPING_TABLES.items()},
    "volume_history": HISTORY_SCHEMA,
}
