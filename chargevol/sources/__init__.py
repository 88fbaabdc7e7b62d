"""Sources: the given tables, all-text CSV extracts and spreadsheet workbooks."""

from chargevol.sources.extracts import (
    read_cdm_csv,
    read_charge_extract,
    read_or_extract,
    read_period_extract,
    read_text_csv,
)
from chargevol.sources.tables import Tables, workbook_cells
from chargevol.sources.files import BatchFiles, FileTables
from chargevol.sources.workbooks import (
    read_mapping_workbooks,
    read_typed_cdm,
    read_workbook_table,
    read_workbooks,
    typed_cdm,
)

__all__ = [
    "BatchFiles", "FileTables", "read_mapping_workbooks", "read_typed_cdm", "Tables", "read_cdm_csv", "read_charge_extract", "read_or_extract", "read_period_extract",
    "read_text_csv", "read_workbook_table", "read_workbooks", "typed_cdm", "workbook_cells",
]
