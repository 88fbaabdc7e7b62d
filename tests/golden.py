"""A small hand-checked batch: eight extract rows and their lookups.

Every value is made up for the tests.  In the CSV-shaped tables an empty
field is "" and None is the NA token; in the workbook tables None is an empty
cell.  Spaces are significant.
"""

from chargevol.layouts import CDM_CSV_COLUMNS, CHARGE_COLUMNS, OR_COLUMNS


def _row(line: str, width: int):
    vals = line.split(",")
    assert len(vals) == width, line
    return tuple(None if v == "NA" else v for v in vals)


CHARGE_ROWS = [
    _row(x, 21)
    for x in [
        "m1,n1,a1,2021-12-31,RM,CT1,I,MAIN,01,100,200,,,,,,,26,,,",
        "m2,n2,a2,2021-12-31, RM ,CT1,I,MAIN,01, 100 ,,,,,,,100,26,,,",
        "m3,n3,a3,2022-01-02,RM,MR1,O,PP,01,100,,,,,,,,TC,tc,59,50",
        "m4,n4,a4,2022-01-02,RM,MR1,O,MAIN,86,200,,,,,,,,,,,",
        "m5,n5,a5,2022-01-02 08:30,RM,XX9,Z,MAIN,01,300,999,NA,,,,,,NA,,,",
        "m6,n6,a6,2022-01-02,RM,CT1,I,NA,01,100,,,,,,,,,,,",
        "m7,n7,a7,2022-01-02,RM,CT1,I,MAIN,01,,,,,,,,,26,,,",
        "m8,n8,a8,2022-01-02 09:00,RM,CT1,I,MAIN,01,100,,,,,,,,,,,",
    ]
]

OR_ROWS = [
    _row(x, 9)
    for x in [
        "m1,n1,a1,01/02/2022,E1,,RM,OR1,x",
        "m1,n1,a1,01/02/2022,E2,,RM,OR1,x",
        "m2,n2,a2,01/02/2022,E1,, RM,OR1,x",
        "m3,n3,a3,2022-01-03,E1,,QN,OR2,x",
    ]
]

CDM_CSV_ROWS = [
    ("154100", "a", "78300"),
    ("154200", "b", "78452"),
    ("154200", "b again", "78452"),
    ("154300", "c", ""),
    ("154999", "d", None),
]

CDM_MASTER_ROWS = [
    ("100", "head", "10", "70450", "x", "1.5", "A", "2021-01-01"),
    ("100", "head", "10", "70450", "y", "1.5", "A", "2021-01-01"),
    ("200", "brain", "20", "70551", "x", "2", "A", "2021-01-01"),
    ("200", "brain again", "20", "70551", "x", "2", "A", "2021-01-01"),
    ("300", "supply", "10", None, "x", "3", "I", "2021-01-01"),
]
CDM_MASTER_COLUMNS = (
    "charge_code", "charge_desc", "department_code", "general_cpt4_code",
    "revenue_code", "unit_price", "status", "effective_date",
)

MAPS = {
    "modality_map": (("resource", "modality"), [("CT1", "CT"), ("MR1", "MR")]),
    "pat_map": (("code", "ip_or_op"), [("I", "IP"), ("O", "OP")]),
    "dept_map": (("dept", "dept_name"), [("10", "CT"), ("20", "MR")]),
    "report_map_modality": (("identifier", "dep_id"), [("RM-CT-IP", "D1"), ("RM-MR-OP", "D2")]),
    "report_map_cdm": (
        ("identifier", "dep_id"), [("RM-10-IP", "E1"), ("RM-20-IP", "E2"), ("RM-10-OP", "E3")]
    ),
}


def write_tables(spark, folder: str) -> str:
    """Write the golden tables as ``<name>.parquet`` files under ``folder``."""

    def save(name, columns, rows):
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    save("charge_detail", CHARGE_COLUMNS, CHARGE_ROWS)
    save("or_diagnostic", OR_COLUMNS, OR_ROWS)
    save("cdm_prefixed", CDM_CSV_COLUMNS, CDM_CSV_ROWS)
    save("cdm_master", CDM_MASTER_COLUMNS, CDM_MASTER_ROWS)
    for name, (cols, rows) in MAPS.items():
        save(name, cols, rows)
    return folder
