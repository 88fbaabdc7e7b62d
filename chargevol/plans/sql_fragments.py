"""Shared pieces of the reference SQL that states each result independently.

The reference SQL is plain ANSI-style SQL over the input tables registered as
views under their own names.  It is written for an embedded engine (DuckDB)
and used by the tests to check the Spark plans.  These fragments are the
common table expressions many statements start from.
"""

from __future__ import annotations

from chargevol.layouts import CHARGE_COLUMNS, MODIFIER_COLUMNS, SHARED_COLUMNS, SLOT_COLUMNS

# Characters removed by trimming: space, tab, carriage return, line feed.
WS = "(' ' || chr(9) || chr(13) || chr(10))"


def trimmed(expr: str) -> str:
    return f"trim({expr}, {WS})"


def cell(expr: str) -> str:
    """A workbook cell: trimmed, blank as null."""
    return f"nullif({trimmed(expr)}, '')"


def na(expr: str) -> str:
    return f"coalesce({expr}, 'NA')"


def upload_date(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN 'NA/NA/NA' ELSE substring({expr}, 6, 2) || '/' "
        f"|| substring({expr}, 9, 2) || '/' || substring({expr}, 1, 4) END"
    )


def strict_mdy(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END"
    )


def strict_ymd(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


TRIMMED_CHARGES = "tc AS (SELECT " + ", ".join(
    f"{trimmed(c)} AS {c}" for c in CHARGE_COLUMNS
) + " FROM charge_detail)"

CHARGE_LINES = "lines AS (SELECT * FROM (" + " UNION ALL ".join(
    "SELECT " + ", ".join(SHARED_COLUMNS) + f", {i} AS slot, {slot} AS charge_code, "
    + ", ".join(MODIFIER_COLUMNS) + " FROM tc"
    for i, slot in enumerate(SLOT_COLUMNS, start=1)
) + ") WHERE charge_code <> '')"

WORKBOOK_VIEWS = {
    "cdm_master": ("charge_code", "charge_desc", "department_code", "general_cpt4_code",
                   "revenue_code", "unit_price", "status", "effective_date"),
    "modality_map": ("resource", "modality"),
    "pat_map": ("code", "ip_or_op"),
    "dept_map": ("dept", "dept_name"),
    "report_map_modality": ("identifier", "dep_id"),
    "report_map_cdm": ("identifier", "dep_id"),
}


def workbook(name: str) -> str:
    """CTE ``w_<name>``: a workbook table as a workbook reader gives it."""
    cols = ", ".join(f"{cell(c)} AS {c}" for c in WORKBOOK_VIEWS[name])
    return f"w_{name} AS (SELECT {cols} FROM {name})"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STAMP = "'729805' AS partner, 'NY0014' AS site"

# Second-site charges through the distinct charge master and the maps.
CDM_ENRICHED = f"""enriched_cdm AS (
  SELECT l.acc, l.mrn, l.slot, l.date, l.org, l.charge_code, c.charge_desc, c.department_code,
         c.general_cpt4_code, l.suffix, p.ip_or_op, d.dept_name,
         {na('l.org')} || '-' || {na('c.department_code')} || '-' || {na('p.ip_or_op')} AS identifier,
         c.general_cpt4_code || l.suffix AS code
  FROM (SELECT *, (CASE WHEN charge_mod_1 IN ('26','50','53','tc') THEN charge_mod_1 ELSE '' END)
                || (CASE WHEN charge_mod_2 IN ('26','50','53','tc') THEN charge_mod_2 ELSE '' END)
                || (CASE WHEN charge_mod_3 IN ('26','50','53','tc') THEN charge_mod_3 ELSE '' END)
                || (CASE WHEN charge_mod_4 IN ('26','50','53','tc') THEN charge_mod_4 ELSE '' END)
                AS suffix FROM lines) l
  JOIN (SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code
        FROM w_cdm_master) c ON l.charge_code IS NOT DISTINCT FROM c.charge_code
  LEFT JOIN w_pat_map p ON l.pat_type IS NOT DISTINCT FROM p.code
  LEFT JOIN w_dept_map d ON c.department_code IS NOT DISTINCT FROM d.dept
  WHERE c.general_cpt4_code IS NOT NULL
),
enriched_cdm_dep AS (
  SELECT e.*, r.dep_id, {upload_date('e.date')} AS start_date
  FROM enriched_cdm e LEFT JOIN w_report_map_cdm r ON e.identifier IS NOT DISTINCT FROM r.identifier
)"""

MODALITY_ENRICHED = f"""enriched_mod AS (
  SELECT l.acc, l.slot, l.date, l.org, l.resource, l.pat_type, l.charge_code, m.modality,
         p.ip_or_op, {na('l.org')} || '-' || {na('m.modality')} || '-' || {na('p.ip_or_op')} AS identifier
  FROM lines l
  LEFT JOIN w_modality_map m ON l.resource IS NOT DISTINCT FROM m.resource
  LEFT JOIN w_pat_map p ON l.pat_type IS NOT DISTINCT FROM p.code
),
enriched_mod_dep AS (
  SELECT e.*, r.dep_id, {upload_date('e.date')} AS start_date
  FROM enriched_mod e LEFT JOIN w_report_map_modality r ON e.identifier IS NOT DISTINCT FROM r.identifier
)"""


def operating_room(org: str, dept: str) -> str:
    return f"""SELECT {STAMP}, '{dept}' AS dept_id, date AS start_date, date AS end_date,
       '71045' AS code, CAST(count(*) AS BIGINT) AS volume, '0' AS budget
FROM or_diagnostic WHERE org = '{org}' GROUP BY date"""


DIRECT_ROWS = f"""SELECT {STAMP}, 'MSHRIS21009' AS dept_id, {upload_date('date')} AS start_date,
       {upload_date('date')} AS end_date, code, CAST(count(*) AS BIGINT) AS volume, '0' AS budget
FROM (SELECT date, charge_code || {na('charge_mod_1')} || {na('charge_mod_2')} || {na('charge_mod_3')}
             || {na('charge_mod_4')} AS code FROM lines)
GROUP BY date, code"""

PREFIXED_ROWS = f"""SELECT {STAMP}, 'MSHRIS21011' AS dept_id, {upload_date('date')} AS start_date,
       {upload_date('date')} AS end_date, code, CAST(count(*) AS BIGINT) AS volume, '0' AS budget
FROM (SELECT l.date, c.optb_cpt4 || {na('l.charge_mod_1')} || {na('l.charge_mod_2')}
             || {na('l.charge_mod_3')} || {na('l.charge_mod_4')} AS code
      FROM lines l JOIN cdm_prefixed c ON '154' || l.charge_code = c.charge_code_out
      WHERE l.location <> 'PP' AND l.visit <> '86' AND c.optb_cpt4 IS NOT NULL)
GROUP BY date, code"""

MODALITY_ROWS = f"""SELECT {STAMP}, dep_id AS dept_id, start_date, start_date AS end_date,
       charge_code AS code, CAST(count(*) AS BIGINT) AS volume, '0' AS budget
FROM enriched_mod_dep GROUP BY dep_id, start_date, charge_code
UNION ALL
{operating_room('RM', 'MSHRIS21008OR')}"""

CDM_COUNT_ROWS = f"""SELECT {STAMP}, dep_id AS dept_id, start_date, start_date AS end_date,
       code, CAST(count(*) AS BIGINT) AS volume, '0' AS budget
FROM enriched_cdm_dep GROUP BY dep_id, start_date, code"""

CDM_ROWS = f"""{CDM_COUNT_ROWS}
UNION ALL
{operating_room('QN', 'MSQRIS21008OR')}"""

FEED_CTES = (
    TRIMMED_CHARGES, CHARGE_LINES, workbook("cdm_master"), workbook("modality_map"),
    workbook("pat_map"), workbook("dept_map"), workbook("report_map_modality"),
    workbook("report_map_cdm"), MODALITY_ENRICHED, CDM_ENRICHED,
)
ALL_FEEDS_CTES = with_ctes(*FEED_CTES)

BATCH_ROWS = f"""batch AS (
  SELECT *, 'mobile_van' AS feed, 'JAN2026' AS batch_label FROM ({DIRECT_ROWS})
  UNION ALL SELECT *, 'nuclear_medicine', 'JAN2026' FROM ({PREFIXED_ROWS})
  UNION ALL SELECT *, 'site_rm', 'JAN2026' FROM ({MODALITY_ROWS})
  UNION ALL SELECT *, 'site_qn', 'JAN2026' FROM ({CDM_ROWS})
)"""


def batch_ctes(*more: str) -> str:
    """The feed CTEs, the batch's upload rows as ``batch`` and further CTEs."""
    return with_ctes(*FEED_CTES, BATCH_ROWS, *more)


def sorted_set(expr: str) -> str:
    """Distinct non-null values of a group as a sorted list."""
    return f"list_sort(list_distinct(list({expr})))"


EMPTY_TEXT_LIST = "CAST([] AS VARCHAR[])"
