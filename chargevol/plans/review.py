"""Worklists to go through before a batch is published.

Single charges to mend, patient types to map, and days whose volume looks wrong.  Every
lookup is brought to one row per key first, so a charge is listed once however many
lookup rows it matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargevol.functions.dates import month_start_of_label, strict_upload_date, upload_date
from chargevol.functions.text import na_text
from chargevol.operators.charges import charge_lines
from chargevol.operators.lookups import lookup_join
from chargevol.plans import sql_fragments as sql
from chargevol.plans.batch import batch_upload_rows
from chargevol.plans.presets import BATCH_LABEL
from chargevol.sources.tables import Tables


def billable_departments(cdm_master: DataFrame) -> DataFrame:
    """``billable_code`` and its ``departments`` for the charge codes with a billing code."""
    billable = cdm_master.where(F.col("general_cpt4_code").isNotNull() & F.col("charge_code").isNotNull())
    return billable.groupBy(F.col("charge_code").alias("billable_code")).agg(
        F.collect_set(na_text("department_code")).alias("departments")
    )


def care_settings(pat_map: DataFrame) -> DataFrame:
    """``mapped_type`` and its ``settings`` for every mapped patient type, a missing one too."""
    return pat_map.groupBy(F.col("code").alias("mapped_type")).agg(
        F.collect_set(na_text("ip_or_op")).alias("settings")
    )


def reporting_places(report_map: DataFrame) -> DataFrame:
    """``place_org`` and its ``places``: the ``DEPARTMENT-SETTING`` texts that have a reporting department.

    An organisation may hold hyphens itself, so an identifier counts for each hyphen it can be cut at.
    """
    parts = F.split("identifier", "-")
    mapped = report_map.where(F.col("dep_id").isNotNull() & F.col("identifier").contains("-"))
    cut = mapped.select(parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("at"))
    return cut.groupBy(F.array_join(F.slice("parts", F.lit(1), F.col("at")), "-").alias("place_org")).agg(
        F.collect_set(F.array_join(F.slice("parts", F.col("at") + 1, F.size("parts")), "-")).alias("places")
    )


def _without_department() -> Column:
    """Whether no department and setting of a charge leads to a reporting department."""
    settings = F.coalesce("settings", F.array(F.lit("NA")))
    leads_to = F.flatten(
        F.transform("departments", lambda d: F.transform(settings, lambda s: F.concat(d, F.lit("-"), s)))
    )
    return ~F.coalesce(F.arrays_overlap(leads_to, F.col("places")), F.lit(False))


def exceptions(
    lines: DataFrame, cdm_master: DataFrame, pat_map: DataFrame, report_map: DataFrame
) -> DataFrame:
    """Charges the second site's feed drops or can't place, each with all its ``reasons``."""
    looked_up = lookup_join(
        lines.withColumn("org_text", na_text("org")), billable_departments(cdm_master), [("charge_code", "billable_code")]
    )
    looked_up = lookup_join(looked_up, care_settings(pat_map), [("pat_type", "mapped_type")])
    looked_up = lookup_join(looked_up, reporting_places(report_map), [("org_text", "place_org")])
    billable = F.col("departments").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(~billable, "no_billing_code"),
        F.when(F.col("settings").isNull(), "unmapped_patient_type"),
        F.when(billable & _without_department(), "no_department"),
        F.when(strict_upload_date(upload_date("date")).isNull(), "invalid_date"),
    ))
    listed = looked_up.select("acc", "slot", "charge_code", "date", "org", "pat_type", reasons.alias("reasons"))
    return listed.where(F.size("reasons") > 0)


def charge_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist of the second site's charges to mend before the upload."""
    t = Tables(spark, tables_dir)
    return exceptions(charge_lines(t.charge_detail), t.cdm_master, t.pat_map, t.report_map_cdm)


def unmapped_pat_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient types without a map row, with the charges each site's feed counts for them.

    The second site's feed drops charges without a billing code, so these don't count there.
    """
    t = Tables(spark, tables_dir)
    lines = lookup_join(
        charge_lines(t.charge_detail).select("pat_type", "charge_code"),
        billable_departments(t.cdm_master), [("charge_code", "billable_code")],
    )
    counts = lines.groupBy("pat_type").agg(
        F.count(F.lit(1)).alias("site_rm"), F.count("departments").alias("site_qn")
    )
    unmapped = lookup_join(counts, care_settings(t.pat_map), [("pat_type", "mapped_type")])
    unmapped = unmapped.where(F.col("settings").isNull())
    by_feed = unmapped.unpivot("pat_type", ["site_rm", "site_qn"], "feed", "charges")
    return by_feed.where("charges > 0").select("feed", "pat_type", "charges")


def unusual_days(rows: DataFrame, batch_label: str = BATCH_LABEL, factor: float = 2) -> DataFrame:
    """Days of the batch month whose volume is far from the usual one of their weekday.

    ``rows`` are upload rows with their ``feed``.  Every department of a feed has a volume
    on every day of the month, 0 without rows.  Listed are those above ``factor`` times the
    weekday's median or below the median divided by ``factor``.
    """
    first = month_start_of_label(F.lit(batch_label))
    daily = rows.withColumn("day", strict_upload_date("start_date")).where(
        F.trunc("day", "month") == first
    ).groupBy("feed", "dept_id", "day").agg(F.sum("volume").alias("volume"))
    # At most one entry for each day of a month.
    known = daily.groupBy("feed", "dept_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "volume"))).alias("volumes")
    )
    whole = known.select("feed", "dept_id", "volumes", F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    whole = whole.select("feed", "dept_id", "day", F.coalesce(F.col("volumes")[F.col("day")], F.lit(0)).alias("volume"))
    same_weekday = Window.partitionBy("feed", "dept_id", F.weekday("day"))
    usual = whole.withColumn("usual", F.median("volume").over(same_weekday))
    return usual.where((F.col("volume") > factor * F.col("usual")) | (F.col("volume") < F.col("usual") / factor))


def unusual_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments' days of the batch month with a volume far from their weekday's usual one."""
    return unusual_days(batch_upload_rows(Tables(spark, tables_dir)))


# --- reference SQL: each result stated independently over the input tables ---

CHARGE_EXCEPTIONS_SQL = sql.with_ctes(
    sql.TRIMMED_CHARGES, sql.CHARGE_LINES, sql.workbook("cdm_master"), sql.workbook("pat_map"),
    sql.workbook("report_map_cdm"),
    f"""placed AS (SELECT DISTINCT l.org, l.pat_type, l.charge_code
  FROM (SELECT DISTINCT org, pat_type, charge_code FROM lines) l
  JOIN w_cdm_master c ON l.charge_code = c.charge_code AND c.general_cpt4_code IS NOT NULL
  LEFT JOIN w_pat_map p ON l.pat_type IS NOT DISTINCT FROM p.code
  JOIN w_report_map_cdm r ON r.dep_id IS NOT NULL AND r.identifier =
    {sql.na('l.org')} || '-' || {sql.na('c.department_code')} || '-' || {sql.na('p.ip_or_op')})""",
    f"""judged AS (SELECT l.*,
  EXISTS (SELECT 1 FROM w_cdm_master c WHERE c.charge_code = l.charge_code AND c.general_cpt4_code IS NOT NULL) AS billable,
  EXISTS (SELECT 1 FROM w_pat_map p WHERE p.code IS NOT DISTINCT FROM l.pat_type) AS typed,
  EXISTS (SELECT 1 FROM placed x WHERE x.org IS NOT DISTINCT FROM l.org AND x.pat_type IS NOT DISTINCT FROM l.pat_type
          AND x.charge_code = l.charge_code) AS has_place,
  {sql.upload_date('l.date')} AS start_date FROM lines l)""",
    f"""r AS (SELECT acc, slot, charge_code, date, org, pat_type, list_filter([
  CASE WHEN NOT billable THEN 'no_billing_code' END, CASE WHEN NOT typed THEN 'unmapped_patient_type' END,
  CASE WHEN billable AND NOT has_place THEN 'no_department' END,
  CASE WHEN ({sql.strict_mdy('start_date')}) IS NULL THEN 'invalid_date' END], lambda x: x IS NOT NULL) AS reasons FROM judged)""",
) + "SELECT * FROM r WHERE len(reasons) > 0"

UNMAPPED_PAT_TYPES_SQL = sql.with_ctes(
    sql.TRIMMED_CHARGES, sql.CHARGE_LINES, sql.workbook("cdm_master"), sql.workbook("pat_map"),
    "u AS (SELECT * FROM lines l WHERE NOT EXISTS "
    "(SELECT 1 FROM w_pat_map p WHERE p.code IS NOT DISTINCT FROM l.pat_type))",
) + """SELECT 'site_rm' AS feed, pat_type, count(*) AS charges FROM u GROUP BY pat_type
UNION ALL
SELECT 'site_qn', pat_type, count(*) FROM u
WHERE charge_code IN (SELECT charge_code FROM w_cdm_master WHERE general_cpt4_code IS NOT NULL) GROUP BY pat_type"""

UNUSUAL_VOLUME_DAYS_SQL = sql.batch_ctes(
    f"v AS (SELECT feed, dept_id, {sql.strict_mdy('start_date')} AS day, sum(volume) AS volume FROM batch GROUP BY 1, 2, 3)",
    "m AS (SELECT * FROM v WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-01-31')",
    "days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS day)",
    """w AS (SELECT k.feed, k.dept_id, d.day, CAST(coalesce(m.volume, 0) AS BIGINT) AS volume
  FROM (SELECT DISTINCT feed, dept_id FROM m) k CROSS JOIN days d
  LEFT JOIN m ON m.feed = k.feed AND m.dept_id IS NOT DISTINCT FROM k.dept_id AND m.day = d.day)""",
    "u AS (SELECT *, median(volume) OVER (PARTITION BY feed, dept_id, dayofweek(day)) AS usual FROM w)",
) + "SELECT feed, dept_id, day, volume, usual FROM u WHERE volume > 2 * usual OR volume < usual / 2"
