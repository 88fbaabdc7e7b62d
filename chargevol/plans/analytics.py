"""Operational reports over the charges, the feeds and the published history.

Device productivity, department rankings, care-setting mix, distinct
patients, month-over-month movement and reconciliation of what was read
against what was uploaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargevol.functions.codes import prefixed_key
from chargevol.functions.dates import first_ten, strict_upload_date, upload_date
from chargevol.operators.charges import charge_lines
from chargevol.operators.lookups import lookup_join
from chargevol.plans import feeds
from chargevol.plans import sql_fragments as sql
from chargevol.plans.batch import batch_upload_rows, staged_combos
from chargevol.plans.feed_reports import cdm_enriched_of, modality_enriched_of
from chargevol.plans.feeds import WEIGHT
from chargevol.plans.presets import BATCH_LABEL, MOBILE_VAN, NUCLEAR_MEDICINE, OPERATING_ROOMS, SITE_QN, SITE_RM
from chargevol.sources.tables import Tables

# Relative standard deviation asked of the distinct-patient sketch.
PATIENT_SKETCH_RSD = 0.01


def device_daily_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams (distinct accessions) and charges per device and service day."""
    t = Tables(spark, tables_dir)
    return (
        charge_lines(t.charge_detail)
        .select("resource", first_ten("date").alias("service_day"), "acc")
        .groupBy("resource", "service_day")
        .agg(
            F.count_distinct("acc").cast("long").alias("exams"),
            F.count(F.lit(1)).cast("long").alias("charges"),
        )
    )


def or_room_daily_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OR rows and distinct exams per counted organisation, room and stored date."""
    t = Tables(spark, tables_dir)
    return (
        t.or_diagnostic.where(F.col("org").isin(*[b.org for b in OPERATING_ROOMS]))
        .groupBy("org", "resource", "date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("acc").cast("long").alias("exams"),
        )
    )


def top_codes_by_department(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The highest-volume billing codes of each second-site department.

    Volumes are first totalled per department and code (one partially
    aggregated shuffle); the ranking window then runs over those totals.
    """
    t = Tables(spark, tables_dir)
    counts = feeds.cdm_count_rows(cdm_enriched_of(t))
    totals = counts.groupBy("dept_id", "code").agg(F.sum("volume").cast("long").alias("volume"))
    w = Window.partitionBy("dept_id").orderBy(F.col("volume").desc(), F.col("code").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("dept_id", F.col("rank").cast("int").alias("rank"), "code", "volume")
    )


def setting_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient and outpatient rows of each site feed per department."""
    t = Tables(spark, tables_dir)
    rm = modality_enriched_of(t).groupBy("dep_id", "ip_or_op").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    qn = cdm_enriched_of(t).groupBy("dep_id", "ip_or_op").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    return rm.select(F.lit("site_rm").alias("feed"), "*").unionByName(
        qn.select(F.lit("site_qn").alias("feed"), "*")
    )


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per second-site department and day.

    A HyperLogLog++ sketch per group keeps memory fixed whatever the number
    of patients; small groups are counted exactly by the sketch's sparse mode.
    """
    t = Tables(spark, tables_dir)
    return (
        cdm_enriched_of(t)
        .groupBy("dep_id", "start_date")
        .agg(F.approx_count_distinct("mrn", PATIENT_SKETCH_RSD).cast("long").alias("patients"))
    )


# --- the batch against the history ---------------------------------------------


def department_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per feed and department: history plus the new batch."""
    t = Tables(spark, tables_dir)
    rows = t.volume_history.select("feed", "dept_id", "start_date", "volume").unionByName(
        batch_upload_rows(t).select("feed", "dept_id", "start_date", "volume")
    )
    month = F.date_format(strict_upload_date("start_date"), "yyyy-MM")
    return rows.groupBy("feed", "dept_id", month.alias("month")).agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def month_over_month_change(
    spark: SparkSession, tables_dir: str, previous_label: str = "DEC2025"
) -> DataFrame:
    """Each department's volume in the new batch against the previous batch."""
    t = Tables(spark, tables_dir)
    current = department_volumes(t, staged_combos(t)).groupBy("feed", "dept_id").agg(
        F.sum("volume").cast("long").alias("current")
    )
    previous = (
        t.volume_history.where(F.col("batch_label") == previous_label)
        .groupBy(F.col("feed").alias("p_feed"), F.col("dept_id").alias("p_dept"))
        .agg(F.sum("volume").cast("long").alias("previous"))
    )
    cond = current["feed"].eqNullSafe(previous["p_feed"]) & current["dept_id"].eqNullSafe(
        previous["p_dept"]
    )
    joined = current.join(previous, cond, "full_outer")
    cur = F.coalesce("current", F.lit(0)).cast("long")
    prev = F.coalesce("previous", F.lit(0)).cast("long")
    return joined.select(
        F.coalesce("feed", "p_feed").alias("feed"),
        F.when(F.col("feed").isNotNull(), F.col("dept_id")).otherwise(F.col("p_dept")).alias("dept_id"),
        cur.alias("current"),
        prev.alias("previous"),
        (cur - prev).alias("change"),
        F.when(prev != 0, cur.cast("double") / prev.cast("double")).alias("ratio"),
    )


def late_volume_overlap(spark: SparkSession, tables_dir: str, batch_label: str = BATCH_LABEL) -> DataFrame:
    """Department-day-code keys of the new batch already present in the history."""
    t = Tables(spark, tables_dir)
    keys = ["feed", "dept_id", "start_date", "code"]
    new = batch_upload_rows(t, batch_label).groupBy(*keys).agg(
        F.sum("volume").cast("long").alias("new_volume")
    )
    published = (
        t.volume_history.where(F.col("batch_label") != batch_label)
        .groupBy(*[F.col(k).alias(f"h_{k}") for k in keys])
        .agg(F.sum("volume").cast("long").alias("published_volume"))
    )
    cond = None
    for k in keys:
        term = new[k].eqNullSafe(published[f"h_{k}"])
        cond = term if cond is None else cond & term
    return new.join(published, cond, "inner").select(*keys, "published_volume", "new_volume")


def department_volumes(t: Tables, combos: DataFrame) -> DataFrame:
    """``feed, dept_id, volume`` of the batch, without counting by day and code first.

    Weights of the charge combinations are summed per department right after the lookups, so
    next to nothing is shuffled.
    """
    charges = {
        MOBILE_VAN.name: combos.withColumn("dep_id", F.lit(MOBILE_VAN.department)),
        NUCLEAR_MEDICINE.name: feeds.prefixed_charges(combos.where("nm_kept"), t.cdm_prefixed).withColumn(
            "dep_id", F.lit(NUCLEAR_MEDICINE.department)
        ),
        SITE_RM.name: feeds.modality_enriched(combos, t.modality_map, t.pat_map, t.report_map_modality),
        SITE_QN.name: feeds.cdm_enriched(combos, t.cdm_master, t.pat_map, t.dept_map, t.report_map_cdm),
    }
    out = None
    for feed, rows in charges.items():
        own = rows.groupBy(F.col("dep_id").alias("dept_id")).agg(F.sum(WEIGHT).alias("volume"))
        own = own.select(F.lit(feed).alias("feed"), "dept_id", "volume")
        out = own if out is None else out.unionByName(own)
    for site in (SITE_RM, SITE_QN):
        rooms = feeds.operating_room_volumes(t.or_diagnostic, (site.operating_room,), site.stamp)
        out = out.unionByName(rooms.select(F.lit(site.name).alias("feed"), "dept_id", "volume"))
    return out


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: charges read, charges dropped for lack of a billing code, volumes.

    Everything is derived from the staged charge combinations, so the extract
    is scanned once: the charge counts are sums of combination weights, the
    dropped charges are the weights of combinations whose code has no usable
    charge-master row, and the volumes are sums of weights after the feeds' lookups.
    """
    t = Tables(spark, tables_dir)
    combos = staged_combos(t)
    prefixed_usable = (
        t.cdm_prefixed.where(F.col("optb_cpt4").isNotNull())
        .select(F.col("charge_code_out").alias("__key"))
        .distinct()
    )
    billable = (
        t.cdm_master.where(F.col("general_cpt4_code").isNotNull())
        .select(F.col("charge_code").alias("__code"))
        .distinct()
    )
    flagged = lookup_join(
        lookup_join(
            combos.withColumn("__key", prefixed_key(NUCLEAR_MEDICINE.prefix, "charge_code")),
            prefixed_usable.withColumn("__nm_usable", F.lit(True)),
            [("__key", "__key")],
        ),
        billable.withColumn("__qn_billable", F.lit(True)),
        [("charge_code", "__code")],
    )
    weight = F.col(WEIGHT)
    nm_dropped = F.col("nm_kept") & F.col("__nm_usable").isNull()
    totals = flagged.agg(
        F.sum(weight).alias("all_charges"),
        F.sum(F.when(F.col("nm_kept"), weight).otherwise(0)).alias("kept_charges"),
        F.sum(F.when(nm_dropped, weight).otherwise(0)).alias("nm_dropped"),
        F.sum(F.when(F.col("__qn_billable").isNull(), weight).otherwise(0)).alias("qn_dropped"),
    )
    per_feed = [
        ("mobile_van", "all_charges", None), ("nuclear_medicine", "kept_charges", "nm_dropped"),
        ("site_rm", "all_charges", None), ("site_qn", "all_charges", "qn_dropped"),
    ]
    read = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feed"),
                        F.coalesce(F.col(c), F.lit(0)).cast("long").alias("charges"),
                        (F.coalesce(F.col(d), F.lit(0)) if d else F.lit(0)).cast("long").alias("dropped"),
                    )
                    for f, c, d in per_feed
                ]
            )
        ).alias("s")
    ).select("s.*")
    is_or = F.coalesce(F.col("dept_id").endswith("21008OR"), F.lit(False))
    volumes = department_volumes(t, combos).groupBy("feed").agg(
        F.sum(F.when(~is_or, F.col("volume")).otherwise(0)).cast("long").alias("volume"),
        F.sum(F.when(is_or, F.col("volume")).otherwise(0)).cast("long").alias("or_volume"),
        F.sum(F.when(F.col("dept_id").isNull(), F.col("volume")).otherwise(0))
        .cast("long")
        .alias("null_department_volume"),
    )
    return read.join(volumes, "feed", "left").select(
        "feed",
        "charges",
        "dropped",
        F.coalesce("volume", F.lit(0)).cast("long").alias("volume"),
        F.coalesce("or_volume", F.lit(0)).cast("long").alias("or_volume"),
        F.coalesce("null_department_volume", F.lit(0)).cast("long").alias("null_department_volume"),
    )


def feed_daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and upload day: charges read against volume uploaded.

    ``charges`` counts the charge lines whose service date slices to that
    upload date (for nuclear medicine only rows its exclusions keep);
    ``volume`` is the feed's uploaded volume for the day, operating-room rows
    excluded.  ``difference`` = volume - charges: negative where charges were
    dropped (no billing code), positive where duplicate lookup rows multiplied
    them.  Both sides come from the staged charge combinations, so the
    extract is scanned once.
    """
    t = Tables(spark, tables_dir)
    combos = staged_combos(t)
    day = upload_date("date")
    read = combos.groupBy(day.alias("start_date")).agg(
        F.sum(WEIGHT).alias("all_charges"),
        F.sum(F.when(F.col("nm_kept"), F.col(WEIGHT)).otherwise(0)).alias("kept_charges"),
    )
    per_feed = read.select(
        "start_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feed"), F.col(c).cast("long").alias("charges"))
                    for f, c in (
                        ("mobile_van", "all_charges"), ("nuclear_medicine", "kept_charges"),
                        ("site_rm", "all_charges"), ("site_qn", "all_charges"),
                    )
                ]
            )
        ).alias("s"),
    ).select("s.feed", "start_date", "s.charges")
    is_or = F.coalesce(F.col("dept_id").endswith("21008OR"), F.lit(False))
    uploaded = (
        batch_upload_rows(t, combos=combos)
        .where(~is_or)
        .groupBy(F.col("feed").alias("u_feed"), F.col("start_date").alias("u_date"))
        .agg(F.sum("volume").cast("long").alias("volume"))
    )
    cond = (per_feed["feed"] == uploaded["u_feed"]) & per_feed["start_date"].eqNullSafe(
        uploaded["u_date"]
    )
    joined = per_feed.join(uploaded, cond, "full_outer")
    charges = F.coalesce("charges", F.lit(0)).cast("long")
    volume = F.coalesce("volume", F.lit(0)).cast("long")
    return joined.select(
        F.coalesce("feed", "u_feed").alias("feed"),
        F.when(F.col("feed").isNotNull(), F.col("start_date")).otherwise(F.col("u_date")).alias("start_date"),
        charges.alias("charges"),
        volume.alias("volume"),
        (volume - charges).alias("difference"),
    ).where((F.col("charges") > 0) | (F.col("volume") > 0))


# --- reference SQL: each result stated independently over the input tables ---

DEVICE_DAILY_EXAMS_SQL = sql.with_ctes(sql.TRIMMED_CHARGES, sql.CHARGE_LINES) + """SELECT resource, substring(date, 1, 10) AS service_day,
       CAST(count(DISTINCT acc) AS BIGINT) AS exams, CAST(count(*) AS BIGINT) AS charges
FROM lines GROUP BY 1, 2"""

OR_ROOM_DAILY_EXAMS_SQL = """SELECT org, resource, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT acc) AS BIGINT) AS exams
FROM or_diagnostic WHERE org IN ('RM', 'QN') GROUP BY org, resource, date"""

TOP_CODES_BY_DEPARTMENT_SQL = sql.with_ctes(
    *sql.FEED_CTES,
    "t AS (SELECT dep_id AS dept_id, code, count(*) AS volume FROM enriched_cdm_dep GROUP BY 1, 2)",
    "r AS (SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY volume DESC, code ASC) AS rank "
    "FROM t)",
) + """SELECT dept_id, CAST(rank AS INTEGER) AS rank, code, CAST(volume AS BIGINT) AS volume
FROM r WHERE rank <= 10"""

SETTING_MIX_SQL = sql.with_ctes(*sql.FEED_CTES) + """SELECT 'site_rm' AS feed, dep_id, ip_or_op, CAST(count(*) AS BIGINT) AS rows
FROM enriched_mod_dep GROUP BY dep_id, ip_or_op
UNION ALL
SELECT 'site_qn', dep_id, ip_or_op, CAST(count(*) AS BIGINT) FROM enriched_cdm_dep GROUP BY dep_id, ip_or_op"""

DEPARTMENT_MONTHLY_ROLLUP_SQL = sql.batch_ctes(
    "r AS (SELECT feed, dept_id, start_date, volume FROM volume_history "
    "UNION ALL SELECT feed, dept_id, start_date, volume FROM batch)",
) + f"""SELECT feed, dept_id, strftime({sql.strict_mdy('start_date')}, '%Y-%m') AS month,
       CAST(sum(volume) AS BIGINT) AS total_volume, CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY 1, 2, 3"""

MONTH_OVER_MONTH_CHANGE_SQL = sql.batch_ctes(
    "cur AS (SELECT feed, dept_id, sum(volume) AS current FROM batch GROUP BY 1, 2)",
    "prev AS (SELECT feed, dept_id, sum(volume) AS previous FROM volume_history "
    "WHERE batch_label = 'DEC2025' GROUP BY 1, 2)",
) + """SELECT coalesce(c.feed, p.feed) AS feed,
       CASE WHEN c.feed IS NOT NULL THEN c.dept_id ELSE p.dept_id END AS dept_id,
       CAST(coalesce(c.current, 0) AS BIGINT) AS current,
       CAST(coalesce(p.previous, 0) AS BIGINT) AS previous,
       CAST(coalesce(c.current, 0) - coalesce(p.previous, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(p.previous, 0) <> 0
            THEN CAST(coalesce(c.current, 0) AS DOUBLE) / p.previous END AS ratio
FROM cur c FULL OUTER JOIN prev p
  ON c.feed IS NOT DISTINCT FROM p.feed AND c.dept_id IS NOT DISTINCT FROM p.dept_id"""

LATE_VOLUME_OVERLAP_SQL = sql.batch_ctes(
    "n AS (SELECT feed, dept_id, start_date, code, sum(volume) AS new_volume FROM batch "
    "GROUP BY ALL)",
    "h AS (SELECT feed, dept_id, start_date, code, sum(volume) AS published_volume "
    "FROM volume_history WHERE batch_label <> 'JAN2026' GROUP BY ALL)",
) + """SELECT n.feed, n.dept_id, n.start_date, n.code,
       CAST(h.published_volume AS BIGINT) AS published_volume, CAST(n.new_volume AS BIGINT) AS new_volume
FROM n JOIN h ON n.feed IS NOT DISTINCT FROM h.feed AND n.dept_id IS NOT DISTINCT FROM h.dept_id
  AND n.start_date IS NOT DISTINCT FROM h.start_date AND n.code IS NOT DISTINCT FROM h.code"""

FEED_RECONCILIATION_SQL = sql.batch_ctes(
    "ch AS (SELECT count(*) AS all_c, "
    "count(*) FILTER (WHERE location <> 'PP' AND visit <> '86') AS kept_c FROM lines)",
    "dn AS (SELECT coalesce(sum(charges), 0) AS d FROM ("
    "SELECT p.charges FROM (SELECT charge_code, count(*) AS charges FROM lines "
    "WHERE location <> 'PP' AND visit <> '86' GROUP BY 1) p "
    "WHERE NOT EXISTS (SELECT 1 FROM cdm_prefixed c "
    "WHERE c.charge_code_out = '154' || p.charge_code AND c.optb_cpt4 IS NOT NULL)))",
    "dq AS (SELECT count(*) AS d FROM lines l WHERE NOT EXISTS (SELECT 1 FROM w_cdm_master c "
    "WHERE c.charge_code IS NOT DISTINCT FROM l.charge_code AND c.general_cpt4_code IS NOT NULL))",
    "v AS (SELECT feed, "
    "sum(CASE WHEN coalesce(dept_id LIKE '%21008OR', false) THEN 0 ELSE volume END) AS volume, "
    "sum(CASE WHEN coalesce(dept_id LIKE '%21008OR', false) THEN volume ELSE 0 END) AS or_volume, "
    "sum(CASE WHEN dept_id IS NULL THEN volume ELSE 0 END) AS null_volume FROM batch GROUP BY feed)",
    "f AS (SELECT 'mobile_van' AS feed, all_c AS charges, 0 AS dropped FROM ch "
    "UNION ALL SELECT 'nuclear_medicine', kept_c, (SELECT d FROM dn) FROM ch "
    "UNION ALL SELECT 'site_rm', all_c, 0 FROM ch "
    "UNION ALL SELECT 'site_qn', all_c, (SELECT d FROM dq) FROM ch)",
) + """SELECT f.feed, CAST(f.charges AS BIGINT) AS charges, CAST(f.dropped AS BIGINT) AS dropped,
       CAST(coalesce(v.volume, 0) AS BIGINT) AS volume, CAST(coalesce(v.or_volume, 0) AS BIGINT) AS or_volume,
       CAST(coalesce(v.null_volume, 0) AS BIGINT) AS null_department_volume
FROM f LEFT JOIN v ON f.feed = v.feed"""

FEED_DAILY_RECONCILIATION_SQL = sql.batch_ctes(
    f"r AS (SELECT {sql.upload_date('date')} AS start_date, count(*) AS all_c, "
    "count(*) FILTER (WHERE location <> 'PP' AND visit <> '86') AS kept_c FROM lines GROUP BY 1)",
    "c AS (SELECT 'mobile_van' AS feed, start_date, all_c AS charges FROM r "
    "UNION ALL SELECT 'nuclear_medicine', start_date, kept_c FROM r "
    "UNION ALL SELECT 'site_rm', start_date, all_c FROM r "
    "UNION ALL SELECT 'site_qn', start_date, all_c FROM r)",
    "v AS (SELECT feed, start_date, sum(volume) AS volume FROM batch "
    "WHERE NOT coalesce(dept_id LIKE '%21008OR', false) GROUP BY 1, 2)",
) + """SELECT coalesce(c.feed, v.feed) AS feed,
       CASE WHEN c.feed IS NOT NULL THEN c.start_date ELSE v.start_date END AS start_date,
       CAST(coalesce(c.charges, 0) AS BIGINT) AS charges, CAST(coalesce(v.volume, 0) AS BIGINT) AS volume,
       CAST(coalesce(v.volume, 0) - coalesce(c.charges, 0) AS BIGINT) AS difference
FROM c FULL OUTER JOIN v ON c.feed = v.feed AND c.start_date IS NOT DISTINCT FROM v.start_date
WHERE coalesce(c.charges, 0) > 0 OR coalesce(v.volume, 0) > 0"""
