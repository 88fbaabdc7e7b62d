"""Data-quality audits of a batch's extract and lookups.

The feeds reproduce published figures, quirks included: duplicate lookup
keys multiply charges, unmatched identifiers leave charges without a
department, malformed dates keep their own rows.  These reports make each
effect visible and sized, so a data team can fix the inputs instead of the
numbers.  Every report is an aggregation; lookups are joined as broadcasts
after being aggregated themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.functions.codes import ALLOWED_MODIFIERS, joined_code, modifier_suffix, prefixed_key
from chargevol.functions.dates import day_label, first_ten, iso_day, strict_upload_date, upload_date
from chargevol.functions.text import trim_ws
from chargevol.layouts import CHARGE_COLUMNS, MAPPING_TABLES, MODIFIER_COLUMNS, SLOT_COLUMNS
from chargevol.operators.charges import charge_lines, trim_columns
from chargevol.operators.lookups import bounded_broadcast, lookup_join
from chargevol.plans import feeds
from chargevol.plans.presets import NUCLEAR_MEDICINE, OPERATING_ROOMS
from chargevol.plans import sql_fragments as sql
from chargevol.sources.tables import Tables


def filled_slots(trimmed: DataFrame) -> F.Column:
    """How many of a trimmed row's charge slots hold a charge."""
    total = F.lit(0)
    for s in SLOT_COLUMNS:
        total = total + F.when(F.col(s) != "", 1).otherwise(0)
    return total


def _sorted_values(c: str) -> F.Column:
    return F.array_sort(F.collect_set(c))


# --- lookup coverage ---------------------------------------------------------


def key_coverage(values: DataFrame, key: str, lookup: DataFrame, lookup_key: str, mapped: str,
                 count_name: str, list_name: str) -> DataFrame:
    """Join per-value counts to how many lookup rows each value matches."""
    per_key = lookup.groupBy(F.col(lookup_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("map_rows"), _sorted_values(mapped).alias(list_name)
    )
    joined = lookup_join(values, per_key, [(key, "__k")])
    return joined.select(
        key,
        count_name,
        F.coalesce("map_rows", F.lit(0)).cast("long").alias("map_rows"),
        F.coalesce(list_name, F.array().cast("array<string>")).alias(list_name),
    )


def pat_type_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed patient type: extract rows, matching map rows, settings."""
    t = Tables(spark, tables_dir)
    values = (
        t.charge_detail.select(trim_ws("pat_type").alias("pat_type"))
        .groupBy("pat_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return key_coverage(values, "pat_type", t.pat_map, "code", "ip_or_op", "rows", "settings")


def resource_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed device: its charges, matching modality-map rows, modalities."""
    t = Tables(spark, tables_dir)
    trimmed = trim_columns(t.charge_detail.select("resource", *SLOT_COLUMNS))
    values = trimmed.groupBy("resource").agg(
        F.sum(filled_slots(trimmed)).cast("long").alias("charges")
    )
    return key_coverage(
        values, "resource", t.modality_map, "resource", "modality", "charges", "modalities"
    )


# --- codes the feeds drop -------------------------------------------------------


def unmapped_cdm_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge codes absent from the charge master or lacking a billing code."""
    t = Tables(spark, tables_dir)
    lines = charge_lines(t.charge_detail)
    per_code = lines.groupBy("charge_code").agg(
        F.count(F.lit(1)).alias("charges"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    master = t.cdm_master.groupBy(F.col("charge_code").alias("__code")).agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.count("general_cpt4_code").alias("billable_rows"),
    )
    joined = lookup_join(per_code, master, [("charge_code", "__code")])
    return joined.where(F.coalesce("billable_rows", F.lit(0)) == 0).select(
        "charge_code",
        F.when(F.col("master_rows").isNull(), "missing").otherwise("no_billing_code").alias("reason"),
        F.col("charges").cast("long").alias("charges"),
        "first_date",
        "last_date",
    )


def nuclear_charge_lines(t: Tables) -> DataFrame:
    return feeds.nuclear_lines(charge_lines(t.charge_detail))


def unmapped_prefixed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge values of kept nuclear-medicine rows with no usable master row."""
    t = Tables(spark, tables_dir)
    per_code = (
        nuclear_charge_lines(t)
        .groupBy("charge_code")
        .agg(F.count(F.lit(1)).alias("charges"))
        .withColumn("cdm_key", prefixed_key(NUCLEAR_MEDICINE.prefix, "charge_code"))
    )
    master = t.cdm_prefixed.groupBy(F.col("charge_code_out").alias("__key")).agg(
        F.count(F.lit(1)).alias("master_rows"), F.count("optb_cpt4").alias("usable_rows")
    )
    joined = lookup_join(per_code, master, [("cdm_key", "__key")])
    return joined.where(F.coalesce("usable_rows", F.lit(0)) == 0).select(
        "charge_code",
        "cdm_key",
        F.when(F.col("master_rows").isNull(), "missing").otherwise("null_billing_code").alias("reason"),
        F.col("charges").cast("long").alias("charges"),
    )


def prefixed_code_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charge value's prefixed key, its master rows and billing codes."""
    t = Tables(spark, tables_dir)
    codes = (
        charge_lines(t.charge_detail)
        .select("charge_code")
        .distinct()
        .withColumn("cdm_key", prefixed_key(NUCLEAR_MEDICINE.prefix, "charge_code"))
    )
    master = t.cdm_prefixed.groupBy(F.col("charge_code_out").alias("__key")).agg(
        F.count(F.lit(1)).alias("cdm_rows"),
        F.count("optb_cpt4").alias("usable_rows"),
        _sorted_values("optb_cpt4").alias("billing_codes"),
    )
    joined = lookup_join(codes, master, [("cdm_key", "__key")])
    return joined.select(
        "charge_code",
        "cdm_key",
        F.coalesce("cdm_rows", F.lit(0)).cast("long").alias("cdm_rows"),
        F.coalesce("usable_rows", F.lit(0)).cast("long").alias("usable_rows"),
        F.coalesce("billing_codes", F.array().cast("array<string>")).alias("billing_codes"),
    )


def cdm_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with several distinct billable master rows and the rows they add."""
    t = Tables(spark, tables_dir)
    fan = (
        feeds.distinct_cdm(t.cdm_master)
        .where(F.col("general_cpt4_code").isNotNull())
        .groupBy("charge_code")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    charged = (
        charge_lines(t.charge_detail)
        .select(F.col("charge_code").alias("__code"))
        .join(bounded_broadcast(fan.select(F.col("charge_code").alias("__code"))), "__code", "left_semi")
        .groupBy("__code")
        .agg(F.count(F.lit(1)).alias("charges"))
    )
    # Both sides hold one row per code; checking the counts' size would read the whole extract.
    joined = fan.join(charged, F.col("charge_code") == F.col("__code"), "left")
    charges = F.coalesce("charges", F.lit(0)).cast("long")
    return joined.select(
        "charge_code",
        F.col("variants").cast("long").alias("variants"),
        charges.alias("charges"),
        (charges * (F.col("variants") - 1)).cast("long").alias("extra_rows"),
    )


# --- lookups -------------------------------------------------------------------

LOOKUP_KEYS = {
    "cdm_prefixed": "charge_code_out",
    "cdm_master": "charge_code",
    **{name: cols[0] for name, cols in MAPPING_TABLES.items()},
}


def duplicate_keys(lookup: DataFrame, name: str, key: str) -> DataFrame:
    """Key values held by more than one row: rows and distinct whole rows."""
    per_row = lookup.groupBy(*lookup.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_row.groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum("__copies").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
        .select(F.lit(name).alias("lookup"), "key_value", "rows", "distinct_rows")
    )


def lookup_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup's key values that sit on more than one row."""
    t = Tables(spark, tables_dir)
    parts = [duplicate_keys(t.read(name), name, key) for name, key in LOOKUP_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_identifiers(identified: DataFrame, report_map: DataFrame, feed: str) -> DataFrame:
    counts = identified.groupBy("identifier").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    known = bounded_broadcast(report_map.select(F.col("identifier").alias("__id")).distinct())
    return (
        counts.join(known, counts["identifier"].eqNullSafe(known["__id"]), "left_anti")
        .select(F.lit(feed).alias("feed"), "identifier", "rows")
    )


def unmapped_report_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of each site feed that found no reporting department."""
    t = Tables(spark, tables_dir)
    lines = charge_lines(t.charge_detail)
    rm = unmatched_identifiers(
        feeds.modality_identified(lines, t.modality_map, t.pat_map), t.report_map_modality, "site_rm"
    )
    qn = unmatched_identifiers(
        feeds.cdm_identified(lines, t.cdm_master, t.pat_map, t.dept_map), t.report_map_cdm, "site_qn"
    )
    return rm.unionByName(qn)


# --- the extract ------------------------------------------------------------------

DATE_KINDS = ("null", "empty", "with_time", "other")


def invalid_service_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service dates that are not plain calendar days, by kind (all four kinds)."""
    t = Tables(spark, tables_dir)
    d = trim_ws("date")
    with_time = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]$") & iso_day(
        F.substring(d, 1, 10)
    ).isNotNull()
    kind = (
        F.when(d.isNull(), "null")
        .when(d == "", "empty")
        .when(with_time, "with_time")
        .when(iso_day(d).isNull(), "other")
    )
    counts = (
        t.charge_detail.select(kind.alias("kind"), d.alias("date_text"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("date_text").alias("distinct_texts"),
        )
    )
    kinds = spark.createDataFrame([(k,) for k in DATE_KINDS], "kind string")
    return kinds.join(F.broadcast(counts), "kind", "left").select(
        "kind",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_texts", F.lit(0)).cast("long").alias("distinct_texts"),
    )


def late_charges(spark: SparkSession, tables_dir: str, batch_month: str = "2026-01") -> DataFrame:
    """Charges dated outside the batch month, per service month."""
    t = Tables(spark, tables_dir)
    day = iso_day(first_ten("date"))
    month = F.date_format(day, "yyyy-MM")
    return (
        charge_lines(t.charge_detail)
        .select(month.alias("month"), "acc")
        .where(F.col("month").isNotNull() & (F.col("month") != batch_month))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("charges"),
            F.count_distinct("acc").cast("long").alias("exams"),
        )
        .select(
            "month",
            F.when(F.col("month") < batch_month, "late").otherwise("early").alias("direction"),
            "charges",
            "exams",
        )
    )


def modifier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each modifier value per modifier column, and whether the allow-list keeps it."""
    t = Tables(spark, tables_dir)
    mods = t.charge_detail.select(
        *[trim_ws(m).alias(str(i)) for i, m in enumerate(MODIFIER_COLUMNS, start=1)]
    )
    long = mods.unpivot([], [str(i) for i in range(1, 5)], "position", "modifier")
    return (
        long.groupBy(F.col("position").cast("int").alias("position"), "modifier")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .withColumn(
            "kept", F.coalesce(F.col("modifier").isin(*ALLOWED_MODIFIERS), F.lit(False))
        )
    )


def repeated_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows stored more than once, with their number of copies."""
    t = Tables(spark, tables_dir)
    # Few rows repeat, so counting them before equal ones have met would only fill memory and spill.
    return (
        t.charge_detail.repartition(*CHARGE_COLUMNS)
        .groupBy(*CHARGE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") > 1)
    )


def or_exam_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OR rows per stored organisation and exam, and which OR count takes them."""
    t = Tables(spark, tables_dir)
    counted = None
    for b in OPERATING_ROOMS:
        counted = (F.when if counted is None else counted.when)(F.col("org") == b.org, b.department)
    return (
        t.or_diagnostic.groupBy("org", "exam")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .withColumn("counted_as", counted)
    )


def trim_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract column: values trimming changes, and values it blanks."""
    t = Tables(spark, tables_dir)
    aggs = []
    for c in CHARGE_COLUMNS:
        trimmed = trim_ws(c)
        aggs.append(F.count_if(trimmed != F.col(c)).alias(f"{c}__changed"))
        aggs.append(F.count_if((F.col(c) != "") & (trimmed == "")).alias(f"{c}__blanked"))
    totals = t.charge_detail.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__changed").cast("long").alias("changed"),
                        F.col(f"{c}__blanked").cast("long").alias("blanked"),
                    )
                    for c in CHARGE_COLUMNS
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col("changed") > 0)


def allowed_modifier_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combination of trimmed modifiers and the suffix the allow-list keeps."""
    t = Tables(spark, tables_dir)
    mods = t.charge_detail.select(*[trim_ws(m).alias(m) for m in MODIFIER_COLUMNS])
    return (
        mods.groupBy(*MODIFIER_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(*MODIFIER_COLUMNS, modifier_suffix(MODIFIER_COLUMNS).alias("suffix"), "rows")
    )


def direct_billing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes the direct feed builds from charge and raw modifiers, with counts."""
    t = Tables(spark, tables_dir)
    return (
        charge_lines(t.charge_detail)
        .groupBy("charge_code", *MODIFIER_COLUMNS)
        .agg(F.count(F.lit(1)).cast("long").alias("charges"))
        .select(
            "charge_code", *MODIFIER_COLUMNS,
            joined_code("charge_code", MODIFIER_COLUMNS).alias("code"), "charges",
        )
    )


def service_date_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trimmed date text with its upload date, parsed day and day label."""
    t = Tables(spark, tables_dir)
    counts = (
        t.charge_detail.select(trim_ws("date").alias("date_text"))
        .groupBy("date_text")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    start = upload_date("date_text")
    return counts.select(
        "date_text",
        start.alias("start_date"),
        strict_upload_date(start).alias("service_date"),
        day_label(strict_upload_date(start)).alias("day_label"),
        "rows",
    )


def exam_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed accession: rows, charges, distinct codes and repeated rows.

    Rows are dealt once, by their trimmed accession, and all steps keep that
    partitioning: identical stored rows are collapsed, each distinct row is
    expanded to its filled codes, and one aggregation per accession yields
    every figure.
    """
    t = Tables(spark, tables_dir)
    by_exam = t.charge_detail.withColumn("exam", trim_ws("acc")).repartition("exam")
    distinct_rows = by_exam.groupBy("exam", *CHARGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    codes = F.filter(F.array(*[trim_ws(s) for s in SLOT_COLUMNS]), lambda x: x != "")
    expanded = distinct_rows.select(
        "exam", "copies", F.posexplode_outer(codes).alias("pos", "code")
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return expanded.groupBy(F.col("exam").alias("acc")).agg(
        F.sum(F.when(first, F.col("copies")).otherwise(0)).cast("long").alias("rows"),
        F.sum(F.when(F.col("code").isNotNull(), F.col("copies")).otherwise(0))
        .cast("long")
        .alias("charges"),
        F.count_distinct("code").cast("long").alias("distinct_codes"),
        (
            F.sum(F.when(first, F.col("copies")).otherwise(0))
            - F.sum(F.when(first, 1).otherwise(0))
        )
        .cast("long")
        .alias("repeated_rows"),
    )


def possible_duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same patient, day and charge code billed under more than one exam."""
    t = Tables(spark, tables_dir)
    lines = charge_lines(t.charge_detail).select(
        "mrn", first_ten("date").alias("service_day"), "charge_code", "acc"
    )
    return (
        lines.where(
            F.col("mrn").isNotNull() & (F.col("mrn") != "") & F.col("service_day").isNotNull()
        )
        .groupBy("mrn", "service_day", "charge_code")
        .agg(
            F.count_distinct("acc").cast("long").alias("exams"),
            F.count(F.lit(1)).cast("long").alias("charges"),
        )
        .where(F.col("exams") > 1)
    )


# --- reference SQL: each result stated independently over the input tables ---

LINES_CTES = (sql.TRIMMED_CHARGES, sql.CHARGE_LINES)

PAT_TYPE_COVERAGE_SQL = sql.with_ctes(
    sql.workbook("pat_map"),
    f"v AS (SELECT {sql.trimmed('pat_type')} AS pat_type, count(*) AS rows FROM charge_detail GROUP BY 1)",
    f"m AS (SELECT code, count(*) AS map_rows, {sql.sorted_set('ip_or_op')} AS settings "
    "FROM w_pat_map GROUP BY code)",
) + f"""SELECT v.pat_type, CAST(v.rows AS BIGINT) AS rows,
       CAST(coalesce(m.map_rows, 0) AS BIGINT) AS map_rows,
       coalesce(m.settings, {sql.EMPTY_TEXT_LIST}) AS settings
FROM v LEFT JOIN m ON v.pat_type IS NOT DISTINCT FROM m.code"""

_FILLED = " + ".join(
    f"(CASE WHEN {sql.trimmed(f'charge_{i}')} <> '' THEN 1 ELSE 0 END)" for i in range(1, 9)
)
RESOURCE_COVERAGE_SQL = sql.with_ctes(
    sql.workbook("modality_map"),
    f"v AS (SELECT {sql.trimmed('resource')} AS resource, sum({_FILLED}) AS charges "
    "FROM charge_detail GROUP BY 1)",
    f"m AS (SELECT resource, count(*) AS map_rows, {sql.sorted_set('modality')} AS modalities "
    "FROM w_modality_map GROUP BY resource)",
) + f"""SELECT v.resource, CAST(v.charges AS BIGINT) AS charges,
       CAST(coalesce(m.map_rows, 0) AS BIGINT) AS map_rows,
       coalesce(m.modalities, {sql.EMPTY_TEXT_LIST}) AS modalities
FROM v LEFT JOIN m ON v.resource IS NOT DISTINCT FROM m.resource"""

UNMAPPED_CDM_CODES_SQL = sql.with_ctes(
    *LINES_CTES, sql.workbook("cdm_master"),
    "p AS (SELECT charge_code, count(*) AS charges, min(date) AS first_date, max(date) AS last_date "
    "FROM lines GROUP BY 1)",
    "m AS (SELECT charge_code, count(*) AS master_rows, count(general_cpt4_code) AS billable "
    "FROM w_cdm_master GROUP BY 1)",
) + """SELECT p.charge_code,
       CASE WHEN m.master_rows IS NULL THEN 'missing' ELSE 'no_billing_code' END AS reason,
       CAST(p.charges AS BIGINT) AS charges, p.first_date, p.last_date
FROM p LEFT JOIN m ON p.charge_code IS NOT DISTINCT FROM m.charge_code
WHERE coalesce(m.billable, 0) = 0"""

UNMAPPED_PREFIXED_CODES_SQL = sql.with_ctes(
    *LINES_CTES,
    "p AS (SELECT charge_code, count(*) AS charges FROM lines "
    "WHERE location <> 'PP' AND visit <> '86' GROUP BY 1)",
    "m AS (SELECT charge_code_out, count(*) AS master_rows, count(optb_cpt4) AS usable "
    "FROM cdm_prefixed GROUP BY 1)",
) + """SELECT p.charge_code, '154' || p.charge_code AS cdm_key,
       CASE WHEN m.master_rows IS NULL THEN 'missing' ELSE 'null_billing_code' END AS reason,
       CAST(p.charges AS BIGINT) AS charges
FROM p LEFT JOIN m ON '154' || p.charge_code = m.charge_code_out
WHERE coalesce(m.usable, 0) = 0"""

PREFIXED_CODE_TRANSLATION_SQL = sql.with_ctes(
    *LINES_CTES,
    "p AS (SELECT DISTINCT charge_code FROM lines)",
    "m AS (SELECT charge_code_out, count(*) AS cdm_rows, count(optb_cpt4) AS usable_rows, "
    f"{sql.sorted_set('optb_cpt4')} AS billing_codes FROM cdm_prefixed GROUP BY 1)",
) + f"""SELECT p.charge_code, '154' || p.charge_code AS cdm_key,
       CAST(coalesce(m.cdm_rows, 0) AS BIGINT) AS cdm_rows,
       CAST(coalesce(m.usable_rows, 0) AS BIGINT) AS usable_rows,
       coalesce(m.billing_codes, {sql.EMPTY_TEXT_LIST}) AS billing_codes
FROM p LEFT JOIN m ON '154' || p.charge_code = m.charge_code_out"""

CDM_KEY_FANOUT_SQL = sql.with_ctes(
    *LINES_CTES, sql.workbook("cdm_master"),
    "d AS (SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code "
    "FROM w_cdm_master)",
    "f AS (SELECT charge_code, count(*) AS variants FROM d WHERE general_cpt4_code IS NOT NULL "
    "GROUP BY 1 HAVING count(*) > 1)",
    "c AS (SELECT charge_code, count(*) AS charges FROM lines GROUP BY 1)",
) + """SELECT f.charge_code, CAST(f.variants AS BIGINT) AS variants,
       CAST(coalesce(c.charges, 0) AS BIGINT) AS charges,
       CAST(coalesce(c.charges, 0) * (f.variants - 1) AS BIGINT) AS extra_rows
FROM f LEFT JOIN c ON f.charge_code IS NOT DISTINCT FROM c.charge_code"""


def _duplicates_sql(name: str, key: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS lookup, {key} AS key_value, CAST(sum(n) AS BIGINT) AS rows, "
        f"CAST(count(*) AS BIGINT) AS distinct_rows "
        f"FROM (SELECT *, count(*) AS n FROM {source} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1"
    )


LOOKUP_DUPLICATE_KEYS_SQL = sql.with_ctes(*[sql.workbook(n) for n in sql.WORKBOOK_VIEWS]) + "\nUNION ALL\n".join(
    [_duplicates_sql("cdm_prefixed", "charge_code_out", "cdm_prefixed")]
    + [_duplicates_sql(n, LOOKUP_KEYS[n], f"w_{n}") for n in sql.WORKBOOK_VIEWS]
)

UNMAPPED_REPORT_IDENTIFIERS_SQL = sql.with_ctes(*sql.FEED_CTES) + """SELECT 'site_rm' AS feed, identifier, CAST(count(*) AS BIGINT) AS rows
FROM enriched_mod e
WHERE NOT EXISTS (SELECT 1 FROM w_report_map_modality r WHERE r.identifier IS NOT DISTINCT FROM e.identifier)
GROUP BY identifier
UNION ALL
SELECT 'site_qn', identifier, CAST(count(*) AS BIGINT)
FROM enriched_cdm e
WHERE NOT EXISTS (SELECT 1 FROM w_report_map_cdm r WHERE r.identifier IS NOT DISTINCT FROM e.identifier)
GROUP BY identifier"""

INVALID_SERVICE_DATES_SQL = sql.with_ctes(
    f"d AS (SELECT {sql.trimmed('date')} AS t FROM charge_detail)",
    "k AS (SELECT CASE WHEN t IS NULL THEN 'null' WHEN t = '' THEN 'empty' "
    "WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]') "
    f"AND {sql.strict_ymd('substring(t, 1, 10)')} IS NOT NULL THEN 'with_time' "
    f"WHEN {sql.strict_ymd('t')} IS NULL THEN 'other' END AS kind, t FROM d)",
    "kinds AS (SELECT * FROM (VALUES ('null'), ('empty'), ('with_time'), ('other')) AS v(kind))",
    "c AS (SELECT kind, count(*) AS rows, count(DISTINCT t) AS texts FROM k "
    "WHERE kind IS NOT NULL GROUP BY kind)",
) + """SELECT kinds.kind, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(c.texts, 0) AS BIGINT) AS distinct_texts
FROM kinds LEFT JOIN c ON kinds.kind = c.kind"""

LATE_CHARGES_SQL = sql.with_ctes(
    *LINES_CTES,
    f"x AS (SELECT strftime({sql.strict_ymd('substring(date, 1, 10)')}, '%Y-%m') AS month, acc FROM lines)",
) + """SELECT month, CASE WHEN month < '2026-01' THEN 'late' ELSE 'early' END AS direction,
       CAST(count(*) AS BIGINT) AS charges, CAST(count(DISTINCT acc) AS BIGINT) AS exams
FROM x WHERE month IS NOT NULL AND month <> '2026-01' GROUP BY month"""

MODIFIER_PROFILE_SQL = sql.with_ctes(
    "m AS (" + " UNION ALL ".join(
        f"SELECT {i} AS position, {sql.trimmed(f'charge_mod_{i}')} AS modifier FROM charge_detail"
        for i in range(1, 5)
    ) + ")"
) + """SELECT CAST(position AS INTEGER) AS position, modifier, CAST(count(*) AS BIGINT) AS rows,
       coalesce(modifier IN ('26', '50', '53', 'tc'), false) AS kept
FROM m GROUP BY position, modifier"""

REPEATED_EXTRACT_ROWS_SQL = (
    "SELECT *, CAST(count(*) AS BIGINT) AS copies FROM charge_detail GROUP BY ALL HAVING count(*) > 1"
)

OR_EXAM_MIX_SQL = """SELECT org, exam, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN org = 'RM' THEN 'MSHRIS21008OR' WHEN org = 'QN' THEN 'MSQRIS21008OR' END AS counted_as
FROM or_diagnostic GROUP BY org, exam"""

TRIM_CHANGES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {sql.trimmed(c)} <> {c}) AS BIGINT) AS changed, "
    f"CAST(count(*) FILTER (WHERE {c} <> '' AND {sql.trimmed(c)} = '') AS BIGINT) AS blanked "
    "FROM charge_detail"
    for c in CHARGE_COLUMNS
) + ") WHERE changed > 0"

_SUFFIX_SQL = " || ".join(
    f"(CASE WHEN charge_mod_{i} IN ('26', '50', '53', 'tc') THEN charge_mod_{i} ELSE '' END)"
    for i in range(1, 5)
)
ALLOWED_MODIFIER_SUFFIX_SQL = sql.with_ctes(
    "m AS (SELECT " + ", ".join(f"{sql.trimmed(c)} AS {c}" for c in MODIFIER_COLUMNS)
    + " FROM charge_detail)"
) + f"""SELECT charge_mod_1, charge_mod_2, charge_mod_3, charge_mod_4, {_SUFFIX_SQL} AS suffix,
       CAST(count(*) AS BIGINT) AS rows
FROM m GROUP BY charge_mod_1, charge_mod_2, charge_mod_3, charge_mod_4"""

DIRECT_BILLING_CODES_SQL = sql.with_ctes(*LINES_CTES) + f"""SELECT charge_code, charge_mod_1, charge_mod_2, charge_mod_3, charge_mod_4,
       charge_code || {sql.na('charge_mod_1')} || {sql.na('charge_mod_2')} || {sql.na('charge_mod_3')}
       || {sql.na('charge_mod_4')} AS code,
       CAST(count(*) AS BIGINT) AS charges
FROM lines GROUP BY charge_code, charge_mod_1, charge_mod_2, charge_mod_3, charge_mod_4"""

SERVICE_DATE_FORMS_SQL = sql.with_ctes(
    f"c AS (SELECT {sql.trimmed('date')} AS date_text, count(*) AS rows FROM charge_detail GROUP BY 1)",
    f"s AS (SELECT date_text, {sql.upload_date('date_text')} AS start_date, rows FROM c)",
    f"p AS (SELECT *, {sql.strict_mdy('start_date')} AS service_date FROM s)",
) + """SELECT date_text, start_date, service_date,
       strftime(service_date, '%d') || upper(strftime(service_date, '%b')) || strftime(service_date, '%Y')
         AS day_label,
       CAST(rows AS BIGINT) AS rows
FROM p"""

EXAM_CHARGES_SQL = sql.with_ctes(
    *LINES_CTES,
    "r AS (SELECT *, count(*) AS copies FROM charge_detail GROUP BY ALL)",
    f"a AS (SELECT {sql.trimmed('acc')} AS acc, sum(copies) AS rows, count(*) AS distinct_rows "
    "FROM r GROUP BY 1)",
    "c AS (SELECT acc, count(*) AS charges, count(DISTINCT charge_code) AS codes FROM lines GROUP BY acc)",
) + """SELECT a.acc, CAST(a.rows AS BIGINT) AS rows, CAST(coalesce(c.charges, 0) AS BIGINT) AS charges,
       CAST(coalesce(c.codes, 0) AS BIGINT) AS distinct_codes,
       CAST(a.rows - a.distinct_rows AS BIGINT) AS repeated_rows
FROM a LEFT JOIN c ON a.acc IS NOT DISTINCT FROM c.acc"""

POSSIBLE_DUPLICATE_CHARGES_SQL = sql.with_ctes(*LINES_CTES) + """SELECT mrn, substring(date, 1, 10) AS service_day, charge_code,
       CAST(count(DISTINCT acc) AS BIGINT) AS exams, CAST(count(*) AS BIGINT) AS charges
FROM lines WHERE mrn IS NOT NULL AND mrn <> '' AND date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT acc) > 1"""
