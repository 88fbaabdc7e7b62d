"""The four feeds: from charge lines to upload rows.

Every feed function returns *upload rows*: the eight upload columns plus two
ordering columns used by the exports, ``part`` (0 for charge counts, 1 for
operating-room counts) and ``sort_date`` (the date text the rows are ordered
by).  :func:`upload_rows` strips the ordering columns.

All lookups are broadcast joins against small tables, so the only shuffle of
a feed is the final count, which Spark pre-aggregates on the map side; that
also absorbs the hot charge codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.functions.codes import (
    composite_identifier,
    joined_code,
    modifier_suffix,
    prefixed_key,
)
from chargevol.functions.dates import upload_date
from chargevol.layouts import CDM_JOIN_COLUMNS, MODIFIER_COLUMNS, UPLOAD_COLUMNS
from chargevol.operators.charges import exclude_rows, trimmed_extract
from chargevol.operators.lookups import lookup_join
from chargevol.plans.presets import (
    MOBILE_VAN,
    NUCLEAR_MEDICINE,
    OPERATING_ROOMS,
    SITE_QN,
    SITE_RM,
    CdmFeed,
    DirectFeed,
    ModalityFeed,
    OperatingRoom,
    PrefixedFeed,
    Stamp,
)

ORDER_COLUMNS = ("part", "sort_date")

# Optional weight column: the number of identical charge lines a row stands for.
WEIGHT = "n"


def volume_of(df: DataFrame):
    """Number of charges in a group: the row count, or the weights' sum."""
    if WEIGHT in df.columns:
        return F.sum(WEIGHT).alias("volume")
    return F.count(F.lit(1)).alias("volume")


def stamped(counts: DataFrame, stamp: Stamp, dept_id, start_date, code, part: int, sort_date) -> DataFrame:
    """Counted rows laid out as upload rows with their ordering columns."""
    return counts.select(
        F.lit(stamp.partner).alias("partner"),
        F.lit(stamp.site).alias("site"),
        dept_id.alias("dept_id"),
        start_date.alias("start_date"),
        start_date.alias("end_date"),
        code.alias("code"),
        F.col("volume").cast("long").alias("volume"),
        F.lit(stamp.budget).alias("budget"),
        F.lit(part).alias("part"),
        sort_date.alias("sort_date"),
    )


def upload_rows(rows: DataFrame) -> DataFrame:
    """The eight upload columns of upload rows."""
    return rows.select(*UPLOAD_COLUMNS)


# --- mobile van ---------------------------------------------------------------


def direct_volumes(lines: DataFrame, feed: DirectFeed = MOBILE_VAN) -> DataFrame:
    """Daily volumes of charge code plus all modifiers, counted per raw date.

    Counting happens before the date is reformatted, so a time suffix keeps
    its own row.  Unknown codes are counted: nothing is looked up.
    """
    counts = (
        lines.withColumn("code", joined_code("charge_code", MODIFIER_COLUMNS))
        .groupBy("date", "code")
        .agg(volume_of(lines))
    )
    return stamped(
        counts, feed.stamp, F.lit(feed.department), upload_date("date"), F.col("code"), 0,
        F.col("date"),
    )


# --- nuclear medicine ---------------------------------------------------------


def nuclear_rows(extract: DataFrame, feed: PrefixedFeed = NUCLEAR_MEDICINE) -> DataFrame:
    """Trimmed wide rows the nuclear-medicine feed keeps after its exclusions."""
    return exclude_rows(trimmed_extract(extract), feed.excluded_location, feed.excluded_visit)


def nuclear_lines(lines: DataFrame, feed: PrefixedFeed = NUCLEAR_MEDICINE) -> DataFrame:
    """Charge lines of the rows the nuclear-medicine feed keeps.

    The exclusion looks only at the row's location and visit, which every
    charge line of the row carries, so filtering lines equals filtering rows.
    """
    return exclude_rows(lines, feed.excluded_location, feed.excluded_visit)


def prefixed_charges(
    kept_lines: DataFrame, cdm_prefixed: DataFrame, feed: PrefixedFeed = NUCLEAR_MEDICINE
) -> DataFrame:
    """Charges translated through the prefixed charge master.

    ``kept_lines`` are the charge lines of the rows the feed keeps (see
    :func:`nuclear_lines`).  Each charge looks up the master rows keyed by the
    prefix plus its code; every match is a charge, and charges without a
    billing code are dropped (an empty billing code is kept).
    """
    keyed = kept_lines.withColumn("cdm_key", prefixed_key(feed.prefix, "charge_code"))
    usable = cdm_prefixed.select("charge_code_out", "optb_cpt4").where(
        F.col("optb_cpt4").isNotNull()
    )
    return lookup_join(keyed, usable, [("cdm_key", "charge_code_out")], how="inner")


def prefixed_volumes(
    kept_lines: DataFrame, cdm_prefixed: DataFrame, feed: PrefixedFeed = NUCLEAR_MEDICINE
) -> DataFrame:
    """Daily volumes of :func:`prefixed_charges`; the code is the billing code plus all four modifiers."""
    translated = prefixed_charges(kept_lines, cdm_prefixed, feed)
    counts = (
        translated.withColumn("code", joined_code("optb_cpt4", MODIFIER_COLUMNS))
        .groupBy("date", "code")
        .agg(volume_of(translated))
    )
    return stamped(
        counts, feed.stamp, F.lit(feed.department), upload_date("date"), F.col("code"), 0,
        F.col("date"),
    )


# --- operating room -----------------------------------------------------------


def operating_room_volumes(
    or_extract: DataFrame, branches: tuple[OperatingRoom, ...] = OPERATING_ROOMS,
    stamp: Stamp = Stamp(),
) -> DataFrame:
    """Operating-room rows of the given organisations, counted per stored date.

    The extract is not trimmed: only an exact organisation value counts.  The
    exam plays no part; every row is one fixed procedure.
    """
    dept = None
    for b in branches:
        dept = (F.when if dept is None else dept.when)(F.col("org") == b.org, F.lit(b.department))
    code = None
    for b in branches:
        code = (F.when if code is None else code.when)(F.col("org") == b.org, F.lit(b.code))
    counts = (
        or_extract.where(F.col("org").isin(*[b.org for b in branches]))
        .select(dept.alias("dept_id"), code.alias("code"), "date")
        .groupBy("dept_id", "date", "code")
        .agg(F.count(F.lit(1)).alias("volume"))
    )
    return stamped(counts, stamp, F.col("dept_id"), F.col("date"), F.col("code"), 1, F.col("date"))


# --- first site ---------------------------------------------------------------


def modality_identified(lines: DataFrame, modality_map: DataFrame, pat_map: DataFrame) -> DataFrame:
    """Charges with modality, care setting and the composite identifier.

    A resource listed twice in the modality map doubles its charges; a null
    resource matches a null map key.
    """
    with_modality = lookup_join(
        lines, modality_map.select("resource", "modality"), [("resource", "resource")]
    )
    with_setting = lookup_join(
        with_modality, pat_map.select("code", "ip_or_op"), [("pat_type", "code")]
    )
    return with_setting.withColumn(
        "identifier", composite_identifier("org", "modality", "ip_or_op")
    )


def modality_enriched(
    lines: DataFrame, modality_map: DataFrame, pat_map: DataFrame, report_map: DataFrame
) -> DataFrame:
    """Charges with modality, care setting, identifier, department and upload date."""
    identified = modality_identified(lines, modality_map, pat_map)
    departed = lookup_join(
        identified, report_map.select("identifier", "dep_id"), [("identifier", "identifier")]
    )
    return departed.withColumn("start_date", upload_date("date"))


def modality_count_rows(enriched: DataFrame, feed: ModalityFeed = SITE_RM) -> DataFrame:
    """Counts per department, day and bare charge code."""
    counts = enriched.groupBy("dep_id", "start_date", "charge_code").agg(volume_of(enriched))
    return stamped(
        counts, feed.stamp, F.col("dep_id"), F.col("start_date"), F.col("charge_code"), 0,
        F.col("start_date"),
    )


def modality_volumes(
    enriched: DataFrame, or_extract: DataFrame, feed: ModalityFeed = SITE_RM
) -> DataFrame:
    """The first site's count rows, then its operating-room rows (never merged)."""
    return modality_count_rows(enriched, feed).unionByName(
        operating_room_volumes(or_extract, (feed.operating_room,), feed.stamp)
    )


# --- second site --------------------------------------------------------------


def distinct_cdm(cdm_master: DataFrame) -> DataFrame:
    """The charge master's distinct rows over the four columns the joins use.

    Deduplicating on the four columns (not on the key) keeps a code with two
    descriptions twice, which doubles its charges, as in the published counts.
    """
    return cdm_master.select(*CDM_JOIN_COLUMNS).distinct()


def cdm_enriched(
    lines: DataFrame,
    cdm_master: DataFrame,
    pat_map: DataFrame,
    dept_map: DataFrame,
    report_map: DataFrame,
    feed: CdmFeed = SITE_QN,
) -> DataFrame:
    """Charges translated through the charge master, with department and setting.

    Charges whose code has no master row with a billing code are dropped; a
    code with two distinct master rows, or a department listed twice in the
    department map, yields two rows.
    """
    identified = cdm_identified(lines, cdm_master, pat_map, dept_map, feed)
    departed = lookup_join(
        identified, report_map.select("identifier", "dep_id"), [("identifier", "identifier")]
    )
    return departed.withColumn("start_date", upload_date("date"))


def cdm_identified(
    lines: DataFrame, cdm_master: DataFrame, pat_map: DataFrame, dept_map: DataFrame,
    feed: CdmFeed = SITE_QN,
) -> DataFrame:
    """Charges with billing code, suffix, setting, department and identifier."""
    base = lines.withColumn(
        "suffix", modifier_suffix(MODIFIER_COLUMNS, feed.allowed_modifiers)
    )
    billable = distinct_cdm(cdm_master).where(F.col("general_cpt4_code").isNotNull())
    translated = lookup_join(base, billable, [("charge_code", "charge_code")], how="inner")
    with_setting = lookup_join(
        translated, pat_map.select("code", "ip_or_op"), [("pat_type", "code")]
    )
    with_dept = lookup_join(
        with_setting, dept_map.select("dept", "dept_name"), [("department_code", "dept")]
    )
    return with_dept.select(
        "*",
        composite_identifier("org", "department_code", "ip_or_op").alias("identifier"),
        F.concat(F.col("general_cpt4_code"), F.col("suffix")).alias("code"),
    )


def cdm_count_rows(enriched: DataFrame, feed: CdmFeed = SITE_QN) -> DataFrame:
    """Counts per department, day and billing code with its allowed modifiers."""
    counts = enriched.groupBy("dep_id", "start_date", "code").agg(volume_of(enriched))
    return stamped(
        counts, feed.stamp, F.col("dep_id"), F.col("start_date"), F.col("code"), 0,
        F.col("start_date"),
    )


def cdm_volumes(enriched: DataFrame, or_extract: DataFrame, feed: CdmFeed = SITE_QN) -> DataFrame:
    """The second site's count rows, then its operating-room rows."""
    return cdm_count_rows(enriched, feed).unionByName(
        operating_room_volumes(or_extract, (feed.operating_room,), feed.stamp)
    )
