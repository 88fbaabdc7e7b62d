"""Every table-folder query agrees with its reference SQL run on DuckDB."""

from __future__ import annotations

import pytest

from chargevol.plans import (
    analytics, audits, batch, corrections, export, feed_reports, history, patients, review, suggestions,
)
from tests.compare import assert_same_bag, duck

QUERIES = {
    "trim_charge_extract": (feed_reports.trim_charge_extract, feed_reports.TRIM_CHARGE_EXTRACT_SQL),
    "charge_lines": (feed_reports.charge_lines, feed_reports.CHARGE_LINES_SQL),
    "nuclear_exclusions": (feed_reports.nuclear_exclusions, feed_reports.NUCLEAR_EXCLUSIONS_SQL),
    "enrich_charges_modality": (
        feed_reports.enrich_charges_modality, feed_reports.ENRICH_CHARGES_MODALITY_SQL,
    ),
    "enrich_charges_cdm": (feed_reports.enrich_charges_cdm, feed_reports.ENRICH_CHARGES_CDM_SQL),
    "cdm_distinct": (feed_reports.cdm_distinct, feed_reports.CDM_DISTINCT_SQL),
    "volumes_direct": (feed_reports.volumes_direct, feed_reports.VOLUMES_DIRECT_SQL),
    "volumes_prefixed_cdm": (feed_reports.volumes_prefixed_cdm, feed_reports.VOLUMES_PREFIXED_CDM_SQL),
    "volumes_by_modality": (feed_reports.volumes_by_modality, feed_reports.VOLUMES_BY_MODALITY_SQL),
    "volumes_by_cdm": (feed_reports.volumes_by_cdm, feed_reports.VOLUMES_BY_CDM_SQL),
    "volumes_operating_room": (
        feed_reports.volumes_operating_room, feed_reports.VOLUMES_OPERATING_ROOM_SQL,
    ),
    "monthly_batch_all_feeds": (batch.monthly_batch_all_feeds, batch.MONTHLY_BATCH_ALL_FEEDS_SQL),
    "upload_file_names": (export.upload_file_names, export.UPLOAD_FILE_NAMES_SQL),
    "history_batch_summary": (history.history_batch_summary, history.HISTORY_BATCH_SUMMARY_SQL),
    "history_missing_days": (history.history_missing_days, history.HISTORY_MISSING_DAYS_SQL),
    "patient_visits": (patients.patient_visits, patients.PATIENT_VISITS_SQL),
    "identifier_suggestions": (suggestions.identifier_suggestions, suggestions.IDENTIFIER_SUGGESTIONS_SQL),
    "history_double_publishes": (
        history.history_double_publishes, history.HISTORY_DOUBLE_PUBLISHES_SQL,
    ),
    **{
        name: (getattr(audits, name), getattr(audits, name.upper() + "_SQL"))
        for name in (
            "pat_type_coverage", "resource_coverage", "unmapped_cdm_codes",
            "unmapped_prefixed_codes", "prefixed_code_translation", "cdm_key_fanout",
            "lookup_duplicate_keys", "unmapped_report_identifiers", "invalid_service_dates",
            "late_charges", "modifier_profile", "repeated_extract_rows", "or_exam_mix",
            "trim_changes", "allowed_modifier_suffix", "direct_billing_codes",
            "service_date_forms", "exam_charges", "possible_duplicate_charges",
        )
    },
    **{
        name: (getattr(corrections, name), getattr(corrections, name.upper() + "_SQL"))
        for name in ("corrected_charges", "correction_file_impact")
    },
    **{
        name: (getattr(review, name), getattr(review, name.upper() + "_SQL"))
        for name in ("charge_exceptions", "unmapped_pat_types", "unusual_volume_days")
    },
    **{
        name: (getattr(analytics, name), getattr(analytics, name.upper() + "_SQL"))
        for name in (
            "device_daily_exams", "or_room_daily_exams", "top_codes_by_department",
            "setting_mix", "department_monthly_rollup", "month_over_month_change",
            "late_volume_overlap", "feed_reconciliation", "feed_daily_reconciliation",
        )
    },
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, dataset):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), dataset)
    query, sql = QUERIES[name]
    assert_same_bag(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize(
    "name", ["volumes_direct", "volumes_prefixed_cdm", "volumes_by_modality", "volumes_by_cdm"]
)
def test_feeds_match_reference_sql_at_larger_scale(spark, sf01, name):
    query, sql = QUERIES[name]
    assert_same_bag(query(spark, sf01), duck(sf01), sql)
