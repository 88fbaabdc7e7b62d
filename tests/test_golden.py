"""The hand-checked batch: every feed, the upload layouts and the date range."""

from __future__ import annotations

import pytest

from chargevol.operators.charges import charge_lines
from chargevol.plans import feeds
from chargevol.plans.export import HEADER, NUMBERED, PLAIN, date_bounds, upload_lines
from chargevol.sources.tables import Tables
from tests.golden import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(spark, str(tmp_path_factory.mktemp("golden"))))


def ordered(rows):
    """(dept_id, start_date, code, volume) in upload order, nulls last."""
    df = rows.orderBy(
        "part", *[rows[c].asc_nulls_last() for c in ("dept_id", "sort_date", "code")]
    )
    return [(r.dept_id, r.start_date, r.code, r.volume) for r in df.collect()]


def test_direct_feed(tables):
    got = ordered(feeds.direct_volumes(charge_lines(tables.charge_detail)))
    assert got == [
        ("MSHRIS21009", "12/31/2021", "10026", 3),
        ("MSHRIS21009", "12/31/2021", "20026", 1),
        ("MSHRIS21009", "01/02/2022", "100", 1),
        ("MSHRIS21009", "01/02/2022", "100TCtc5950", 1),
        ("MSHRIS21009", "01/02/2022", "200", 1),
        ("MSHRIS21009", "01/02/2022", "300NA", 1),
        ("MSHRIS21009", "01/02/2022", "999NA", 1),
        ("MSHRIS21009", "01/02/2022", "100", 1),
    ]


def test_prefixed_feed(tables):
    lines = feeds.nuclear_lines(charge_lines(tables.charge_detail))
    got = ordered(feeds.prefixed_volumes(lines, tables.cdm_prefixed))
    assert got == [
        ("MSHRIS21011", "12/31/2021", "7830026", 3),
        ("MSHRIS21011", "12/31/2021", "7845226", 2),
        ("MSHRIS21011", "01/02/2022", "NA", 1),
        ("MSHRIS21011", "01/02/2022", "78300", 1),
    ]


def test_modality_feed(tables):
    enriched = feeds.modality_enriched(
        charge_lines(tables.charge_detail), tables.modality_map, tables.pat_map,
        tables.report_map_modality,
    )
    got = ordered(feeds.modality_volumes(enriched, tables.or_diagnostic))
    assert got == [
        ("D1", "01/02/2022", "100", 2),
        ("D1", "12/31/2021", "100", 3),
        ("D1", "12/31/2021", "200", 1),
        ("D2", "01/02/2022", "100", 1),
        ("D2", "01/02/2022", "200", 1),
        (None, "01/02/2022", "300", 1),
        (None, "01/02/2022", "999", 1),
        ("MSHRIS21008OR", "01/02/2022", "71045", 2),
    ]


def test_cdm_feed(tables):
    enriched = feeds.cdm_enriched(
        charge_lines(tables.charge_detail), tables.cdm_master, tables.pat_map, tables.dept_map,
        tables.report_map_cdm,
    )
    got = ordered(feeds.cdm_volumes(enriched, tables.or_diagnostic))
    assert got == [
        ("E1", "01/02/2022", "70450", 2),
        ("E1", "12/31/2021", "7045026", 3),
        ("E2", "12/31/2021", "7055126", 2),
        ("E3", "01/02/2022", "70450tc50", 1),
        (None, "01/02/2022", "70551", 2),
        ("MSQRIS21008OR", "2022-01-03", "71045", 1),
    ]


def lines_of(rows, layout):
    return [r.line for r in upload_lines(rows, layout).orderBy("line_no").collect()]


def test_plain_layout(tables):
    enriched = feeds.modality_enriched(
        charge_lines(tables.charge_detail), tables.modality_map, tables.pat_map,
        tables.report_map_modality,
    )
    lines = lines_of(feeds.modality_volumes(enriched, tables.or_diagnostic), PLAIN)
    assert lines[5] == '"729805","NY0014",NA,"01/02/2022","01/02/2022","300",1,"0"'
    assert lines[-1] == '"729805","NY0014","MSHRIS21008OR","01/02/2022","01/02/2022","71045",2,"0"'


def test_header_layout(tables):
    lines = lines_of(feeds.direct_volumes(charge_lines(tables.charge_detail)), HEADER)
    assert lines[0] == '"Facility","Site","DeptID","Date","Date2","CPT4","volume","Budget"'
    assert lines[1] == '"729805","NY0014","MSHRIS21009","12/31/2021","12/31/2021","10026",3,"0"'
    assert len(lines) == 9


def test_numbered_layout(tables):
    rows = feeds.prefixed_volumes(
        feeds.nuclear_lines(charge_lines(tables.charge_detail)), tables.cdm_prefixed
    )
    lines = lines_of(rows, NUMBERED)
    assert lines[0] == '"","Facility","Site","DeptID","Date","Date2","CPT4","volume","Budget"'
    assert lines[1] == '"1","729805","NY0014","MSHRIS21011","12/31/2021","12/31/2021","7830026",3,"0"'
    assert lines[-1].startswith('"4",')


def test_date_range_label_uses_each_dates_own_month(tables):
    bounds = date_bounds(feeds.direct_volumes(charge_lines(tables.charge_detail))).first()
    assert bounds["range_label"] == "31DEC2021 to 02JAN2022"
    assert bounds["invalid_dates"] == 0
