"""Values that plain Spark would treat differently from the published figures."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from chargevol.functions.codes import composite_identifier, joined_code, kept_modifier, modifier_suffix
from chargevol.functions.dates import day_label, month_start_of_label, strict_upload_date, upload_date
from chargevol.functions.text import blank_to_null, trim_ws
from chargevol.layouts import CHARGE_COLUMNS, CHARGE_SCHEMA, UPLOAD_SCHEMA
from chargevol.operators.charges import exclude_rows, trimmed_extract
from chargevol.operators.lookups import lookup_join
from chargevol.plans.export import date_bounds
from chargevol.plans.feeds import distinct_cdm


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


def test_trim_removes_space_tab_cr_lf_only(spark):
    assert one(spark, trim_ws, " \t a b\r\n") == "a b"
    assert one(spark, trim_ws, " x ") == " x "
    assert one(spark, trim_ws, None) is None
    assert one(spark, blank_to_null, " \t ") is None


def test_missing_parts_are_spelled_na(spark):
    df = spark.createDataFrame([("RM", None, None)], "a string, b string, c string")
    assert df.select(composite_identifier("a", "b", "c")).first()[0] == "RM-NA-NA"
    df = spark.createDataFrame([("300", None, "", "", "")], "c string, m1 string, m2 string, m3 string, m4 string")
    assert df.select(joined_code("c", ["m1", "m2", "m3", "m4"])).first()[0] == "300NA"


def test_allow_list_is_case_sensitive(spark):
    df = spark.createDataFrame([("TC", "tc", "26", None)], "a string, b string, c string, d string")
    assert df.select(modifier_suffix(["a", "b", "c", "d"])).first()[0] == "tc26"
    assert one(spark, kept_modifier, "TC") == ""


@pytest.mark.parametrize(
    "text, expected",
    [("2022-01-02", "01/02/2022"), ("2022-01-02 08:30", "01/02/2022"), ("", "//"),
     (None, "NA/NA/NA"), ("01/02/2022", "/2/22/01/0"), ("2022", "//2022")],
)
def test_upload_date_is_sliced_not_parsed(spark, text, expected):
    assert one(spark, upload_date, text) == expected


def test_strict_dates_and_labels(spark):
    assert one(spark, strict_upload_date, "02/30/2026") is None
    assert one(spark, strict_upload_date, "2/3/2026") is None
    assert one(spark, strict_upload_date, "12/31/2025") == datetime.date(2025, 12, 31)
    assert one(spark, day_label, datetime.date(2026, 1, 2), "date") == "02JAN2026"
    assert one(spark, month_start_of_label, "OCT2025") == datetime.date(2025, 10, 1)
    assert one(spark, month_start_of_label, "Oct2025") is None
    assert one(spark, month_start_of_label, "XYZ2025") is None


def test_exclusions_compare_trimmed_text_and_drop_missing(spark):
    def row(location, visit):
        values = ["x"] * len(CHARGE_COLUMNS)
        values[7], values[8] = location, visit
        return tuple(values)

    rows = [row("MAIN", "01"), row("pp", "01"), row("MAIN", "086"), row("MAIN", " 86"),
            row("PP", "01"), row(None, "01"), row("MAIN", None), row("", "01")]
    kept = exclude_rows(trimmed_extract(spark.createDataFrame(rows, CHARGE_SCHEMA)))
    assert sorted((r.location, r.visit) for r in kept.collect()) == sorted(
        [("MAIN", "01"), ("pp", "01"), ("MAIN", "086"), ("", "01")]
    )


def test_null_keys_match_and_duplicates_multiply(spark):
    fact = spark.createDataFrame([(None,), ("a",)], "k string")
    lookup = spark.createDataFrame([(None, "n1"), (None, "n2"), ("a", "x")], "k string, v string")
    got = sorted(((r.k, r.v) for r in lookup_join(fact, lookup, [("k", "k")]).collect()), key=str)
    assert got == sorted([(None, "n1"), (None, "n2"), ("a", "x")], key=str)


def test_lookup_column_clash_is_refused(spark):
    fact = spark.createDataFrame([("a", "1")], "k string, v string")
    lookup = spark.createDataFrame([("a", "2")], "k string, v string")
    with pytest.raises(ValueError):
        lookup_join(fact, lookup, [("k", "k")])


def test_distinct_master_keeps_a_second_description(spark):
    cdm = spark.createDataFrame(
        [("100", "head", "10", "1"), ("100", "head", "10", "1"), ("100", "head 2", "10", "1")],
        "charge_code string, charge_desc string, department_code string, general_cpt4_code string",
    )
    assert distinct_cdm(cdm).count() == 2


def test_bounds_skip_invalid_dates_and_count_them(spark):
    rows = spark.createDataFrame(
        [("p", "s", "d", d, d, "c", 1, "0") for d in ("12/31/2025", "NA/NA/NA", "//", "01/02/2026")],
        UPLOAD_SCHEMA,
    )
    b = date_bounds(rows).first()
    assert b.invalid_dates == 2
    assert b.range_label == "31DEC2025 to 02JAN2026"
