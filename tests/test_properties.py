"""Properties of the charge reshaping and lookups, over generated extracts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargevol.layouts import CHARGE_COLUMNS, CHARGE_SCHEMA
from chargevol.operators.charges import charge_lines
from chargevol.operators.lookups import lookup_join
from chargevol.plans import feeds

# Generated cell values: codes, padding, tabs, CR, empty and missing values.
CELL = st.sampled_from(["001", " 001", "002\t", "003\r", "", "  ", None, "TC", "tc", "26"])
ROW = st.tuples(*[CELL] * len(CHARGE_COLUMNS))


def filled(rows):
    ws = " \t\r\n"
    return sum(1 for r in rows for v in r[9:17] if v is not None and v.strip(ws) != "")


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, max_size=30))
def test_direct_total_equals_filled_slots(spark, rows):
    df = spark.createDataFrame(rows, CHARGE_SCHEMA)
    total = feeds.direct_volumes(charge_lines(df)).agg(F.sum("volume")).first()[0] or 0
    assert total == filled(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, max_size=30), st.integers(min_value=1, max_value=5))
def test_counts_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, CHARGE_SCHEMA)
    a = sorted(map(tuple, feeds.direct_volumes(charge_lines(df)).collect()), key=str)
    b = sorted(map(tuple, feeds.direct_volumes(charge_lines(df.repartition(parts))).collect()), key=str)
    assert a == b


def test_unique_key_lookup_keeps_rows_and_duplicates_multiply(spark):
    fact = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    unique = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    doubled = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    assert lookup_join(fact, unique, [("k", "k")]).count() == 4
    assert lookup_join(fact, unique, [("k", "k")]).where("v = 2").count() == 1
    assert lookup_join(fact, doubled, [("k", "k")]).count() == 6
