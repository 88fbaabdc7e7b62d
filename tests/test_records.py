"""CSV files read by several tasks, though their quoted values hold line breaks."""

from __future__ import annotations

import csv
import random

import pytest

from chargevol.sources.extracts import read_text_csv

COLUMNS = ["a", "b", "c"]


@pytest.fixture
def small_blocks(spark):
    """Lets tasks read 800 bytes each, so that rows cross the ends of blocks."""
    settings = {"spark.sql.files.maxPartitionBytes": "800", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def written(path, rows, ends="\n"):
    with open(path, "w", newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=ends).writerows([COLUMNS, *rows])


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_rows_with_line_breaks_survive_splitting(spark, tmp_path, small_blocks, ends):
    # Made-up values of quotes, commas and line breaks, among them rows longer than several blocks.
    choice = random.Random(5)
    pieces = ["x", ",", '"', "\n", "\r\n", "\r", " ", "é", '","', "007"]
    rows = [[f"{file}-{i}", "".join(choice.choices(pieces, k=choice.choice([0, 3, 9]))), "z"] for file in range(3) for i in range(200)]
    rows[50][1], rows[51][1] = "long\n" * 400, "long" * 400
    for file in range(3):
        written(tmp_path / f"f{file}.csv", rows[200 * file:200 * file + 200], ends)
    read = read_text_csv(spark, str(tmp_path), COLUMNS, multi_line=False, line_sep=ends, file_name="source")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    found = sorted((r.a, r.b, r.c, r.source) for r in read.collect())
    assert found == sorted((a, b, c, f"f{a[0]}.csv") for a, b, c in rows)


def test_quotes_in_unquoted_values_need_no_joining(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n5" pipe,x,\n"q""r",y,NA\n')
    rows = read_text_csv(spark, str(tmp_path), COLUMNS, multi_line=False).collect()
    assert sorted(map(tuple, rows)) == [('5" pipe', "x", ""), ('q"r', "y", None)]


@pytest.mark.parametrize("text", ['a,b,x\n1,"2\n",3\n', 'a,b\n1,"2\n"\n', 'a,b,c\n1,"2\n"\n', 'a,b,c\n1,2,"3\n'])
def test_wrong_headers_widths_and_open_quotes_fail(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception):
        read_text_csv(spark, str(tmp_path), COLUMNS, multi_line=False).collect()
