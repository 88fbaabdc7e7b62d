"""Upload lines, line numbering and the single named file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chargevol.layouts import UPLOAD_SCHEMA
from chargevol.operators.numbering import with_line_numbers
from chargevol.plans.export import HEADER, PLAIN, upload_lines, write_lines_file


def rows(spark, data):
    df = spark.createDataFrame(data, UPLOAD_SCHEMA)
    return df.withColumns({"part": F.lit(0), "sort_date": F.col("start_date")})


def test_line_numbers_match_a_brute_force_sort(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v")
    ).repartition(13)
    numbered = with_line_numbers(df, ["k"]).collect()
    got = sorted((r.line_no, r.k) for r in numbered)
    assert got == [(i + 1, i) for i in range(5000)]


def test_inner_quotes_escape_per_layout(spark):
    data = [("729805", "NY0014", 'D"1', "01/02/2026", "01/02/2026", "7", 1, "0")]
    plain = upload_lines(rows(spark, data), PLAIN).collect()[0].line
    header = upload_lines(rows(spark, data), HEADER).orderBy("line_no").collect()[1].line
    assert '"D\\"1"' in plain
    assert '"D""1"' in header


def test_nulls_sort_last_and_print_as_na(spark):
    data = [
        ("729805", "NY0014", None, "01/01/2026", "01/01/2026", "1", 2, "0"),
        ("729805", "NY0014", "A", "01/01/2026", "01/01/2026", "1", 1, "0"),
    ]
    lines = [r.line for r in upload_lines(rows(spark, data), PLAIN).orderBy("line_no").collect()]
    assert lines[0].startswith('"729805","NY0014","A"')
    assert lines[1] == '"729805","NY0014",NA,"01/01/2026","01/01/2026","1",2,"0"'


def test_file_is_written_in_order_and_rewritten(spark, work_dir):
    target = os.path.join(work_dir, "upload.csv")
    lines = spark.range(1, 2001).select(
        F.col("id").alias("line_no"), F.concat(F.lit("line "), F.col("id")).alias("line")
    ).repartition(7)
    for _ in range(2):
        write_lines_file(lines, target)
    with open(target) as fh:
        text = fh.read().splitlines()
    assert text == [f"line {i}" for i in range(1, 2001)]
    assert sorted(os.listdir(work_dir)) in (["upload.csv"], [".upload.csv.crc", "upload.csv"])


def test_ranges_written_in_parallel_make_one_ordered_file(spark, work_dir):
    lines = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("line_no"), F.lit("x").alias("line"))
    lines = lines.withColumn("line", F.concat("line", F.col("line_no").cast("string"))).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_lines_file(lines, f"{work_dir}/out.csv", "\r\n")
        write_lines_file(lines, f"{work_dir}/out.csv", "\r\n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    with open(f"{work_dir}/out.csv", newline="") as file:
        assert file.read() == "".join(f"x{i}\r\n" for i in range(20_000))
    assert [n for n in os.listdir(work_dir) if not n.startswith(".")] == ["out.csv"]


def test_files_without_running_numbers_are_sorted_only_once(spark, work_dir, monkeypatch):
    from chargevol.layouts import UPLOAD_COLUMNS
    from chargevol.plans import export

    def refuse(*_):
        raise AssertionError("rows were stored to be numbered")

    monkeypatch.setattr(export, "staged", refuse)
    text = {c: f"'{c}'" for c in UPLOAD_COLUMNS} | {"volume": "1", "code": "lpad(id, 4, '0')"}
    rows = spark.range(300, 0, -1, 4).selectExpr(*[f"{v} AS {c}" for c, v in text.items()], "0 AS part", "'d' AS sort_date")
    path = export.write_upload(rows, export.HEADER, f"{work_dir}/up/file.csv")
    with open(path) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith('"Facility"')
    assert [line.split(",")[5] for line in lines[1:]] == [f'"{i:04}"' for i in range(1, 301)]
