"""Upload files: the lines of each layout and one named, ordered text file.

Three layouts exist:

* ``plain``: no header, text quoted with backslash-escaped inner quotes;
  count rows ordered by department, date and code, then operating-room rows.
* ``header``: a quoted header line, then rows ordered by the raw date text
  they were counted under and code; inner quotes doubled.
* ``numbered``: like ``header`` with an empty first header name and a quoted
  running number leading every row.

Text is quoted, the volume is bare digits and a missing value is the bare
letters NA.  Lines are numbered in a distributed way, written in parallel as
ranges of the file, and joined by the file system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.functions.dates import day_label, strict_upload_date
from chargevol.functions.text import quoted
from chargevol.layouts import UPLOAD_COLUMNS
from chargevol.plans import sql_fragments as sql
from chargevol.plans.feed_reports import direct_rows, prefixed_rows
from chargevol.operators.numbering import numbered_rows, with_row_ids
from chargevol.session import HadoopFiles, stage, staged
from chargevol.sources.tables import Tables

# Header names of the mobile-van and nuclear-medicine upload files, in column order.
UPLOAD_HEADER = ("Facility", "Site", "DeptID", "Date", "Date2", "CPT4", "volume", "Budget")


@dataclass(frozen=True)
class Layout:
    name: str
    escape: str
    header: tuple[str, ...] | None
    numbered: bool
    order: tuple[str, ...]


PLAIN = Layout("plain", "\\", None, False, ("part", "dept_id", "sort_date", "code"))
HEADER = Layout("header", '"', UPLOAD_HEADER, False, ("part", "sort_date", "code"))
NUMBERED = Layout("numbered", '"', ("",) + UPLOAD_HEADER, True, ("part", "sort_date", "code"))
LAYOUTS = {layout.name: layout for layout in (PLAIN, HEADER, NUMBERED)}


def row_text(escape: str):
    """The eight upload fields of a row joined with commas."""
    fields = [
        F.coalesce(F.col(c).cast("string"), F.lit("NA")) if c == "volume" else quoted(c, escape)
        for c in UPLOAD_COLUMNS
    ]
    return F.concat_ws(",", *fields)


def upload_lines(rows: DataFrame, layout: Layout) -> DataFrame:
    """``(line_no, line)`` of an upload file, header included, numbered from 1."""
    return _laid_out(stage(_in_order(rows, layout), "numbered"), layout)


def write_upload(rows: DataFrame, layout: Layout, target: str, line_sep: str = "\n") -> str:
    """Write rows as the upload file ``target``; nothing else stays behind.

    Only a layout with running numbers needs its rows stored in order first, to be counted.
    """
    if not layout.numbered:
        lines = rows.orderBy(*_order(layout)).select(row_text(layout.escape).alias("line"))
        return _write_in_order(lines, target, line_sep, _header_line(layout))
    with staged(_in_order(rows, layout), "numbered") as ordered:
        return write_lines_file(_laid_out(ordered, layout), target, line_sep)


def _in_order(rows: DataFrame, layout: Layout) -> DataFrame:
    return with_row_ids(rows, _order(layout))


def _order(layout: Layout) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in layout.order]


def _header_line(layout: Layout) -> str | None:
    return None if layout.header is None else ",".join(quoted_literal(h, layout.escape) for h in layout.header)


def _laid_out(ordered: DataFrame, layout: Layout) -> DataFrame:
    spark = ordered.sparkSession
    offset = 1 if layout.header is not None else 0
    body = numbered_rows(ordered, name="n")
    text = row_text(layout.escape)
    if layout.numbered:
        text = F.concat(F.lit('"'), F.col("n").cast("string"), F.lit('",'), text)
    lines = body.select((F.col("n") + F.lit(offset)).alias("line_no"), text.alias("line"))
    if layout.header is not None:
        lines = spark.createDataFrame([(1, _header_line(layout))], "line_no long, line string").unionByName(lines)
    return lines


def quoted_literal(value: str, escape: str) -> str:
    return '"' + value.replace('"', escape + '"') + '"'


def write_lines_file(lines: DataFrame, target: str, line_sep: str = "\n") -> str:
    """Write ``(line_no, line)`` rows as one text file named ``target``, in order."""
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
    return _write_in_order(ordered, target, line_sep)


def _write_in_order(lines: DataFrame, target: str, line_sep: str, header: str | None = None) -> str:
    """Write sorted lines as one text file named ``target``, after a header line if one is given.

    Ranges of lines are written in parallel to a staging folder beside the target.  The file
    system then joins them, and the result is renamed over the target, so a rerun rewrites the same file.
    """
    spark: SparkSession = lines.sparkSession
    files = HadoopFiles(spark)
    folder, _, name = target.rstrip("/").rpartition("/")
    staging = f"{folder}/_staging-{name}-{spark.sparkContext.applicationId}"

    def written(part: DataFrame, at: str) -> list[str]:
        part.write.mode("overwrite").option("lineSep", line_sep).text(at)
        # Part files are numbered in the order of their ranges.
        names = [n for n in files.list_names(at) if n.startswith("part-")]
        return [f"{at}/{n}" for n in sorted(names, key=lambda n: int(n.split("-")[1]))]

    parts = written(lines, f"{staging}/lines")
    if header is not None:
        parts = written(spark.createDataFrame([(header,)], "line string").coalesce(1), f"{staging}/header") + parts
    if parts:
        files.join(parts, target)
    else:
        files.create_empty(target)
    files.remove_own(staging)
    return target


def date_bounds(rows: DataFrame) -> DataFrame:
    """First and last valid MM/DD/YYYY start date, invalid count and range label."""
    day = strict_upload_date("start_date")
    bounds = rows.agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_if(day.isNull()).cast("long").alias("invalid_dates"),
    )
    return bounds.withColumn(
        "range_label",
        F.concat(day_label("first_date"), F.lit(" to "), day_label("last_date")),
    )


def upload_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date range of the mobile-van and nuclear-medicine uploads, per feed.

    The bounds, the count of start dates that are not real MM/DD/YYYY days
    and the ``DDMONYYYY to DDMONYYYY`` label their file names carry.
    """
    t = Tables(spark, tables_dir)
    direct = date_bounds(direct_rows(t)).select(F.lit("mobile_van").alias("feed"), "*")
    prefixed = date_bounds(prefixed_rows(t)).select(F.lit("nuclear_medicine").alias("feed"), "*")
    return direct.unionByName(prefixed)


def _range_sql(feed: str, rows_sql: str) -> str:
    day = sql.strict_mdy("start_date")
    label = (
        "strftime({d}, '%d') || upper(strftime({d}, '%b')) || strftime({d}, '%Y')"
    )
    first, last = f"min({day})", f"max({day})"
    return (
        f"SELECT '{feed}' AS feed, {first} AS first_date, {last} AS last_date, "
        f"CAST(count(*) FILTER (WHERE {day} IS NULL) AS BIGINT) AS invalid_dates, "
        f"{label.format(d=first)} || ' to ' || {label.format(d=last)} AS range_label "
        f"FROM ({rows_sql})"
    )


# Reference SQL for the upload date ranges, stated independently of the plans.
UPLOAD_FILE_NAMES_SQL = sql.ALL_FEEDS_CTES + (
    _range_sql("mobile_van", sql.DIRECT_ROWS)
    + "\nUNION ALL\n"
    + _range_sql("nuclear_medicine", sql.PREFIXED_ROWS)
)
