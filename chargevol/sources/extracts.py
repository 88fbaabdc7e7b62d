"""All-text CSV extracts: charge detail, operating-room diagnostics, prefixed CDM.

The extracts are read with a declared all-text schema so leading zeros
survive and no type is guessed.  Spark checks the header of every file on the
executors (``enforceSchema=False``): a file whose header has a different
number of columns, or other names, fails the read before anything is
published.  Values may hold line breaks inside quotes: files are either parsed
whole (``multiLine``), one task each, or split and their rows put together again
(:mod:`chargevol.sources.records`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.functions.dates import MONTH_ABBREVIATIONS
from chargevol.functions.text import csv_token
from chargevol.layouts import CDM_CSV_COLUMNS, CHARGE_COLUMNS, OR_COLUMNS, text_schema
from chargevol.session import HadoopFiles
from chargevol.sources.records import FILE_NAME, has_line_breaks, read_records, text_lines
from chargevol.sources.workbooks import normalise_name

# Names of monthly extract files, and the label of rows without a valid date.
CHARGE_PREFIX = "CHARGES_"
PERIOD_NAMES = (f"{CHARGE_PREFIX}{{label}}.csv", "OR_{label}.csv")
UNDATED = "UNDATED"


def read_text_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    header: Sequence[str] | None = None,
    multi_line: bool = True,
    mode: str = "FAILFAST",
    path_glob: str | None = None,
    file_name: str | None = None,
    line_sep: str = "\n",
    check_names: bool = True,
) -> DataFrame:
    """Read CSV files with a header as all-text columns.

    ``header`` lists the names the files' header lines must carry (default:
    ``columns``); the result's columns are renamed to ``columns`` by position.
    An empty field becomes "" and the bare token NA becomes null.  With
    ``file_name`` set, a column of that name holds each row's file name.  Without
    ``multi_line``, several tasks read a large file, whose lines end with ``line_sep``.
    Without ``check_names``, only the number of columns is checked.
    """
    expected = list(header or columns)
    if len(expected) != len(columns):
        raise ValueError("header and columns differ in length")
    cols = [csv_token(F.col(f"`{h}`")).alias(c) for h, c in zip(expected, columns)]
    if not multi_line:
        lines = text_lines(spark, paths, path_glob)
        if has_line_breaks(lines):
            rows = read_records(lines, expected, line_sep, mode, check_names)
            return rows.select(*cols, *([F.col(FILE_NAME).alias(file_name)] if file_name else []))
    reader = (
        spark.read.schema(text_schema(expected))
        .option("header", True)
        .option("enforceSchema", not check_names)
        # Columns a query leaves out would otherwise escape the header and width checks.
        .option("columnPruning", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
    )
    if not multi_line:
        # A lone CR belongs to a value; only LF ends a line.
        reader = reader.option("lineSep", line_sep)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if file_name:
        cols.append(F.col("_metadata.file_name").alias(file_name))
    return raw.select(*cols)


def read_original_csv(
    spark: SparkSession, path: str, columns: Sequence[str], by_position: Sequence[str] = (), multi_line: bool = True
) -> DataFrame:
    """Read CSV files under the headers they were delivered with.

    Columns are found by name, whatever its case and spacing (``Pat Type`` is ``pat_type``), and those of
    ``by_position`` by their place in ``columns``.  Further columns are left out.  All files must have
    the same header; one with repeated or empty names can only be read by itself.  Lines may end with CR LF.
    """
    first = spark.read.option("quote", '"').option("escape", '"').csv(path).first()
    if first is None:
        raise ValueError(f"no header in {path}")
    names = [name or "" for name in first]
    found = [normalise_name(name) for name in names]
    places = {c: columns.index(c) if c in by_position else found.index(c) for c in columns if c in by_position or c in found}
    missing = [c for c in columns if places.get(c, len(names)) >= len(names)]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    numbered = [f"c{i}" for i in range(len(names))]
    unique = "" not in names and len({name.lower() for name in names}) == len(names)
    if not unique and len(spark.read.text(path).inputFiles()) > 1:
        raise ValueError(f"files of {path} can't be read together: their header repeats names")
    ends = spark.read.option("lineSep", "\n").text(path).first()[0]
    rows = read_text_csv(
        spark, path, numbered, names if unique else numbered, multi_line,
        line_sep="\r\n" if ends.endswith("\r") else "\n", check_names=unique,
    )
    return rows.select(*[F.col(numbered[places[c]]).alias(c) for c in columns])


def read_charge_extract(spark: SparkSession, paths, header=None, **options) -> DataFrame:
    """The 21-column charge extract; the charge slots are columns 10-17."""
    return read_text_csv(spark, paths, CHARGE_COLUMNS, header, **options)


def read_or_extract(spark: SparkSession, paths, header=None, **options) -> DataFrame:
    """The 9-column operating-room diagnostic extract, untrimmed."""
    return read_text_csv(spark, paths, OR_COLUMNS, header, **options)


def read_cdm_csv(spark: SparkSession, paths, header=None, **options) -> DataFrame:
    """The 3-column prefixed charge master, neither trimmed nor deduplicated."""
    return read_text_csv(spark, paths, CDM_CSV_COLUMNS, header, **options)


def is_month(label: str) -> bool:
    """Whether a period label names a month, such as JAN2026."""
    return label[:3] in MONTH_ABBREVIATIONS and re.fullmatch("[0-9]{4}", label[3:]) is not None


def period_file_name(pattern: str, label: str) -> str:
    """File name of one period's extract, e.g. CHARGES_JAN2026.csv for CHARGES_{label}.csv."""
    if label != UNDATED and not is_month(label):
        raise ValueError(f"not a period label: {label!r}")
    return pattern.replace("{label}", label)


def period_files(spark: SparkSession, folder: str, label: str, names: tuple[str, str] = PERIOD_NAMES) -> tuple[str, str]:
    """Paths of one period's charge extract and operating-room extract; both must be there.

    ``names`` are their names below ``folder``, with ``{label}`` for the period's label.
    """
    paths = tuple(f"{folder.rstrip('/')}/{period_file_name(name, label)}" for name in names)
    files = HadoopFiles(spark)
    missing = [path for path in paths if not files.exists(path)]
    if missing:
        raise FileNotFoundError(f"no extract for {label}: {', '.join(missing)}")
    return paths


def complete_periods(spark: SparkSession, folder: str, names: tuple[str, str] = PERIOD_NAMES) -> list[str]:
    """Labels of the months for which a folder holds both extracts."""
    files, labels = HadoopFiles(spark), []
    for name in names:
        below, _, pattern = f"{folder.rstrip('/')}/{name}".rpartition("/")
        start, end = pattern.split("{label}")
        there = files.list_names(below) if files.exists(below) else []
        labels.append({n[len(start):len(n) - len(end)] for n in there if n.startswith(start) and n.endswith(end)})
    return sorted(label for label in labels[0] & labels[1] if is_month(label))


def read_period_extract(
    spark: SparkSession, folder: str, label: str, prefix: str = CHARGE_PREFIX, header=None, **options
) -> DataFrame:
    """One period's charge extract from a folder of monthly files.

    Only the files whose name carries the label are listed and read; rows are
    not filtered by date.  ``period_label`` comes from the file name.
    """
    df = read_text_csv(
        spark, folder, CHARGE_COLUMNS, header, path_glob=period_file_name(f"{prefix}{{label}}.csv", label),
        file_name="source_file", **options,
    )
    pattern = "^" + re.escape(prefix) + r"(.*)\.csv$"
    return df.select(
        *CHARGE_COLUMNS, F.regexp_extract("source_file", pattern, 1).alias("period_label")
    )
