"""Large CSV files read by several tasks, though quoted values may hold line breaks.

A file can only be split at line ends, and a line may begin inside a quoted value.  Whether it
does follows from the number of lines before it that hold an odd number of quotes: inside after
an odd number of them, outside after an even one.  Each task counts such lines in its own block of
the file, and the blocks' totals, one row for each block, give the number at which a block begins.

Lines that are rows by themselves are then parsed where they are.  Only the lines of
rows with line breaks are shuffled, to be joined row by row.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargevol.session import stage

# Holds the name of each row's file beside the columns of the file itself.
FILE_NAME = "_file_name"
LINES = "path string, file_name string, block long, line long, unpaired_before long, unpaired boolean, value string"
# Closed fields up to the end of a line.  A quote within an unquoted field is a character like others.
CLOSED_LINE = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+(?:,|$))++$'


def text_lines(spark: SparkSession, paths: str | Sequence[str], path_glob: str | None = None) -> DataFrame:
    """The lines of text files; only LF ends a line."""
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(list(paths) if not isinstance(paths, str) else paths)


def has_line_breaks(lines: DataFrame) -> bool:
    """Whether any line ends inside a quoted value; stops at the first one found."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where((quotes % 2 == 1) & ~F.col("value").rlike(CLOSED_LINE)).isEmpty()


def _numbered(header: Sequence[str], check_names: bool, ending: str) -> Callable[[Iterator], Iterator]:
    """Numbers the lines of each block and counts the unpaired ones before them; checks and drops headers."""
    wanted = [name.lower() for name in header]

    def check(line: str, path: str) -> None:
        names = next(csv.reader([line.removesuffix(ending)]), [])
        if len(names) != len(wanted) or check_names and [name.lower() for name in names] != wanted:
            raise ValueError(f"the header of {path} is {names}, not {list(header)}")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line, unpaired = None, 0, 0
        for batch in batches:
            paths, blocks = batch.column("path"), batch.column("block").to_numpy()
            # A task may read several blocks, one after the other; a batch is cut where they change.
            changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False) | (blocks[1:] != blocks[:-1])
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, key = batch.slice(start, end - start), (paths[start].as_py(), int(blocks[start]))
                if key != current:
                    current, line, unpaired = key, 0, 0
                    if key[1] == 0:
                        check(part.column("value")[0].as_py(), key[0])
                        part, line = part.slice(1), 1
                odd = pc.count_substring(part.column("value"), '"').to_numpy(zero_copy_only=False) % 2 == 1
                before = unpaired + np.cumsum(odd, dtype=np.int64) - odd
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("path"), part.column("file_name"), part.column("block"),
                        pa.array(np.arange(line, line + len(odd), dtype=np.int64)), pa.array(before), pa.array(odd),
                        part.column("value"),
                    ],
                    names=["path", "file_name", "block", "line", "unpaired_before", "unpaired", "value"],
                )
                line, unpaired = line + len(odd), unpaired + int(odd.sum())

    return number


def read_records(
    lines: DataFrame, header: Sequence[str], line_sep: str = "\n", mode: str = "FAILFAST", check_names: bool = True
) -> DataFrame:
    """Parse the lines of CSV files (see :func:`text_lines`) as text columns, with the name of each row's file.

    Every file starts with ``header``; without ``check_names`` only its width is checked.  Quotes must be
    paired: one within an unquoted value shifts what follows it, and the read fails on rows of a wrong width.
    The lines are written once to the shared folder, so that later reads see the same blocks.
    """
    ending = line_sep.removesuffix("\n")
    source = lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), "value",
    )
    numbered = stage(source.mapInArrow(_numbered(header, check_names, ending), LINES), "csv-lines")
    in_order = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy("path", "block").agg(F.sum(F.col("unpaired").cast("long")).alias("n"))
        .select("path", "block", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("unpaired_earlier"))
    )
    counted = numbered.join(blocks, ["path", "block"]).withColumn("count", F.col("unpaired_earlier") + F.col("unpaired_before"))
    alone = (F.col("count") % 2 == 0) & ~F.col("unpaired")
    never_closed = F.raise_error(F.concat(F.lit("a quote is never closed in "), F.col("path")))
    # An opening line has an even count; the lines after it, to the closing one, have the next odd count.
    joined = (
        counted.where(~alone)
        .groupBy("path", "file_name", (F.col("count") - F.col("count") % 2).alias("row"))
        .agg(
            F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"),
            F.count_if("unpaired").alias("ends"),
        )
        .select("file_name", F.when(F.col("ends") == 2, F.array_join("lines.value", "\n")).otherwise(never_closed).alias("value"))
    )
    rows = counted.where(alone).select("file_name", "value").unionByName(joined)
    if ending:
        rows = rows.withColumn("value", F.regexp_replace("value", f"{ending}$", ""))
    options = {"quote": '"', "escape": '"', "mode": mode, "lineSep": "\n"}
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    parsed = rows.where(F.col("value") != "").select("file_name", F.from_csv("value", schema, options).alias("row"))
    return parsed.select(*[F.col(f"row.c{i}").alias(name) for i, name in enumerate(header)], F.col("file_name").alias(FILE_NAME))
