"""Cleaning and reshaping of the wide charge extract.

A row of the extract holds up to eight charges (the slots) that share the
row's patient, exam, date and four modifiers.  Counting works on the long
form: one row per filled slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.functions.text import quote_name, trim_sql
from chargevol.layouts import CHARGE_COLUMNS, MODIFIER_COLUMNS, SHARED_COLUMNS, SLOT_COLUMNS

LINE_COLUMNS = SHARED_COLUMNS + ("slot", "charge_code") + MODIFIER_COLUMNS


def trim_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim outer space, tab, CR and LF from the given columns (default: all).

    The projection is stated as one SQL select list, so building it costs one
    parse however wide the row is.
    """
    names = df.columns
    targets = set(names if columns is None else columns)
    return df.selectExpr(
        *[f"{trim_sql(c)} AS {quote_name(c)}" if c in targets else quote_name(c) for c in names]
    )


def trimmed_extract(extract: DataFrame) -> DataFrame:
    """The 21 extract columns, each trimmed."""
    return trim_columns(extract.select(*CHARGE_COLUMNS))


def unpivot_charges(trimmed: DataFrame, slots: Sequence[str] = SLOT_COLUMNS) -> DataFrame:
    """One row per filled charge slot.

    The slot columns become ``slot`` (their 1-based position) and
    ``charge_code``; every other column repeats.  A slot is filled when its
    value is neither null nor "".  A code in two slots counts twice.
    """
    ids = [c for c in trimmed.columns if c not in slots]
    numbered = trimmed.selectExpr(
        *[quote_name(c) for c in ids],
        *[f"{quote_name(s)} AS `{i}`" for i, s in enumerate(slots, start=1)],
    )
    long = numbered.unpivot(ids, [str(i) for i in range(1, len(slots) + 1)], "slot", "charge_code")
    return long.where("charge_code <> ''").selectExpr(
        *[quote_name(c) for c in ids], "CAST(slot AS INT) AS slot", "charge_code"
    )


def charge_lines(extract: DataFrame) -> DataFrame:
    """The long charge table of an extract: trim, unpivot, drop blank slots."""
    return unpivot_charges(trimmed_extract(extract)).select(*LINE_COLUMNS)


def exclude_rows(trimmed: DataFrame, location: str = "PP", visit: str = "86") -> DataFrame:
    """Drop rows whose location or visit is the excluded value, or missing.

    The comparison is exact text on trimmed values: "pp" and "086" are kept.
    """
    return trimmed.where((F.col("location") != location) & (F.col("visit") != visit))
