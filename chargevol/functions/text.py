"""Text cleaning expressions.

The extracts distinguish three values that plain Spark tends to merge: the
empty field "", the missing value (the CSV token NA) and the text "NA" that a
missing value turns into when it is pasted into a code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed by trimming: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"


# The same set as a SQL expression, independent of string-literal escaping settings.
WHITESPACE_SQL = "concat(' ', char(9), char(13), char(10))"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_sql(name: str) -> str:
    """SQL text of :func:`trim_ws` over a column, for whole-row projections."""
    return f"btrim({quote_name(name)}, {WHITESPACE_SQL})"


def blank_to_null_sql(name: str) -> str:
    """SQL text of :func:`blank_to_null` over a column."""
    return f"nullif({trim_sql(name)}, '')"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing space, tab, CR and LF; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def na_text(c: Column | str) -> Column:
    """A missing value written as the letters NA, as pasting text does."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("NA"))


def blank_to_null(c: Column | str) -> Column:
    """A spreadsheet cell as a workbook reader gives it: trimmed, blank as null."""
    return F.nullif(trim_ws(c), F.lit(""))


def csv_token(c: Column | str) -> Column:
    """Resolve a field read by Spark's CSV reader to the extract's meaning.

    Spark reads an empty field, quoted or not, as null and keeps the bare NA
    token as text.  In the extracts an empty field is "" and NA is missing.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.coalesce(col, F.lit("")), F.lit("NA"))


def quoted(c: Column | str, escape: str) -> Column:
    """A CSV text field: double quotes around it, inner quotes escaped.

    ``escape`` is the character written before an inner double quote: a
    backslash or a second double quote.  A null becomes the bare letters NA.
    """
    col = F.col(c) if isinstance(c, str) else c
    body = F.replace(col, F.lit('"'), F.lit(escape + '"'))
    return F.coalesce(F.concat(F.lit('"'), body, F.lit('"')), F.lit("NA"))
