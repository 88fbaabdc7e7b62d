"""Date expressions.

Service dates travel as text.  The upload date is sliced out of the text
without validation, so malformed dates stay visible instead of being merged
or dropped; parsing is used only where a real calendar day is required.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargevol.functions.text import na_text

# English month abbreviations, January to December, as used in batch labels.
MONTH_ABBREVIATIONS = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upload_date(c: Column | str) -> Column:
    """MM/DD/YYYY sliced from characters 6-7, 9-10 and 1-4 of a YYYY-MM-DD text.

    Characters past the end of the text are empty, so "" gives "//"; a null
    date gives "NA/NA/NA".
    """
    d = _col(c)
    return F.concat_ws(
        "/",
        *[na_text(F.substring(d, pos, length)) for pos, length in ((6, 2), (9, 2), (1, 4))],
    )


def strict_upload_date(c: Column | str) -> Column:
    """A real calendar date from text in the exact form MM/DD/YYYY, else null."""
    d = _col(c)
    return F.when(
        d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(d, "MM/dd/yyyy")
    )


def iso_day(c: Column | str) -> Column:
    """A real calendar date from text in the exact form YYYY-MM-DD, else null."""
    d = _col(c)
    return F.when(
        d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd")
    )


def first_ten(c: Column | str) -> Column:
    """The first ten characters of a date text: its day part when well formed."""
    return F.substring(_col(c), 1, 10)


def day_label(c: Column | str) -> Column:
    """DDMONYYYY of a date, month in upper-case English (e.g. 02JAN2026)."""
    d = _col(c)
    month = F.element_at(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d)
    )
    return F.concat(F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), month,
                    F.lpad(F.year(d).cast("string"), 4, "0"))


def month_start_of_label(c: Column | str) -> Column:
    """First day of the month a label such as OCT2025 names, else null."""
    label = _col(c)
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.substring(label, 1, 3)
    )
    year = F.substring(label, 4, 4)
    return F.when(
        label.rlike(r"^[A-Z]{3}[0-9]{4}$") & (month > 0),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )
