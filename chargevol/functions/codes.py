"""Billing code expressions: modifier allow-list, code concatenation, keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargevol.functions.text import na_text

# Modifiers the second site keeps on a billing code; the list is case-sensitive,
# so "TC" is dropped while "tc" is kept.
ALLOWED_MODIFIERS = ("26", "50", "53", "tc")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kept_modifier(c: Column | str, allowed: Sequence[str] = ALLOWED_MODIFIERS) -> Column:
    """The modifier when it is on the allow-list, else "" (also for null)."""
    col = _col(c)
    return F.when(col.isin(*allowed), col).otherwise(F.lit(""))


def modifier_suffix(mods: Sequence[Column | str], allowed: Sequence[str] = ALLOWED_MODIFIERS) -> Column:
    """Allowed modifiers joined in slot order; repeats stay ("2626")."""
    return F.concat(*[kept_modifier(m, allowed) for m in mods])


def joined_code(code: Column | str, mods: Sequence[Column | str]) -> Column:
    """A code followed by every modifier unfiltered, a null part spelled NA."""
    return F.concat(*[na_text(_col(p)) for p in (code, *mods)])


def prefixed_key(prefix: str, code: Column | str) -> Column:
    """The charge-master key: a fixed prefix directly before the charge code."""
    return F.concat(F.lit(prefix), _col(code))


def composite_identifier(*parts: Column | str) -> Column:
    """Parts joined with "-", a null part spelled NA (e.g. RM-NA-NA)."""
    return F.concat_ws("-", *[na_text(_col(p)) for p in parts])
