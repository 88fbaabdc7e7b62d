"""Left lookups against small dimension tables.

Every lookup of the pipelines is a left outer equi-join in which a missing key
matches a missing lookup key, and a key listed twice in the lookup yields a
row per match (so duplicate keys multiply volumes, as they do in the
published figures).  The lookup side is broadcast when its rows and bytes are
proven few; beyond the bounds the join falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# Bytes that such a lookup's values may take together.
BROADCAST_BYTES_LIMIT = 128 << 20

# Size checks already made in this process, by the lookup's plan and its files.
_CHECKED: dict[tuple[int, int, int, int], bool] = {}


def _row_bytes(lookup: DataFrame) -> Column:
    """About the bytes of a row's values: eight for a number or date, the length of texts and nested ones."""
    total = F.lit(8 * len(lookup.columns))
    for field in lookup.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total += F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            total += F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return total


def bounded_broadcast(
    lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, bytes_limit: int = BROADCAST_BYTES_LIMIT
) -> DataFrame:
    """The lookup marked for broadcast when it holds at most ``row_limit`` rows and ``bytes_limit`` bytes.

    The size is checked explicitly rather than trusted to the
    optimizer's estimate, because lookups decoded from workbooks carry no
    size statistics.  The check reads at most ``row_limit + 1`` rows, so it
    stays cheap even for a lookup that turns out to be large, and it runs once
    per distinct lookup plan as long as the plan reads the same files.  Beyond the bounds the join is left
    to Spark's planner (a shuffle join, re-planned at run time by adaptive
    execution).
    """
    key = (lookup.semanticHash(), hash(tuple(lookup.inputFiles())), row_limit, bytes_limit)
    if key not in _CHECKED:
        size = lookup.limit(row_limit + 1).agg(F.count("*"), F.sum(_row_bytes(lookup))).first()
        _CHECKED[key] = size[0] <= row_limit and (size[1] or 0) <= bytes_limit
    return F.broadcast(lookup) if _CHECKED[key] else lookup


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``lookup`` to ``fact`` on ``(fact_column, lookup_column)`` pairs.

    Keys compare null-safely.  The lookup's key columns are dropped; its other
    columns are added and must not clash with the fact's columns.
    """
    keys = {lk for _, lk in on}
    added = [c for c in lookup.columns if c not in keys]
    clash = sorted(set(added) & set(fact.columns))
    if clash:
        raise ValueError(f"lookup columns clash with the fact's columns: {clash}")
    renamed = lookup.select(
        *[F.col(lk).alias(f"__key{i}") for i, (_, lk) in enumerate(on)], *added
    )
    right = bounded_broadcast(renamed, row_limit)
    cond = None
    for i, (fk, _) in enumerate(on):
        term = fact[fk].eqNullSafe(right[f"__key{i}"])
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, how)
    return joined.drop(*[f"__key{i}" for i in range(len(on))])


def natural_lookup(fact: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join on every column name the two tables share (a natural join)."""
    shared = [c for c in lookup.columns if c in fact.columns]
    if not shared:
        raise ValueError("natural lookup: the tables share no column name")
    return lookup_join(fact, lookup, [(c, c) for c in shared], how)
