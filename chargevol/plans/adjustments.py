"""Adjusting a published batch to later corrections, by signed volumes.

A published batch stays as it was uploaded.  What corrected exams change is uploaded as a batch of its
own, whose volumes are added to the published ones.  Only corrected exams are counted: their charges
as published count negative, and those of their latest delivery positive.  All feeds are sums over
charges, so everything that stays the same cancels out, most of it before any lookup.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.functions.text import trim_ws
from chargevol.layouts import HISTORY_COLUMNS
from chargevol.operators.charges import charge_lines
from chargevol.plans.batch import FEEDS, charge_combos, feed_rows
from chargevol.plans.corrections import latest_deliveries
from chargevol.plans.feeds import WEIGHT
from chargevol.plans.history import publish_batch
from chargevol.plans.presets import BATCH_LABEL, DEFAULT_PRESETS, Presets
from chargevol.session import stage
from chargevol.sources.tables import Tables

SUFFIX = "-ADJ"


class WithoutOperatingRooms(Tables):
    """A batch's tables without operating-room rows, which corrections don't touch."""

    @cached_property
    def or_diagnostic(self) -> DataFrame:
        return self.stored("or_diagnostic").limit(0)


def changed_combos(extract: DataFrame, corrections: DataFrame, presets: Presets = DEFAULT_PRESETS) -> DataFrame:
    """Charge combinations whose number corrections change, with the signed change as their weight."""
    corrected = corrections.select(trim_ws("acc").alias("exam")).distinct()
    published = extract.join(corrected, trim_ws(extract["acc"]) == corrected["exam"], "left_semi")

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        combos = charge_combos(charge_lines(rows), presets.nuclear_medicine)
        return combos.withColumn(WEIGHT, F.col(WEIGHT) * sign)

    both = counted(published, -1).unionByName(counted(latest_deliveries(corrections), 1))
    keys = [c for c in both.columns if c != WEIGHT]
    return both.groupBy(*keys).agg(F.sum(WEIGHT).alias(WEIGHT)).where(F.col(WEIGHT) != 0)


def adjustments(
    t: Tables, corrections: DataFrame, batch_label: str = BATCH_LABEL, presets: Presets = DEFAULT_PRESETS
) -> DataFrame:
    """History rows that bring the published volumes of ``t`` up to date with ``corrections``.

    One row per feed, department, day and code whose volume changes, negative where it falls.
    """
    own = WithoutOperatingRooms(t.spark, t.folder)
    combos = stage(changed_combos(t.charge_detail, corrections, presets), "changed-combos")
    rows = feed_rows(own, FEEDS, combos, presets).withColumn("batch_label", F.lit(batch_label + SUFFIX))
    keys = [c for c in HISTORY_COLUMNS if c != "volume"]
    changed = rows.groupBy(*keys).agg(F.sum("volume").alias("volume")).where("volume <> 0")
    return changed.select(*HISTORY_COLUMNS)


def publish_adjustments(
    t: Tables, corrections: DataFrame, history_path: str, batch_label: str = BATCH_LABEL, presets: Presets = DEFAULT_PRESETS
) -> str:
    """Add the adjustments to the history as a batch of their own, and return its label.

    Running it again replaces that batch, so it is there once.  The published batch is not touched.
    """
    rows = stage(adjustments(t, corrections, batch_label, presets), "adjustments")
    for feed in presets.names:
        publish_batch(rows.where(F.col("feed") == feed), history_path, feed, batch_label + SUFFIX)
    return batch_label + SUFFIX
