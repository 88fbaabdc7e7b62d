"""Charge codes that nearly always come together, and exams that lack one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.session import stage

LEAST_EXAMS, LEAST_SHARE = 20, (80, 100)


def companions(charges: DataFrame, least_exams: int = LEAST_EXAMS, share: tuple[int, int] = LEAST_SHARE) -> DataFrame:
    """``charge_code, missing_code, exams, together``: codes and the companions they come with.

    ``charges`` holds distinct ``acc, charge_code``.  A companion is on at least ``share`` of the exams with the code,
    of which there are at least ``least_exams``.  Codes on too few exams to be either are dropped before
    pairs are formed.  Pairs form within exams, so a frequent code is spread over all tasks.
    """
    part, whole = share
    exams = charges.groupBy("charge_code").agg(F.count(F.lit(1)).alias("exams"))
    often = exams.where(F.col("exams") * whole >= least_exams * part)
    kept = charges.join(often, "charge_code")
    other = kept.select("acc", F.col("charge_code").alias("missing_code"))
    pairs = kept.where(F.col("exams") >= least_exams).join(other, "acc").where("charge_code <> missing_code")
    counted = pairs.groupBy("charge_code", "missing_code").agg(F.first("exams").alias("exams"), F.count(F.lit(1)).alias("together"))
    return counted.where(F.col("together") * whole >= F.col("exams") * part)


def lacking_companion(
    charges: DataFrame, least_exams: int = LEAST_EXAMS, share: tuple[int, int] = LEAST_SHARE
) -> DataFrame:
    """Exams that carry a code but not its companion: ``acc, charge_code, missing_code, exams, together``.

    ``charges`` has ``acc`` and ``charge_code``; repeated rows change nothing.
    """
    own = stage(charges.select("acc", "charge_code").distinct(), "exam-codes")
    rules = stage(companions(own, least_exams, share).where("together < exams"), "companions")
    present = own.withColumnRenamed("charge_code", "missing_code")
    return own.join(rules, "charge_code").join(present, ["acc", "missing_code"], "left_anti").select(
        "acc", "charge_code", "missing_code", "exams", "together"
    )
