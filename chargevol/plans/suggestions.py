"""Suggesting departments for identifiers that the department maps lack.

Most unmapped identifiers are misspelt or new variants of mapped ones, so the closest mapped
identifiers tell which row to add.  Closeness is the number of single characters to change.

An identifier is compared with mapped ones that share a pair of neighbouring letters with it.  One edit
breaks at most two such pairs.  So an identifier without any common pair is at least half its number of
pairs away, and a closer one that was found can't be beaten.  Only what isn't settled this way is compared
with the whole map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.operators.lookups import bounded_broadcast
from chargevol.plans import sql_fragments as sql
from chargevol.plans.audits import UNMAPPED_REPORT_IDENTIFIERS_SQL, unmapped_report_identifiers
from chargevol.session import stage
from chargevol.sources.tables import Tables

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(c: Column | str) -> Column:
    """The text with a-z as capitals; other letters keep their case."""
    return F.translate(c, _LOWER, _UPPER)


def letter_pairs(c: str) -> Column:
    """The distinct pairs of neighbouring characters of a text."""
    starts = F.when(F.length(c) > 1, F.sequence(F.lit(1), F.length(c) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(c), i, 2)))


def closest(unmapped: DataFrame, mapped: DataFrame) -> DataFrame:
    """``feed, identifier, suggestion, distance``: all mapped identifiers at the least distance.

    Both tables have ``feed`` and ``identifier``; only identifiers of one feed are compared.  An identifier has no
    row only if its feed has no mapped one.
    """
    asked = unmapped.select("feed", "identifier", folded("identifier").alias("own")).distinct()
    known = mapped.dropna().select("feed", F.col("identifier").alias("suggestion"), folded("identifier").alias("other")).distinct()
    distance = F.levenshtein("own", "other").alias("distance")
    sharing = asked.withColumn("pair", F.explode(letter_pairs("own"))).join(
        bounded_broadcast(known.withColumn("pair", F.explode(letter_pairs("other")))), ["feed", "pair"]
    )
    near = sharing.select("feed", "identifier", "own", "suggestion", "other").distinct()
    near = near.select("feed", "identifier", "own", "suggestion", distance)
    least = near.groupBy("feed", "identifier", "own").agg(F.min("distance").alias("least"))
    settled = least.where(2 * F.col("least") < F.length("own") - 1)
    rest = asked.join(settled, ["feed", "identifier"], "left_anti").join(bounded_broadcast(known), "feed")
    rest = rest.select("feed", "identifier", "suggestion", distance)
    found = near.join(settled, ["feed", "identifier"], "left_semi").select(*rest.columns).unionByName(rest)
    found = stage(found, "suggestions")
    best = found.groupBy("feed", "identifier").agg(F.min("distance").alias("distance"))
    return found.join(best, ["feed", "identifier", "distance"]).select("feed", "identifier", "suggestion", "distance")


def identifier_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest mapped identifiers of every identifier without a reporting department."""
    t = Tables(spark, tables_dir)
    maps = {"site_rm": t.report_map_modality, "site_qn": t.report_map_cdm}
    rm, qn = (m.select(F.lit(feed).alias("feed"), "identifier") for feed, m in maps.items())
    return closest(unmapped_report_identifiers(spark, tables_dir), rm.unionByName(qn))


def _closest_sql(feed: str, report_map: str) -> str:
    return f"""SELECT u.feed, u.identifier, m.identifier AS suggestion,
       levenshtein({_folded_sql('u.identifier')}, {_folded_sql('m.identifier')}) AS distance
FROM unmapped u CROSS JOIN (SELECT DISTINCT identifier FROM w_{report_map} WHERE identifier IS NOT NULL) m
WHERE u.feed = '{feed}'"""


def _folded_sql(expr: str) -> str:
    return f"translate({expr}, '{_LOWER}', '{_UPPER}')"


# Reference SQL that compares every unmapped identifier with the whole map.
IDENTIFIER_SUGGESTIONS_SQL = sql.with_ctes(
    *sql.FEED_CTES,
    f"unmapped AS ({UNMAPPED_REPORT_IDENTIFIERS_SQL.removeprefix(sql.with_ctes(*sql.FEED_CTES))})",
    f"p AS ({_closest_sql('site_rm', 'report_map_modality')} UNION ALL {_closest_sql('site_qn', 'report_map_cdm')})",
) + """SELECT feed, identifier, suggestion, CAST(distance AS INTEGER) AS distance
FROM (SELECT *, min(distance) OVER (PARTITION BY feed, identifier) AS least FROM p) WHERE distance = least"""
