"""Finding credentials in texts, including those whose parts stand apart.

Some strings are secrets by their form alone: a password assignment, an access key, a
long hexadecimal string.  Others are only candidates: a login name, an opaque string,
an address.  Such a *weak* part is reported when the parts that complete it stand
nearby in the same document.  Parts and neighbours meet in an interval join.

All steps are DataFrame operations; nothing runs in Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chargevol.llm.tables import row_key, stage, table, texts

# Distance between the starts of two parts of one credential, in code points.
SCOPE = 300


@dataclass(frozen=True)
class Part:
    """A kind of credential part.

    A match counts if its ``group`` has ``least`` characters.  A weak kind lists the
    roles that must stand nearby.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

PARTS = (
    Part("assign", "secret", r"((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 6),
    Part("access", "identifier", "AKIA[A-Z0-9]+", 0, 20),
    # Only whole runs of hexadecimal digits match, so shorter ones needn't be listed first.
    Part("hex", "secret", "(?<![0-9a-f])[0-9a-f]{24,}"),
    Part("login", "identifier", r"\b((?i:user|username|login|account|client_id))" + _ASSIGNED + "([A-Za-z0-9+/_.@-]+)", 2, 3,
         ("secret",)),
    # A value may follow "=" or a prefix such as "ghp_". After a dot, such a run is mostly the path of an address.
    Part("opaque", "secret", r"(?<![A-Za-z0-9+/.])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}", 0, 32,
         ("identifier",)),
    Part("endpoint", "endpoint", r"https?://[^\s\"'<>]+", 0, 12, ("identifier", "secret")),
)
BASE = tuple(p.kind for p in PARTS if not p.needs)


def _matches(part: Part) -> Column:
    return F.regexp_extract_all("text", F.lit(part.pattern), F.lit(0))


def _placed(part: Part) -> Column:
    """Per match: the text's length since the match before, the match's length and its group's."""
    values = F.regexp_extract_all("text", F.lit(part.pattern), F.lit(part.group)) if part.group else F.col(part.kind)
    gaps = F.slice(F.split("text", part.pattern), F.lit(1), F.size(part.kind))
    sizes = [F.transform(x, F.length) for x in (gaps, F.col(part.kind), values)]
    zipped = F.arrays_zip(*[s.alias(n) for s, n in zip(sizes, ("gap", "size", "value"))])
    return F.when(F.size(part.kind) > 0, zipped)


def find_parts(docs: DataFrame, parts: tuple[Part, ...] = PARTS) -> tuple[DataFrame, DataFrame]:
    """All rows (``row_id, doc_id, row_key``), and the parts found in them.

    Parts have ``row_id, kind_no, start, end``: code points of the whole text, the end
    exclusive.  Matches of one kind are the leftmost that don't overlap.
    """
    found = texts(docs).select("doc_id", row_key().alias("row_key"), "text", *[_matches(p).alias(p.kind) for p in parts])
    rows = stage(
        found.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "row_key",
                     *[_placed(p).alias(p.kind) for p in parts]),
        "credential-parts",
    )
    each = None
    for no, part in enumerate(parts):
        own = rows.select("row_id", F.lit(no).alias("kind_no"), F.posexplode(part.kind).alias("nth", "at"))
        each = own if each is None else each.unionByName(own)
    before = Window.partitionBy("row_id", "kind_no").orderBy("nth")
    least = F.element_at(F.array(*[F.lit(p.least) for p in parts]), F.col("kind_no") + 1)
    each = each.withColumn("end", F.sum(F.col("at.gap") + F.col("at.size")).over(before))
    each = each.where(F.col("at.value") >= least)
    return rows.select("row_id", "doc_id", "row_key"), each.select(
        "row_id", "kind_no", (F.col("end") - F.col("at.size")).alias("start"), "end"
    )


def link_parts(found: DataFrame, parts: tuple[Part, ...] = PARTS, scope: int = SCOPE) -> DataFrame:
    """The parts to report: strong ones, and weak ones with all they need within ``scope``.

    The join meets a part only with those that start in its own stretch of the text or
    the two beside it, so a long text with many parts makes no long list of pairs.
    """
    stretch = F.floor(F.col("start") / scope)
    weak_nos = [no for no, p in enumerate(parts) if p.needs]
    roles = F.element_at(F.array(*[F.lit(p.role) for p in parts]), F.col("kind_no") + 1)
    near = found.select("row_id", stretch.alias("stretch"), F.col("start").alias("near"), roles.alias("role"))
    weak = found.where(F.col("kind_no").isin(weak_nos)).withColumn(
        "stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))
    )
    met = weak.join(near, ["row_id", "stretch"]).where(F.abs(F.col("near") - F.col("start")) <= scope)
    met = met.groupBy("row_id", "kind_no", "start", "end").agg(F.collect_set("role").alias("roles"))
    complete = F.lit(False)
    for no in weak_nos:
        needs = F.array(*[F.lit(r) for r in parts[no].needs])
        complete |= (F.col("kind_no") == no) & (F.size(F.array_except(needs, "roles")) == 0)
    return found.where(~F.col("kind_no").isin(weak_nos)).unionByName(met.where(complete).drop("roles"))


def find_secrets(docs: DataFrame, parts: tuple[Part, ...] = PARTS, scope: int = SCOPE) -> DataFrame:
    """``doc_id``, ``row_key`` and ``spans`` (``kind, start, end, after``, in order) of every document.

    ``after`` is where the spans before it end.  Documents without secrets have an
    empty list, as have missing and empty texts.  Repeated rows are reported each.
    """
    rows, found = find_parts(docs, parts)
    earlier = Window.partitionBy("row_id").orderBy("start", "kind_no").rowsBetween(Window.unboundedPreceding, -1)
    reported = link_parts(found, parts, scope).withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    reported = reported.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "after"))).alias("found")
    )
    kinds = F.array(*[F.lit(p.kind) for p in parts])
    spans = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,after:bigint>>")),
        lambda s: F.struct(F.element_at(kinds, s.kind_no + 1).alias("kind"), s.start.alias("start"), s.end.alias("end"),
                           s.after.alias("after")),
    )
    return rows.join(reported, "row_id", "left").select("doc_id", "row_key", spans.alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The documents with ``mark`` in place of each reported part; their other columns are kept."""
    spans = find_secrets(docs).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    text = F.coalesce("doc.text", F.lit(""))
    between = F.transform(
        "spans", lambda s: F.when(s.start >= s.after, F.concat(F.substring(text, s.after + 1, s.start - s.after), F.lit(mark)))
        .otherwise("")
    )
    last = F.array_max(F.transform("spans", lambda s: s.end))
    cleaned = F.concat(F.array_join(between, ""), F.substring(text, last + 1, F.length(text)))
    # The given columns stay together in one, so none of theirs can clash with those added here.
    joined = docs.select(row_key().alias("row_key"), F.struct("*").alias("doc")).join(spans, "row_key", "left")
    cleaned = F.when(F.col("spans").isNull(), text).otherwise(cleaned).alias("text")
    return joined.select(*[cleaned if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts of each plain kind, a digest of those, and all spans."""
    base = F.filter("spans", lambda s: s.kind.isin(*BASE))
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *[_count(kind) for kind in BASE],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
