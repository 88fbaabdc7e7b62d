"""The monthly batch: all four feeds from one extract, published and exported.

Computing the feeds one by one would scan and unpivot the extract four times.
Instead the charge lines are counted once per distinct *combination* of the
fields any feed looks at (date, organisation, device, patient type, code,
the four modifiers and whether the nuclear-medicine exclusions keep the
row).  That one shuffle is pre-aggregated on the map side, so hot codes
collapse early, and every feed then joins its small lookups against the
combinations instead of against every charge.

:func:`run_batch` is the job: it reads the extract files and workbooks,
computes and stages every feed's rows on reliable storage (which validates
every input before anything is written), publishes each feed's batch into
the history and finally writes the upload files.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.layouts import MODIFIER_COLUMNS, UPLOAD_COLUMNS
from chargevol.operators.charges import charge_lines
from chargevol.plans import feeds
from chargevol.plans.export import HEADER, NUMBERED, PLAIN, Layout, date_bounds, write_upload
from chargevol.plans.history import publish_batch
from chargevol.plans.presets import (
    BATCH_LABEL,
    DEFAULT_PRESETS,
    NUCLEAR_MEDICINE,
    PrefixedFeed,
    Presets,
)
from chargevol.plans import sql_fragments as sql
from chargevol.session import HadoopFiles, new_work_dir, stage, staged
from chargevol.sources.extracts import PERIOD_NAMES, complete_periods
from chargevol.sources.files import FileTables
from chargevol.sources.tables import Tables

COMBO_KEYS = ("date", "org", "resource", "pat_type", "charge_code") + MODIFIER_COLUMNS
FEEDS = DEFAULT_PRESETS.names


@dataclass(frozen=True)
class UploadFile:
    """How a feed's upload file is laid out and named."""

    layout: Layout
    prefix: str
    named_by_range: bool


def upload_files(
    presets: Presets = DEFAULT_PRESETS, prefixes: dict[str, str] | None = None
) -> dict[str, UploadFile]:
    """Layout and naming of each feed's upload file, by feed name.

    The mobile-van and nuclear-medicine files are named by their date range,
    the site files by the batch label.  Names start with the feed's entry in
    ``prefixes``, or else with the feed's name.
    """
    starts = {name: f"{name}_" for name in presets.names} | (prefixes or {})
    layouts = {
        presets.mobile_van.name: (HEADER, True),
        presets.nuclear_medicine.name: (NUMBERED, True),
        presets.site_rm.name: (PLAIN, False),
        presets.site_qn.name: (PLAIN, False),
    }
    return {
        name: UploadFile(layout, starts[name], by_range) for name, (layout, by_range) in layouts.items()
    }


UPLOAD_FILES = upload_files()


def charge_combos(lines: DataFrame, nuclear: PrefixedFeed = NUCLEAR_MEDICINE) -> DataFrame:
    """Charge lines counted per combination of the fields the feeds use.

    ``n`` is the number of charges of a combination; ``nm_kept`` tells
    whether the nuclear-medicine exclusions keep the row.
    """
    kept = F.coalesce(
        (F.col("location") != nuclear.excluded_location)
        & (F.col("visit") != nuclear.excluded_visit),
        F.lit(False),
    )
    return lines.groupBy(*COMBO_KEYS, kept.alias("nm_kept")).agg(
        F.count(F.lit(1)).alias(feeds.WEIGHT)
    )


def staged_combos(t: Tables, nuclear: PrefixedFeed = NUCLEAR_MEDICINE) -> DataFrame:
    """The extract's charge combinations, computed once and staged.

    The staged table is read by every feed instead of the extract, so the
    extract is scanned and unpivoted once per batch, and a lost executor
    costs a re-read of the small staged table, not of the extract.
    """
    return stage(charge_combos(charge_lines(t.charge_detail), nuclear), "charge-combos")


def feed_rows(
    t: Tables,
    feeds_to_run: tuple[str, ...] = FEEDS,
    combos: DataFrame | None = None,
    presets: Presets = DEFAULT_PRESETS,
) -> DataFrame:
    """Upload rows (with ordering columns) of the given feeds, tagged by feed.

    With several feeds the charge lines are pre-aggregated once into staged
    combinations shared by all of them; a single feed counts its lines
    directly.  Only the inputs of the requested feeds are read.
    """
    p = presets
    unknown = set(feeds_to_run) - set(p.names)
    if unknown:
        raise ValueError(f"unknown feeds: {sorted(unknown)}")
    if combos is None and len(feeds_to_run) > 1:
        combos = staged_combos(t, p.nuclear_medicine)
    if combos is not None:
        lines = combos
        kept = lines.where("nm_kept")
    else:
        lines = charge_lines(t.charge_detail)
        kept = feeds.nuclear_lines(lines, p.nuclear_medicine)
    builders = {
        p.mobile_van.name: lambda: feeds.direct_volumes(lines, p.mobile_van),
        p.nuclear_medicine.name: lambda: feeds.prefixed_volumes(
            kept, t.cdm_prefixed, p.nuclear_medicine
        ),
        p.site_rm.name: lambda: feeds.modality_volumes(
            feeds.modality_enriched(lines, t.modality_map, t.pat_map, t.report_map_modality),
            t.or_diagnostic,
            p.site_rm,
        ),
        p.site_qn.name: lambda: feeds.cdm_volumes(
            feeds.cdm_enriched(
                lines, t.cdm_master, t.pat_map, t.dept_map, t.report_map_cdm, p.site_qn
            ),
            t.or_diagnostic,
            p.site_qn,
        ),
    }
    out = None
    for name in p.names:
        if name in feeds_to_run:
            rows = builders[name]().withColumn("feed", F.lit(name))
            out = rows if out is None else out.unionByName(rows)
    return out


def batch_upload_rows(
    t: Tables, batch_label: str = BATCH_LABEL, combos: DataFrame | None = None
) -> DataFrame:
    """The batch's upload rows of all feeds with ``feed`` and ``batch_label``."""
    return feed_rows(t, FEEDS, combos).select(
        *UPLOAD_COLUMNS, "feed", F.lit(batch_label).alias("batch_label")
    )


def monthly_batch_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows of the four feeds for the batch, tagged by feed and label."""
    return batch_upload_rows(Tables(spark, tables_dir))


def stage_rows(rows: DataFrame) -> DataFrame:
    """Materialise upload rows as a table in the shared folder, cutting lineage."""
    return stage(rows, "upload-rows")


def write_feed_rows(
    t: Tables | dict[str, Tables], feeds_to_run: tuple[str, ...], presets: Presets = DEFAULT_PRESETS
) -> tuple[str, SparkSession]:
    """Write the feeds' upload rows to a new folder in the shared one; returns its path and the session.

    ``t`` may give each feed tables of its own.  The charge combinations that several feeds share are
    deleted as soon as the rows are written.
    """
    tables = t if isinstance(t, dict) else dict.fromkeys(feeds_to_run, t)
    lacking = [feed for feed in feeds_to_run if feed not in tables]
    if lacking:
        raise ValueError(f"no tables given for {lacking}")
    path = None
    for own in {id(tables[feed]): tables[feed] for feed in feeds_to_run}.values():
        extract, own_feeds = own.charge_detail, tuple(feed for feed in feeds_to_run if tables[feed] is own)
        path = path or new_work_dir(extract.sparkSession, "staged-upload-rows")
        with ExitStack() as kept:
            combos = None
            if len(own_feeds) > 1:
                counted = charge_combos(charge_lines(extract), presets.nuclear_medicine)
                combos = kept.enter_context(staged(counted, "charge-combos"))
            feed_rows(own, own_feeds, combos, presets).write.mode("append").parquet(path)
    return path, extract.sparkSession


@dataclass
class BatchResult:
    """A published batch.  ``rows`` are read from ``staged_at`` until ``close`` deletes it."""

    rows: DataFrame
    upload_files: dict[str, str]
    staged_at: str

    def close(self) -> None:
        HadoopFiles(self.rows.sparkSession).remove_own(self.staged_at)

    def rows_with_files(self) -> DataFrame:
        """The rows with ``upload_file``, the name of the file that holds each."""
        name = F.lit(None).cast("string")
        for feed, path in self.upload_files.items():
            name = F.when(F.col("feed") == feed, path.rsplit("/", 1)[-1]).otherwise(name)
        return self.rows.withColumn("upload_file", name)


def publish_feed(
    rows: DataFrame,
    feed: str,
    history_path: str,
    upload_dir: str,
    batch_label: str,
    mode: str = "replace",
    spec: UploadFile | None = None,
    line_sep: str = "\n",
) -> str:
    """Publish one feed's staged rows: history first, then the upload file."""
    publish_batch(rows, history_path, feed, batch_label, mode)
    spec = spec or UPLOAD_FILES[feed]
    if spec.named_by_range:
        bounds = date_bounds(rows).first()
        label = bounds["range_label"] or batch_label
    else:
        label = batch_label
    target = f"{upload_dir.rstrip('/')}/{spec.prefix}{label}.csv"
    return write_upload(rows, spec.layout, target, line_sep)


def run_batch(
    t: Tables | dict[str, Tables],
    history_path: str,
    upload_dir: str,
    batch_label: str = BATCH_LABEL,
    feeds_to_run: tuple[str, ...] | None = None,
    mode: str = "replace",
    presets: Presets = DEFAULT_PRESETS,
    line_sep: str = "\n",
    prefixes: dict[str, str] | None = None,
) -> BatchResult:
    """Compute, stage, publish and export the batch for the given feeds.

    Everything is computed and staged before the first write, so a bad input
    (for instance an extract whose header has the wrong width) fails the job
    with the history untouched.  Publishing replaces each feed's
    ``(feed, batch_label)`` partition by default, so rerunning after a stop
    leaves every batch exactly once.  ``presets`` carries every feed's
    settings; ``line_sep`` ends the upload files' lines (e.g. "\\r\\n");
    ``prefixes`` holds the start of the upload files' names by feed.
    ``t`` may also be a dictionary that gives each feed the tables of its own site.
    Close the result when its rows are no longer needed.
    """
    feeds_to_run = presets.names if feeds_to_run is None else feeds_to_run
    specs = upload_files(presets, prefixes)
    path, spark = write_feed_rows(t, feeds_to_run, presets)
    staged_rows = spark.read.parquet(path)
    files = {}
    for feed in feeds_to_run:
        rows = staged_rows.where(F.col("feed") == feed).drop("feed")
        files[feed] = publish_feed(
            rows, feed, history_path, upload_dir, batch_label, mode, specs[feed], line_sep
        )
    rows = staged_rows.select(*UPLOAD_COLUMNS, "feed", F.lit(batch_label).alias("batch_label"))
    return BatchResult(rows, files, path)


def rebuild_history(
    tables: FileTables, folder: str, history_path: str, presets: Presets = DEFAULT_PRESETS,
    names: tuple[str, str] = PERIOD_NAMES,
) -> list[str]:
    """Publish one batch per period of a folder of monthly extracts; returns the periods' labels.

    Only periods with both extracts are rebuilt.  Each replaces its own partitions of the
    history, so the order of periods and repeated runs make no difference.
    """
    labels = complete_periods(tables.spark, folder, names)
    for label in labels:
        path, _ = write_feed_rows(tables.for_period(folder, label, names), presets.names, presets)
        rows = tables.spark.read.parquet(path)
        for feed in presets.names:
            publish_batch(rows.where(F.col("feed") == feed), history_path, feed, label)
        HadoopFiles(tables.spark).remove_own(path)
    return labels


def publish_charge_lines(extract: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write the long charge table of an extract and return it as stored."""
    charge_lines(extract).write.mode(mode).parquet(path)
    return extract.sparkSession.read.parquet(path)


# Reference SQL for the batch's upload rows, stated independently of the plans.
MONTHLY_BATCH_ALL_FEEDS_SQL = sql.batch_ctes() + "SELECT * FROM batch"
