"""Run one monthly batch from the command line.

    spark-submit --py-files chargevol.zip -m chargevol \\
        --charges s3a://bucket/extracts/charges/ --or-extract s3a://bucket/extracts/or/ \\
        --cdm-csv s3a://bucket/lookups/cdm_prefixed.csv --cdm-workbooks s3a://bucket/lookups/cdm/ \\
        --mapping-workbooks s3a://bucket/lookups/maps/ \\
        --history s3a://bucket/history --uploads s3a://bucket/uploads --label JAN2026

or, with the inputs already stored as ``<name>.parquet`` tables in one folder,
``--tables FOLDER`` instead of the file options.  The session's
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chargevol.plans.batch import run_batch
from chargevol.plans.presets import DEFAULT_PRESETS
from chargevol.sources.extracts import PERIOD_NAMES
from chargevol.sources.files import BatchFiles, FileTables
from chargevol.sources.tables import Tables


def parse_args(argv):
    parser = argparse.ArgumentParser(prog="chargevol", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder of <name>.parquet input tables")
    parser.add_argument("--charges", help="charge extract CSV file or folder")
    parser.add_argument("--or-extract", help="operating-room extract CSV file or folder")
    parser.add_argument("--monthly", help="folder of monthly extracts of both kinds, picked by --label")
    parser.add_argument(
        "--monthly-names", nargs=2, default=PERIOD_NAMES, metavar=("CHARGES", "OR"),
        help="names of both extracts below the --monthly folder, with {label} for the label",
    )
    parser.add_argument(
        "--original-headers", action="store_true", help="find extract columns by the names they were delivered with"
    )
    parser.add_argument("--cdm-csv", help="prefixed charge master CSV")
    parser.add_argument("--cdm-workbooks", help="folder of charge-master workbooks")
    parser.add_argument("--mapping-workbooks", help="folder with one workbook per mapping table")
    parser.add_argument("--history", required=True, help="history dataset path")
    parser.add_argument("--uploads", required=True, help="folder for the upload files")
    parser.add_argument("--label", required=True, help="batch label, e.g. JAN2026")
    parser.add_argument("--feeds", nargs="+", default=list(DEFAULT_PRESETS.names))
    parser.add_argument(
        "--prefixes", nargs="+", default=[], metavar="FEED=PREFIX", help="how upload file names start"
    )
    parser.add_argument("--mode", choices=("replace", "append"), default="replace")
    parser.add_argument("--crlf", action="store_true", help="end upload lines with CR LF")
    parser.add_argument(
        "--split-csv", action="store_true",
        help="let several tasks read a large CSV file",
    )
    args = parser.parse_args(argv)
    if not (args.tables or args.charges or args.monthly):
        parser.error("give --tables, --monthly or the input files (at least --charges)")
    if any("=" not in p for p in args.prefixes):
        parser.error("--prefixes takes FEED=PREFIX")
    return args


def main(argv=None, spark: SparkSession | None = None) -> dict[str, str]:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("chargevol-batch").getOrCreate()
    if args.tables:
        tables = Tables(spark, args.tables)
    else:
        tables = FileTables(
            spark,
            BatchFiles(
                charge_extract=args.charges,
                or_extract=args.or_extract,
                cdm_csv=args.cdm_csv,
                cdm_workbooks=args.cdm_workbooks,
                mapping_workbooks=args.mapping_workbooks,
                multi_line=not args.split_csv,
                original_headers=args.original_headers,
            ),
        )
        if args.monthly:
            tables = tables.for_period(args.monthly, args.label, tuple(args.monthly_names))
    result = run_batch(
        tables, args.history, args.uploads, args.label, tuple(args.feeds), args.mode,
        line_sep="\r\n" if args.crlf else "\n",
        prefixes=dict(p.split("=", 1) for p in args.prefixes),
    )
    result.close()
    for feed, path in result.upload_files.items():
        print(f"{feed}\t{path}")
    return result.upload_files


if __name__ == "__main__":
    main()
