"""Command line for the two batch jobs, for use with ``spark-submit``.

    python -m revscope report-job DUMP OUT [--format text|parquet]
    python -m revscope validation-job EXT_ARTICLES EXT_EDITORS REPORT_LINES OUT

or the same arguments after ``spark-submit revscope/__main__.py``. Cluster settings
(executors, ``spark.checkpoint.dir`` on shared storage) come from the submit configuration;
the jobs read them from the session. Prints one ``report<TAB>rows`` line per output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revscope.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revscope")
    sub = parser.add_subparsers(dest="job", required=True)

    report = sub.add_parser("report-job", help="parse a dump once and write the ten reports")
    report.add_argument("dump", help="dump location: a Parquet table of records or a folder of dump files")
    report.add_argument("out", help="output folder; each report gets its own subfolder")
    report.add_argument("--format", choices=("parquet", "text"), default="parquet")

    validation = sub.add_parser("validation-job", help="pair external counts with saved report counts")
    validation.add_argument("external_articles")
    validation.add_argument("external_editors")
    validation.add_argument("report_lines")
    validation.add_argument("out")
    validation.add_argument("--format", choices=("parquet", "text"), default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revscope {args.job}").getOrCreate()
    try:
        if args.job == "report-job":
            result = jobs.run_report_job(spark, args.dump, args.out, input_format=args.format)
        else:
            result = jobs.run_validation_job(
                spark, args.external_articles, args.external_editors, args.report_lines, args.out,
                input_format=args.format,
            )
        for row in result.orderBy("report").collect():
            print(f"{row.report}\t{row.n_rows}")
    except FileNotFoundError as missing:
        print(f"revscope: {missing}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
