"""Command-line interface for writing a report on the corpus tables in a directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from closebell.llm import reports
from closebell.session import build_session

REPORTS = {
    report.__name__: report
    for report in [
        reports.document_languages,
        reports.document_quality,
        reports.document_secrets,
        reports.repeated_passages,
        reports.near_duplicate_classes,
        reports.benchmark_leaks,
        reports.page_verdicts,
        reports.packed_pieces,
    ]
}


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "\n".join(
        f"  {name:26}{inspect.getdoc(report)}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="closebell.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the names below"
    )
    parser.add_argument("--input", required=True, help="folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"closebell {options.name}"
    )
    REPORTS[options.name](spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
