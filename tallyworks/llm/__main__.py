"""Run a report on the full corpus and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import queries
from tallyworks.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.document_languages,
        queries.document_quality,
        queries.document_secrets,
        queries.document_personal_data,
        queries.document_contamination,
        queries.document_duplicates,
        queries.embedding_duplicates,
        queries.page_verdicts,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report specified in `argv`, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument("data_dir", help="folder of the corpus tables, as NAME.parquet")
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    REPORTS[args.report](spark or build_session(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
