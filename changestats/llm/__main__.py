"""Write one of the ready-made corpus reports: ``python -m changestats.llm REPORT --input TABLES --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from changestats.llm import queries
from changestats.session import build_session

REPORTS = {
    "repeated-spans": queries.repeated_span_report,
    "repeated-lines": queries.repeated_line_report,
    "near-duplicates": queries.near_duplicate_report,
    "contamination": queries.contamination_report,
    "quality": queries.quality_report,
    "toxicity": queries.toxicity_report,
    "licenses": queries.license_report,
    "page-texts": queries.page_texts,
    "conversations": queries.formatted_conversations,
    "source-mix": queries.source_mix_report,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changestats.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=report.__doc__.replace("%", "%%"))
        subparser.add_argument("--input", required=True, help="folder of corpus tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the report, as Parquet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
