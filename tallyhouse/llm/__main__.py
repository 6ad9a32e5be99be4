"""Run a ready-made corpus report on a folder of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm.queries import REPORTS
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    result = reports[args.report](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
