"""Run a corpus operator on the tables of a data folder."""

import argparse
from collections.abc import Sequence

from jobtide.llm import jobs
from jobtide.session import build_session, get_local_settings
from jobtide.workspace import scratch_scope

JOBS = {
    name.removeprefix("run_"): job
    for name, job in vars(jobs).items()
    if name.startswith("run_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m jobtide.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit it",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(settings=get_local_settings(args.local) if args.local else {})
    with scratch_scope(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
