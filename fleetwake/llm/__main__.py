"""Run one corpus job on a data directory. The master and credentials come from the Spark config."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetwake.llm import queries

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith(("_", "read_"))
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetwake.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetwake {args.job}").getOrCreate()
    result_df = JOBS[args.job](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
