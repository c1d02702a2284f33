"""Run a corpus query on a data directory and publish the result as a new snapshot."""

import argparse
import inspect
from collections.abc import Sequence

from wordtrail.llm import queries
from wordtrail.session import build_session
from wordtrail.sources.snapshots import Snapshots

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="wordtrail.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="data folder")
    parser.add_argument(
        "--out", required=True, help="folder that gets a new version of the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"wordtrail {args.query}")
    Snapshots(spark, args.out).publish_table(QUERIES[args.query](spark, args.data))


if __name__ == "__main__":
    main()
