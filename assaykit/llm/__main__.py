"""Run one corpus query over a data folder, and save its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from assaykit.llm import queries
from assaykit.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m assaykit.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
