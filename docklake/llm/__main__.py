"""Run one corpus query: ``python -m docklake.llm <query> --data <folder> [--save <new folder>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from docklake.llm import queries
from docklake.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    module_functions = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    queries_by_name = {
        name: query
        for name, query in module_functions.items()
        if "data_dir" in inspect.signature(query).parameters
    }
    parser = argparse.ArgumentParser(prog="docklake.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and the other tables",
    )
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing some rows",
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](get_session(), args.data)
    if args.save:
        result.write.parquet(args.save, compression="zstd")
    else:
        result.show()


if __name__ == "__main__":
    main()
