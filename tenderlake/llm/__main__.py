"""Apply one corpus operator to a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tenderlake.llm.queries import QUERIES
from tenderlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="python -m tenderlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet, labels.parquet and so on"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    arguments = parser.parse_args(argv)
    QUERIES[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
