"""Run one of the ready-made text queries over a data folder."""

import argparse
from collections.abc import Sequence

from tapewick.llm.queries import all_queries
from tapewick.session import build_session
from tapewick.sources.files import overwrite_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tapewick.llm", description=__doc__)
    parser.add_argument("query", choices=all_queries())
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="store the result as Parquet instead of showing some rows"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"tapewick {args.query}")
    result_df = all_queries()[args.query](spark, args.data_dir)
    if args.output is None:
        result_df.show(truncate=60)
    else:
        overwrite_parquet(result_df, args.output)


if __name__ == "__main__":
    main()
