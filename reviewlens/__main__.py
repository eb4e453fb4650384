"""Command line: run the pipeline, or one named query, over a folder of raw tables.

    python -m reviewlens pipeline --data DIR [--store PATH] [--fresh]
    python -m reviewlens query NAME --data DIR [--show 20]

The folder holds ``review_rows``, ``product_catalog`` and ``review_feed``
(Parquet), or ``reviews_*.csv`` and ``product_info.csv`` with ``--csv``.
"""

from __future__ import annotations

import argparse

from reviewlens.session import STORE_CONF, build_session


def _query_table():
    from reviewlens.plans import queries as batch
    from reviewlens.streaming import queries as streaming

    table = {}
    for module in (batch, streaming):
        for name in dir(module):
            func = getattr(module, name)
            if callable(func) and getattr(func, "__module__", "") == module.__name__ and not name.startswith("_"):
                table[name] = func
    table.pop("workspace", None)
    table.pop("hourly_counts_from_landing", None)
    return table


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the pipeline or one query."""
    parser = argparse.ArgumentParser(prog="reviewlens")
    sub = parser.add_subparsers(dest="command", required=True)
    pipe = sub.add_parser("pipeline", help="run ingest, features, split, training, evaluation and export")
    pipe.add_argument("--data", required=True)
    pipe.add_argument("--csv", action="store_true", help="raw exports are CSV shards")
    pipe.add_argument("--store", help="folder for stored tables (default: under the checkpoint folder)")
    pipe.add_argument("--fresh", action="store_true", help="rerun every stage instead of resuming")
    pipe.add_argument("--master")
    one = sub.add_parser("query", help="run one named query and print its rows")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--store")
    one.add_argument("--show", type=int, default=20)
    one.add_argument("--master")
    args = parser.parse_args(argv)

    conf = {STORE_CONF: args.store} if args.store else {}
    spark = build_session(args.master, conf=conf)
    if args.command == "pipeline":
        from reviewlens.plans.pipeline import run_pipeline
        from reviewlens.sources.raw import RawInputs

        inputs = RawInputs.from_folder(args.data, "csv" if args.csv else "parquet")
        run_pipeline(spark, inputs, resume=not args.fresh).show(truncate=False)
    else:
        table = _query_table()
        if args.name not in table:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(table))}")
        table[args.name](spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
