"""Track a shop's prices: run a batch or streaming job on a warehouse, or a predefined query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.commands import COMMANDS
from pricetide.plans.registry import QUERIES
from pricetide.session import build_session
from pricetide.sources.shop import ShopData, WithWarehouse
from pricetide.sources.warehouse import Warehouse

# Each command exposes the options that match its function's parameter names.
_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day to work on, as YYYY-MM-DD",
    },
    "snapshot_date": {
        "type": date.fromisoformat,
        "help": "the snapshot's label, as YYYY-MM-DD",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "the period's first day, as YYYY-MM-DD",
    },
    "end": {"type": date.fromisoformat, "help": "the period's last day, as YYYY-MM-DD"},
    "movers": {"type": int, "help": "the number of products in each list"},
    "long_csv": {"help": "the history, with one line per date and product"},
    "wide_csv": {"help": "the history, with one column per product"},
    "catalog_csv": {"help": "the catalog, separated by semicolons"},
    "pages": {"help": "a folder of pages saved as YYYY-MM-DD/SEQ_URL.html"},
    "path": {"help": "text files to read instead of the input table of lines"},
    "url": {"help": "the database's JDBC address"},
    "table": {"help": "the database table with one row per date and product"},
    "wide_table": {"help": "the database table with one column per product"},
    "wide_url": {
        "help": "the JDBC address of that table, if it lies in another database"
    },
    "products": {"nargs": "+", "help": "one or more product keys"},
    "file_mib": {"type": int, "help": "the size that files should have, in MiB"},
    "before": {
        "type": datetime.fromisoformat,
        "help": "a moment, like 2024-01-31T06:00Z",
    },
    "every": {
        "help": "keep running at this interval, like '5 minutes', instead of once"
    },
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    options.pop("handle")(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="the folder of the shop's input tables"
    )

    for job in COMMANDS:
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, parents=[data_parser], help=job.__doc__
        )
        job_parser.set_defaults(handle=_run_job, job=job)
        job_parser.add_argument(
            "--warehouse", required=True, help="the folder of the output tables"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            required = param.default is param.empty
            job_parser.add_argument(flag, required=required, **_OPTIONS[param.name])

    query_parser = subparsers.add_parser(
        "query", parents=[data_parser], help=_run_query.__doc__
    )
    query_parser.set_defaults(handle=_run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the `list` command"
    )
    query_parser.add_argument(
        "--warehouse", help="read the history that jobs have stored in this folder"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        handle=_list_queries
    )
    return parser


def _run_job(job: Callable, data: str, warehouse: str, **options: object) -> None:
    spark = build_session()
    result = job(ShopData(spark, data), Warehouse(spark, warehouse), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _run_query(name: str, data: str, warehouse: str | None, output: str | None) -> None:
    """Run a predefined query and show its first rows or write the full result."""
    result_df = QUERIES[name](
        build_session(), WithWarehouse(data, warehouse) if warehouse else data
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _list_queries() -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:<26}{query.__doc__}")
