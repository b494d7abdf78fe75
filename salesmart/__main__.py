"""Command line: run one named query over a folder of tables.

    python -m salesmart list
    python -m salesmart run sales_by_product_line --data /path/to/tables
    python -m salesmart run daily_refresh --data /path/to/tables --out /path/to/result
    python -m salesmart run sales_by_country --data /path/to/tables --explain
    python -m salesmart run product_line_monthly --data /path/to/tables --set line=Ships

``run`` shows the first rows, or writes the whole result as Parquet with
``--out``. ``--set`` gives a query's parameter; ``list`` shows them. Jobs that write tables use the session's ``spark.checkpoint.dir``
as their work folder.
"""

from __future__ import annotations

import argparse
import inspect

from salesmart import catalog
from salesmart.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(catalog).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == catalog.__name__}


def parameters(query) -> dict:
    """The parameters that a query takes besides the session and the data folder, with their defaults."""
    return {name: p.default for name, p in list(inspect.signature(query).parameters.items())[2:]}


def chosen(query, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of ``query``; a number where its default is one."""
    defaults, given = parameters(query), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(f"no parameter {name}; the query takes: {', '.join(defaults) or 'none'}")
        try:
            given[name] = float(value) if isinstance(defaults[name], (int, float)) else value
        except ValueError:
            raise SystemExit(f"{name} must be a number, not {value}") from None
        if isinstance(given[name], float) and given[name].is_integer():
            given[name] = int(given[name])
    return given


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the Parquet tables")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the query, such as line=Ships; may be repeated")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--master", help="Spark master, e.g. local[8]; spark-submit sets it otherwise")
    run.add_argument("--explain", action="store_true", help="print the formatted plan first")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            print(" ".join([name, *(f"{p}={default}" for p, default in parameters(queries[name]).items())]))
        return
    query = queries[args.query]
    settings = chosen(query, args.set)
    spark = build_session(master=args.master)
    result = query(spark, args.data, **settings)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
