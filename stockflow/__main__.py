"""Run a job from the command line.

    python -m stockflow list
    python -m stockflow run stock_at_risk --tables /data/export --output /data/out/at_risk
    python -m stockflow run supplier_scorecard --tables /data/export --show 20

A job is any public function of the modules in ``stockflow.plans`` that takes
``(spark, tables_folder)``.  With ``--output`` the result is written there as
Parquet (replacing an earlier result); with ``--show`` its first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from stockflow.plans import catalog, inventory, masterdata, movements, planning, purchasing, sales
from stockflow.session import build_session

PLAN_MODULES = (inventory, purchasing, sales, movements, masterdata, planning, catalog)


def jobs() -> dict[str, Callable]:
    """Every ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty
                        and p.kind in (p.POSITIONAL_ONLY, p.POSITIONAL_OR_KEYWORD)]
            if [p.name for p in required] == ["spark", "base"]:
                found[name] = fn
    return found


def describe(name: str, fn: Callable) -> str:
    """First docstring line of a job, or of the operator it wraps."""
    from stockflow.operators import (
        chains, coldroom, conform, holdings, items, ledger, movements as mv, orders,
        planning as pl, purchasing as pu, sales as sa, sketches)
    doc = inspect.getdoc(fn)
    if not doc:
        for module in (ledger, orders, pu, sa, mv, holdings, coldroom, conform, chains,
                       items, sketches, pl):
            op = getattr(module, name, None)
            if callable(op) and inspect.getdoc(op):
                doc = inspect.getdoc(op)
                break
    return (doc or "").split("\n")[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one Parquet file per table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:36s} {describe(name, available[name])}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m stockflow list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
