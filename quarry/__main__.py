"""Command line: list the jobs or run one and write its result as Parquet.

    python -m quarry list
    python -m quarry run book_top_ngrams /data/tables /out/top_ngrams [--master local[8]]
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import quarry.plans
import quarry.streaming
from quarry.session import build_session


def jobs() -> dict:
    """Every public function of the plan and streaming modules that takes only (spark, data_dir)."""
    found = {}
    for pkg in (quarry.plans, quarry.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                if fn.__module__ != mod.__name__ or name.startswith("_"):
                    continue
                params = list(inspect.signature(fn).parameters.values())
                required = [p for p in params if p.default is inspect.Parameter.empty]
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.cmd == "list":
        for name in sorted(catalogue):
            doc = (inspect.getdoc(catalogue[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in catalogue:
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    spark = build_session(f"quarry-{args.job}", master=args.master)
    catalogue[args.job](spark, args.data_dir).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
