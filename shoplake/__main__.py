"""Run one job or report from the command line.

    python -m shoplake <job> <source_dir> [--out PATH] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (which must not exist yet).  ``python -m shoplake --list``
names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from shoplake.plans import (changes, curation, documents, feeds, generation, lakeops, quality, reports,
                            streams)
from shoplake.session import build_session

_MODULES = [curation, changes, documents, feeds, generation, lakeops, quality, reports, streams]


def jobs() -> dict:
    """Every public ``f(spark, source_dir, ...)`` of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
