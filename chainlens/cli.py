"""Command line: run a job over a folder of tables and export the result, or run the batch analysis.

  python -m chainlens.cli list
  python -m chainlens.cli prepare DATA_DIR [--master local[*]]
  python -m chainlens.cli run JOB DATA_DIR --out OUT [--format parquet|csv|json] [--master local[*]]
  python -m chainlens.cli pack DATA_DIR --out OUT [--pack FILE.json] [--set OPERATOR.PARAMETER=VALUE ...]
  python -m chainlens.cli analyze DATA_DIR --out OUT [--start yyyy-MM-dd] [--end yyyy-MM-dd]

pack runs operators with parameters: {"inventory_risk": {"z": 2.05}} in a JSON file, or the planner's own pack; --set
counts before both.  Values are JSON, or text where they are not.

prepare parses the landed export lines once, into a table that later jobs read.
Results go to a new folder (one that exists is an error), written by the executors (one distributed write); nothing is
collected to the driver.  CSV output has a header and no index column.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from chainlens import jobs
from chainlens.plans import batch
from chainlens.session import build_session
from chainlens.sources import feed


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def export(df, out: str, fmt: str) -> None:
    w = df.write
    if fmt == "csv":
        w.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(out)
    elif fmt == "json":
        w.json(out)
    else:
        w.parquet(out)


def parameters(settings: list[str]) -> dict[str, dict]:
    """Parameters by operator from OPERATOR.PARAMETER=VALUE."""
    found: dict[str, dict] = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        operator, dot, parameter = name.partition(".")
        if not (equals and dot):
            raise ValueError(f"{setting!r} is not OPERATOR.PARAMETER=VALUE")
        try:
            found.setdefault(operator, {})[parameter] = json.loads(value)
        except json.JSONDecodeError:
            found[operator][parameter] = value
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="chainlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    c = sub.add_parser("prepare")
    c.add_argument("data_dir")
    c.add_argument("--master", default="local[*]")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("data_dir")
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    r.add_argument("--master", default="local[*]")
    k = sub.add_parser("pack")
    k.add_argument("data_dir")
    k.add_argument("--out", required=True)
    k.add_argument("--pack")
    k.add_argument("--set", action="append", default=[], dest="settings")
    k.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    k.add_argument("--master", default="local[*]")
    a = sub.add_parser("analyze")
    a.add_argument("data_dir")
    a.add_argument("--out", required=True)
    a.add_argument("--start")
    a.add_argument("--end")
    a.add_argument("--master", default="local[*]")
    args = p.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.cmd == "prepare":
        feed.prepare(spark, args.data_dir)
        return 0
    if args.cmd == "run":
        if args.job not in job_names():
            print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
            return 2
        export(getattr(jobs, args.job)(spark, args.data_dir), args.out, args.format)
        return 0
    if args.cmd == "pack":
        pack = jobs.PLANNER_PACK
        if args.pack:
            with open(args.pack, encoding="utf-8") as f:
                pack = json.load(f)
        export(jobs.custom_pack_run(spark, args.data_dir, pack, parameters(args.settings)), args.out, args.format)
        return 0
    manifest = batch.analyze(spark, args.data_dir, args.out, kpis=lambda clean: jobs.kpi_snapshot(spark, args.data_dir, clean),
                             start=args.start, end=args.end)
    manifest.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
