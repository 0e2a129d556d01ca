"""Run one job from the command line and write its result as Parquet.

    python -m sunledger <job> <tables_dir> <output_dir> [--master URL] [--now TIME] [--cutover TIME] [--store DIR]
    python -m sunledger --list

``<job>`` is the name of a ``run_<job>`` function in ``sunledger.plans``
(for example ``daily_report`` or ``fleet_dashboard``).  On a cluster, set
``spark.checkpoint.dir`` to a shared folder for the jobs that write tables.
Jobs that maintain a site's own tables (such as ``report_day``) take their
folder as ``--store``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from datetime import datetime

import sunledger.plans
from sunledger.session import build_session


OPTIONS = ("now", "cutover", "store")


def _required(job) -> set[str]:
    """Parameters without a default, besides the session and the tables folder."""
    return {name for name, p in list(inspect.signature(job).parameters.items())[2:] if p.default is p.empty}


def available_jobs() -> dict:
    """Job name -> ``run_<name>`` function of the plans modules."""
    jobs = {}
    for module_info in pkgutil.iter_modules(sunledger.plans.__path__):
        module = importlib.import_module(f"sunledger.plans.{module_info.name}")
        for attr in dir(module):
            job = getattr(module, attr)
            if attr.startswith("run_") and getattr(job, "__module__", None) == module.__name__ and _required(job) <= set(OPTIONS):
                jobs[attr[len("run_"):]] = job
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sunledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    for moment in ("now", "cutover"):
        parser.add_argument(f"--{moment}", type=datetime.fromisoformat, help="UTC, for the jobs that take it")
    parser.add_argument("--store", help="folder of stored tables, for the jobs that maintain them")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not (args.tables_dir and args.output_dir):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(jobs))}")
    given = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    if missing := _required(jobs[args.job]) - given.keys():
        parser.error(f"{args.job} needs --{' and --'.join(sorted(missing))}")
    spark = build_session(args.master, app_name=f"sunledger-{args.job}")
    jobs[args.job](spark, args.tables_dir, **given).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
