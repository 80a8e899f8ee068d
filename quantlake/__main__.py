"""Run one job from the command line.

    python -m quantlake JOB DATA_DIR [--out DIR] [--as-of TS] [--run-time TS]
                        [--write PATH] [--show N]

or the same arguments after ``spark-submit -m``-style launchers that call
this module. The result is written as Parquet to ``--write`` when given,
otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from quantlake import jobs


def _job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns = sig.return_annotation
        if returns not in (inspect.Signature.empty, "DataFrame"):
            continue  # helpers returning a path or a time, not a result
        if list(sig.parameters)[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quantlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", dest="out_dir")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat)
    parser.add_argument("--run-time", type=dt.datetime.fromisoformat)
    parser.add_argument("--write")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quantlake-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {
        key: value
        for key, value in (("out_dir", args.out_dir), ("as_of", args.as_of),
                           ("run_time", args.run_time))
        if value is not None and key in accepted
    }
    result = fn(spark, args.data_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
