"""Run one job over a folder of shop exports from the command line.

    spark-submit --py-files orderlens.zip orderlens/__main__.py daily_sales /data/shop
    python -m orderlens customer_metrics /data/shop --output /data/out/cm
    python -m orderlens daily_sales /data/shop --show 20

With ``--output`` the result is written as Parquet to a new folder (an
existing one is an error);
otherwise ``--show`` rows are printed. Any extra ``--param name=value`` is
passed to the job (for example ``--param as_of=2026-07-01``). A job whose checks
fail reports them all and then exits with an error.
"""

from __future__ import annotations

import argparse
import inspect

from orderlens import runs
from orderlens.plans.quality import enforce


def available() -> list[str]:
    return sorted(n for n, f in vars(runs).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and f.__module__ == runs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from orderlens.session import configure

    spark = configure(SparkSession.builder.appName(f"orderlens-{args.job}")).getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    for key in ("k", "min_orders", "horizon_days", "seed"):
        if key in params:
            params[key] = int(params[key])
    for key in ("share", "min_confidence"):
        if key in params:
            params[key] = float(params[key])
    df = getattr(runs, args.job)(spark, args.tables_dir, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    if "passed" in df.columns:
        enforce(df)


if __name__ == "__main__":
    main()
