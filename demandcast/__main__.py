"""Command line: ``spark-submit -m demandcast <command> --source DIR ...``.

Commands:

* ``nightly``  import, merge, forecast and publish one run (``--run-ts``, ``--save-stages``)
* ``forecast`` compute and write the forecast for one as-of date (``--as-of``)
* ``publish``  publish one run's result and stage tables (``--run-ts``)

The session comes from ``spark-submit``; set ``spark.checkpoint.dir`` to a
folder every executor can reach.  A failing step raises, so the process
exits with an error and later steps do not run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from pathlib import Path

from pyspark.sql import SparkSession

from demandcast.config import DEFAULT_RUN_TS
from demandcast.plans import forecast, runs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandcast")
    parser.add_argument("command", choices=["nightly", "forecast", "publish"])
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", default=None, help="output folder; default under spark.checkpoint.dir")
    parser.add_argument("--run-ts", type=int, default=DEFAULT_RUN_TS, help="run timestamp, epoch seconds")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="as-of date, yyyy-mm-dd")
    parser.add_argument("--save-stages", action="store_true", help="also publish every stage table")
    parser.add_argument("--jdbc-url", default=None, help="read source tables over JDBC instead of --source")
    parser.add_argument("--jdbc-properties", type=Path, default=None, help="JSON file with the connection's user, password and so on")
    parser.add_argument("--text-source", action="store_true", help="nightly: --source holds folders of tab-separated text")
    parser.add_argument("--text-output", action="store_true", help="nightly: publish the results as tab-separated text too")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"demandcast-{args.command}").getOrCreate()
    if args.command == "nightly":
        result = runs.nightly_forecast_run(
            spark,
            args.source,
            run_ts=args.run_ts,
            save_stages=args.save_stages,
            out_dir=args.out,
            jdbc_url=args.jdbc_url,
            jdbc_properties=json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else None,
            text_source=args.text_source,
            as_text=args.text_output,
        )
    elif args.command == "publish":
        result = runs.publish_run(spark, args.source, run_ts=args.run_ts, save_stages=args.save_stages, out_dir=args.out)
    else:
        kwargs = {"as_of": args.as_of} if args.as_of else {}
        result = forecast.demand_forecast(
            spark, args.source, save_stages=args.save_stages, work_dir=args.out, **kwargs
        )
    print(f"{args.command}: {result.count()} rows")


if __name__ == "__main__":
    main()
