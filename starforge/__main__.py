"""Command line: run a warehouse job or a named report against a folder of raw tables.

    python -m starforge refresh   --source /data/raw --root /shared/warehouse
    python -m starforge orders    --source /data/raw --root /shared/orders [--catch-up]
    python -m starforge query NAME --source /data/raw [--out /shared/reports/NAME]

``query`` runs any ``run_<NAME>`` job of the plans and prints the result, or
writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from starforge.session import build_session

QUERY_MODULES = ("starforge.plans.warehouse.build", "starforge.plans.warehouse.reports",
                 "starforge.plans.warehouse.checks", "starforge.plans.warehouse.analytics",
                 "starforge.plans.emissions.reports", "starforge.plans.orders.reports",
                 "starforge.streaming.jobs")


def find_query(name: str):
    for module in QUERY_MODULES:
        job = getattr(importlib.import_module(module), f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge")
    parser.add_argument("command", choices=["refresh", "orders", "query"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--source", required=True, help="folder of raw tables")
    parser.add_argument("--root", help="folder for the written tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--catch-up", action="store_true", help="load all batches in one pass")
    parser.add_argument("--out", help="write the query result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    spark = build_session(master=args.master)

    if args.command == "refresh":
        from starforge.plans.warehouse.build import refresh_warehouse
        _, results = refresh_warehouse(spark, args.source, args.root, fmt=args.format)
        for r in results:
            print(f"{r.layer}\t{r.table_name}\t{r.row_count}")
    elif args.command == "orders":
        from starforge.plans.orders.catchup import catch_up_load
        from starforge.plans.orders.load import run_incremental_load
        if args.catch_up:
            wh = catch_up_load(spark, args.source, args.root, fmt=args.format)
            for name in ("bronze", "silver", "dimension", "fact"):
                print(f"{name}\t{getattr(wh, name)().count()}")
        else:
            _, reports = run_incremental_load(spark, args.source, args.root, fmt=args.format)
            for r in reports:
                print(f"{r.batch_month}\t{r.bronze_rows}\t{r.silver_rows}\t{r.dim_expired}\t"
                      f"{r.dim_inserted}\t{r.fact_rows}")
    else:
        if not args.name:
            raise SystemExit("query needs a NAME")
        df = find_query(args.name)(spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
