"""The warehouse's main run: ingest the feeds, load the facts, export the catalog, run the reports.

The warehouse folder holds the tables ``customers_data``, ``products_data``,
``order_lines`` and ``warehouse_facts`` (each ``<name>.parquet``, appended to in
place). Each step is one of the library's jobs; the reports are written as
Parquet folders under ``{out}/reports`` in report order, and the run
returns one row per step with the rows it produced, read from the written
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import ingest, load, reports
from martflow.plans.catalog import export_catalog
from martflow.sources.tables import read_facts, read_table, table_path

REPORTS = [
    ("top_products", lambda f, y: reports.top_products(f, y)),
    ("store_quarterly_growth", lambda f, y: reports.store_quarterly_growth(f, y)),
    ("supplier_contribution", lambda f, y: reports.supplier_contribution(f)),
    ("seasonal_sales", lambda f, y: reports.seasonal_sales(f)),
    ("revenue_volatility", lambda f, y: reports.revenue_volatility(f)),
    ("product_affinity", lambda f, y: reports.product_affinity(f)),
    ("revenue_rollup", lambda f, y: reports.revenue_rollup(f)),
    ("half_year_sales", lambda f, y: reports.half_year_sales(f)),
    ("revenue_spikes", lambda f, y: reports.revenue_spikes(f)),
    ("store_quarterly_sales", lambda f, y: reports.store_quarterly_sales(f)),
]
# The reports that need the facts of one year only.
ONE_YEAR = {"top_products", "store_quarterly_growth"}


def write_reports(facts: DataFrame, path: str, year: int, of_year: DataFrame | None = None) -> None:
    """Write each report as Parquet below ``path``; ``of_year`` holds at least the facts of ``year``."""
    for name, report in REPORTS:
        source = of_year if of_year is not None and name in ONE_YEAR else facts
        report(source, year).write.parquet(f"{path}/{name}")


def run_warehouse(spark: SparkSession, warehouse: str, landing: DataFrame, out: str,
                  year: int = 2019) -> DataFrame:
    """Run every step in order and return (step, name, rows) for each."""
    steps = []
    quarantine = f"{out}/quarantine"
    for name, fn in (("customers", ingest.ingest_customers), ("products", ingest.ingest_products),
                     ("transactions", ingest.ingest_transactions)):
        table = {"customers": "customers_data", "products": "products_data",
                 "transactions": "order_lines"}[name]
        fn(spark, landing, table_path(warehouse, table), quarantine)
    # Row counts of the ingest and export steps come from the written tables.
    steps.append(("ingest", "quarantine", spark.read.parquet(quarantine).count()))
    customers = read_table(spark, warehouse, "customers_data")
    products = read_table(spark, warehouse, "products_data")
    lines = read_table(spark, warehouse, "order_lines")
    facts_path = table_path(warehouse, "warehouse_facts")
    before = read_facts(spark, facts_path).count()
    facts = load.load_facts(spark, lines, products, customers, facts_path, unmatched_path=f"{out}/unmatched")
    steps.append(("load", "facts_added", facts.count() - before))
    catalog = export_catalog(spark, facts, customers, products, f"{out}/catalog_csv")
    steps.append(("export", "catalog", catalog.count()))
    write_reports(facts, f"{out}/reports", year, read_facts(spark, facts_path, year))
    for name, _ in REPORTS:
        steps.append(("report", name, spark.read.parquet(f"{out}/reports/{name}").count()))
    reports.publish_store_quarterly_sales(spark, facts_path)
    return spark.createDataFrame([(i + 1, s, n, c) for i, (s, n, c) in enumerate(steps)],
                                 "step int, stage string, name string, rows long")


def main(argv: list[str] | None = None) -> int:
    """python -m martflow.plans.warehouse_run WAREHOUSE LANDING_FOLDER OUT [--year 2019]"""
    import argparse

    from martflow.session import build_session
    from martflow.sources.landing import read_landing_folder

    parser = argparse.ArgumentParser(prog="martflow.plans.warehouse_run",
                                     description="Ingest, export, load and report over one warehouse folder.")
    parser.add_argument("warehouse", help="folder holding the warehouse tables as <name>.parquet (appended to)")
    parser.add_argument("landing", help="landing folder of customers*.csv, products*.csv, transactions*.csv")
    parser.add_argument("out", help="new folder for the catalog, the quarantine and the reports")
    parser.add_argument("--year", type=int, default=2019)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session("martflow-warehouse-run", master=args.master)
    steps = run_warehouse(spark, args.warehouse, read_landing_folder(spark, args.landing), args.out, args.year)
    steps.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
