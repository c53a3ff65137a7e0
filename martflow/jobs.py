"""Ready-to-run jobs over a warehouse folder.

Each job takes a session and the folder holding the warehouse's Parquet tables
(``customers_data``, ``products_data``, ``order_lines``, ``warehouse_facts``,
``landing_lines``) and returns a DataFrame. Jobs that write (loads, exports,
streams) put their output in a fresh folder below the session's shared
checkpoint folder, never into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import (analytics, baskets, customers, enrich, forecast, ingest, levels, load, master, mistyped,
                                prices, products, reports, sequences, sketches, star)
from martflow.plans import catalog
from martflow.session import run_dir
from martflow.sources import landing as feeds
from martflow.sources.tables import read_facts, read_table, table_path


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table, as its 14 columns."""
    return read_table(spark, folder, "warehouse_facts")


def facts_of_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """The facts for a report on ``year``: a table partitioned by order year opens only that year's files."""
    return read_facts(spark, table_path(folder, "warehouse_facts"), year)


# ---------------------------------------------------------------- reports

# The year of the reports on one year, unless the caller names another.
YEAR = 2019


def product_revenue_by_month_daytype(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product name, month and weekday/weekend within one year."""
    return reports.product_revenue_by_month_daytype(facts_of_year(spark, folder, YEAR), YEAR)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The k highest-revenue product names per month and day type in one year."""
    return reports.top_products(facts_of_year(spark, folder, YEAR), YEAR)


def store_quarterly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-on-quarter revenue growth per store within one year."""
    return reports.store_quarterly_growth(facts_of_year(spark, folder, YEAR), YEAR)


def supplier_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by store, supplier and product name; names as stored, never merged."""
    return reports.supplier_contribution(facts(spark, folder))


def seasonal_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product-name sales by season, years pooled; a null date counts as Winter."""
    return reports.seasonal_sales(facts(spark, folder))


def revenue_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month absolute revenue change per store and supplier id, years pooled."""
    return reports.revenue_volatility(facts(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders holding both products, for every co-purchased pair (product1 < product2)."""
    return reports.product_affinity(facts(spark, folder))


def top_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The k pairs bought together most often; ties by product1, then product2."""
    return reports.top_product_pairs(facts(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rolled up over store, supplier, product and year, with its grouping level."""
    return reports.revenue_rollup(facts(spark, folder))


def half_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product, stored name and half-year, years pooled."""
    return reports.half_year_sales(facts(spark, folder))


def revenue_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product revenue flagged 'Outlier' when above factor x the product's mean day."""
    return reports.revenue_spikes(facts(spark, folder))


def store_quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the replaceable view over the fact files and returns its rows."""
    return reports.publish_store_quarterly_sales(spark, table_path(folder, "warehouse_facts"))


# ---------------------------------------------------------------- master data

def customer_master_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id: the earliest load; ties by name, then gender (nulls first)."""
    return master.customer_master_current(read_table(spark, folder, "customers_data"))


def product_master_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product id: the earliest load; ties by the other columns in table order."""
    return master.product_master_current(read_table(spark, folder, "products_data"))


def customer_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers loaded with at least two distinct (name, gender) pairs."""
    return master.customer_version_conflicts(read_table(spark, folder, "customers_data"))


def product_redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products delivered with at least two distinct prices (null counts as a price)."""
    return master.product_redelivery_conflicts(read_table(spark, folder, "products_data"))


def supplier_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier ids that carry two or more names in the current product master."""
    return master.supplier_name_conflicts(read_table(spark, folder, "products_data"))


# ---------------------------------------------------------------- enrichment and loads

def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"),
            read_table(spark, folder, "customers_data"))


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The lines whose product is in the product master, with the 14 fact columns."""
    lines, product_rows, customer_rows = _inputs(spark, folder)
    return enrich.enrich(lines, product_rows, customer_rows)


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The lines whose product id is null or in no product row; columns unchanged."""
    return enrich.unmatched(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"))


def unmatched_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volume of each unknown product id in the feed (null ids form one row)."""
    return enrich.unmatched_product_summary(read_table(spark, folder, "order_lines"),
                                            read_table(spark, folder, "products_data"))


def rebuild_facts_from_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fresh fact table from all transactions in a new folder and return it."""
    lines, product_rows, customer_rows = _inputs(spark, folder)
    out = run_dir(spark, "rebuild")
    return load.rebuild_facts(spark, lines, product_rows, customer_rows, f"{out}/facts",
                              unmatched_path=f"{out}/unmatched")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: lines, unmatched, already stored, duplicates and newly loaded."""
    return load.load_reconciliation(read_table(spark, folder, "order_lines"),
                                    read_table(spark, folder, "products_data"), facts(spark, folder))


# ---------------------------------------------------------------- landing files

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows with their file name and line number."""
    return read_table(spark, folder, "landing_lines")


def parse_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows with their file name and line number."""
    return feeds.parse_feed(_landing(spark, folder), feeds.CUSTOMERS)


def parse_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows with their file name and line number."""
    return feeds.parse_feed(_landing(spark, folder), feeds.PRODUCTS)


def parse_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows with their file name and line number."""
    return feeds.parse_feed(_landing(spark, folder), feeds.TRANSACTIONS)


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rejected lines to a quarantine table in a new folder and returns them."""
    out = run_dir(spark, "quarantine")
    ingest.quarantine(spark, feeds.rejects(_landing(spark, folder)), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing file: line counts, header check, accepted and rejected lines."""
    return feeds.file_audit(_landing(spark, folder))


# ---------------------------------------------------------------- fact summaries

def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: first date, smallest customer id, lines, units, value, stores."""
    return analytics.order_summary(facts(spark, folder))


def monthly_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and average order value per calendar month (undated orders left out)."""
    return analytics.monthly_order_value(facts(spark, folder))


def store_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, orders and lines per store and day (a null date is its own day)."""
    return analytics.store_daily_revenue(facts(spark, folder))


def customer_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue and first and last order date per customer id (0 included)."""
    return analytics.customer_revenue_summary(facts(spark, folder))


def supplier_yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, distinct products and stores per supplier id and year."""
    return analytics.supplier_yearly_revenue(facts(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each price a product sold at, with its first and last date, lines and units."""
    return analytics.product_price_history(facts(spark, folder))


def product_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product and calendar month against the month just before (across years)."""
    return analytics.product_monthly_growth(facts(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per basket size (rows per order)."""
    return analytics.basket_size_distribution(facts(spark, folder))


def facts_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious fact rows per year: missing customers or names, zero quantities, bad totals."""
    return analytics.facts_quality_audit(facts(spark, folder), read_table(spark, folder, "customers_data"))


def time_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lines whose trimmed day key is null or differs from the date as yyyyMMdd."""
    return analytics.time_id_mismatches(read_table(spark, folder, "order_lines"))


# ---------------------------------------------------------------- catalog export

def export_purchased_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Writes who bought which product, with current master data, as CSV in a new folder and returns it read back."""
    out = run_dir(spark, "catalog")
    return catalog.export_catalog(spark, facts(spark, folder), read_table(spark, folder, "customers_data"),
                                  read_table(spark, folder, "products_data"), f"{out}/catalog_csv")


# ---------------------------------------------------------------- products, star schema, restated names

def product_sales_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue of each product by the buyer's gender."""
    return products.product_sales_by_gender(facts(spark, folder))


def product_affinity_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders holding both products from the same store, to plan store layouts."""
    return products.product_affinity_by_store(facts(spark, folder))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue in the 28 days before and from each price change."""
    return products.price_change_impact(facts(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the facts as a star schema in a new folder, checks it and returns the product dimension."""
    return star.build_star_schema(spark, facts(spark, folder), run_dir(spark, "star"))


def restate_fact_names(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the facts with the masters' current names in a new folder and returns them."""
    target = f"{run_dir(spark, 'restated')}/facts"
    stored = facts(spark, folder)
    restated = star.restate_names(stored, read_table(spark, folder, "products_data"), read_table(spark, folder, "customers_data"))
    load.write_whole_table(restated, target, tasks=load.tasks_for(stored))
    return read_facts(spark, target)


# ---------------------------------------------------------------- sketches, baskets, customers, forecast

def approx_distinct_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers (customer 0 = none recorded, not counted) per store and year."""
    return sketches.approx_distinct_customers_by_store(facts(spark, folder))


def approx_sale_quantiles_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of line sale amounts per store."""
    return sketches.approx_sale_quantiles_by_store(facts(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least ``share`` of the fact rows, with their row counts."""
    return sketches.approx_top_products(facts(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set contained in at least ceil(min_support x orders) baskets."""
    return baskets.frequent_itemsets(facts(spark, folder))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 'antecedent -> one product' from the frequent sets, with support, confidence and lift."""
    return baskets.association_rules(facts(spark, folder))


def product_co_purchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the graph joining products bought together in >= min_orders orders."""
    return baskets.co_purchase_components(facts(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer pairs (customer1 < customer2) whose product sets have Jaccard similarity >= threshold."""
    return customers.similar_customers(facts(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers on log-scaled, standardised recency, frequency and monetary value."""
    return customers.customer_segments(facts(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k products per customer not yet bought, scored by implicit-feedback ALS."""
    return customers.product_recommendations(facts(spark, folder))


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast revenue per store for the ``horizon`` months after the table's last month."""
    return forecast.store_revenue_forecast(facts(spark, folder))


def supplier_share_of_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier id's share of its store's revenue per year, with its rank in the store-year."""
    return analytics.supplier_share_of_store(facts(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts: of the customers whose first order fell in a month, how many ordered n months later."""
    return analytics.customer_cohort_retention(facts(spark, folder))


# ---------------------------------------------------------------- prices in force, lasting changes, sequences

def sales_at_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sale with the product price in force on its day."""
    return prices.sales_at_price_in_force(facts(spark, folder), read_table(spark, folder, "products_data"))


def enrich_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the product row that was the latest one delivered when the line arrived."""
    return prices.enrich_as_of_arrival(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"))


def likely_products_for_unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each unknown product id of the feed with the known products one typing error away."""
    return mistyped.likely_products(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"))


def lasting_revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product's daily revenue moved to a level that lasted for at least 90 days."""
    return levels.lasting_revenue_changes(facts(spark, folder))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of products that at least a tenth of all customers bought one after another."""
    return sequences.purchase_sequences(facts(spark, folder))
