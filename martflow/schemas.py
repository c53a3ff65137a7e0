"""Table schemas of the warehouse.

Names are snake_case. Money is decimal so sums do not depend on partitioning.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(10, 2)),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("time_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(10, 2)),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("total_sale", T.DecimalType(18, 2)),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FACT_COLUMNS = FACTS.fieldNames()
ORDER_LINE_COLUMNS = ORDER_LINES.fieldNames()
FACT_KEY = ["order_id", "product_id"]
PRODUCT_ATTRIBUTES = ["product_name", "product_price", "supplier_id", "supplier_name",
                      "store_id", "store_name"]
CUSTOMER_ATTRIBUTES = ["customer_name", "gender"]

# Partition column of the fact table on disk.
ORDER_YEAR = "order_year"
