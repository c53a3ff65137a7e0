"""martflow: a retail sales warehouse built on Spark DataFrames.

The library cleans customer, product and transaction feeds, enriches transactions
with master data, loads them into a fact table without duplicates (in batch or as
a stream) and answers the warehouse's OLAP reports. Every job is a function that
takes DataFrames (or paths) and returns a DataFrame, so Catalyst plans the whole
pipeline and the work runs distributed on the executors.
"""

__version__ = "0.1.0"
