"""shoplake: Spark-native analytics and export jobs for web-shop order data.

The package reads raw order and customer tables (Parquet or JDBC), validates,
cleans, labels and enriches orders, produces revenue, customer and data-quality
reports, and exports valid completed orders as monthly Parquet snapshots in a
Hive-style layout.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst can push filters into
the scan, prune columns and plan joins and aggregations for the cluster.
"""

__version__ = "0.1.0"
