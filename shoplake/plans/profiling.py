"""Data-quality profiles of the raw tables: statuses, duplicates, versions,
late loads, suspicious dates, names, country codes and validation rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import text
from shoplake.functions.dates import micros_between, month_text, ntz_literal
from shoplake.operators.joins import orders_with_customers
from shoplake.operators.quality import prepare_orders, validate_orders
from shoplake.operators.versions import conflicting_versions, duplicate_rows
from shoplake.plans import presets
from shoplake.schema import HIGH_VALUE_THRESHOLD, INVALID, KNOWN_STATUSES
from shoplake.sources.tables import read_customers, read_orders

MICROS_PER_DAY = 86_400_000_000


def status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status value with its row count and whether it is known."""
    orders = read_orders(spark, tables_dir)
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_known", F.coalesce(F.col("status").isin(list(KNOWN_STATUSES)), F.lit(False))
    )


def status_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per order month and raw status value."""
    orders = read_orders(spark, tables_dir)
    return orders.groupBy(month_text(F.col("ordered_at")).alias("month"), "status").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows occurring more than once with every value equal."""
    return duplicate_rows(read_orders(spark, tables_dir))


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with two or more distinct rows, their statuses and the
    status of the most recently written version."""
    return conflicting_versions(read_orders(spark, tables_dir))


def late_loaded_orders(spark: SparkSession, tables_dir: str, delay_days: int = 7) -> DataFrame:
    """Per order month, rows written more than ``delay_days`` after the order."""
    orders = read_orders(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    delay = micros_between(F.col("ordered_at"), F.col("updated_at"))
    return orders.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(delay_days * MICROS_PER_DAY)).alias("late_rows"),
        (F.max(delay).cast("double") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
    )


# Orders before this instant are implausibly old.
OLDEST_PLAUSIBLE = dt.datetime(2000, 1, 1)


def suspicious_order_dates(spark: SparkSession, tables_dir: str, as_of: dt.date = presets.AS_OF) -> DataFrame:
    """Rows per first matching date category: missing, before_2000, future
    (from the midnight after ``as_of``), midnight or normal."""
    ts = F.col("ordered_at")
    future = ntz_literal(as_of + dt.timedelta(days=1))
    midnight = ts == F.to_date(ts).cast("timestamp_ntz")
    category = (
        F.when(ts.isNull(), "missing")
        .when(ts < ntz_literal(OLDEST_PLAUSIBLE), "before_2000")
        .when(ts >= future, "future")
        .when(midnight, "midnight")
        .otherwise("normal")
    )
    return read_orders(spark, tables_dir).groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("rows"))


# Names longer than this many code points are flagged as long.
LONG_NAME = 100


def customer_name_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per name issue; a name can count in several categories."""
    name = F.col("full_name")
    checks = [
        ("null", name.isNull()),
        ("empty", name == ""),
        ("blank", text.is_blank(name)),
        ("padded", text.is_padded(name)),
        ("double_space", text.has_double_space(name)),
        ("not_nfc", text.is_not_nfc(name)),
        ("long", F.length(name) > LONG_NAME),
    ]
    counts = read_customers(spark, tables_dir).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("category"), F.col(k).alias("customers")) for k, _ in checks])).alias("s")
    )
    return stacked.select("s.category", "s.customers").filter(F.col("customers") > 0)


def country_code_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country values that are NULL or not two ASCII upper-case letters."""
    country = F.col("country")
    bad = read_customers(spark, tables_dir).filter(country.isNull() | ~text.is_two_letter_code(country))
    return bad.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def validation_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of invalid order rows per order month (NULL month included)."""
    tagged = validate_orders(orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir)))
    monthly = tagged.groupBy(month_text(F.col("ordered_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("validation_status") == INVALID).alias("invalid_rows")
    )
    return monthly.withColumn("invalid_pct", F.col("invalid_rows").cast("double") * 100.0 / F.col("rows").cast("double"))


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = orders_with_customers(read_orders(spark, tables_dir), read_customers(spark, tables_dir))
    return prepare_orders(joined, presets.PROCESSED_AT)


def size_labels_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid completed orders per month and size label."""
    prepared = _prepared(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    return prepared.groupBy(month_text(F.col("ordered_at")).alias("month"), "order_size_label").agg(
        F.count(F.lit(1)).alias("orders")
    )


def high_value_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid completed orders above 500 per customer country."""
    by_country = _prepared(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("total_amount") > HIGH_VALUE_THRESHOLD).alias("high_value_orders"),
    )
    return by_country.withColumn(
        "high_value_pct", F.col("high_value_orders").cast("double") * 100.0 / F.col("orders").cast("double")
    )


# Reference SQL (DuckDB), over views named after the tables.

STATUS_VALUES_SQL = """
SELECT status, count(*) AS rows, coalesce(status IN ('completed', 'pending', 'cancelled', 'refunded'), false) AS is_known
FROM shop_orders GROUP BY status
"""

STATUS_MIX_BY_MONTH_SQL = """
SELECT strftime(ordered_at, '%Y-%m') AS month, status, count(*) AS rows FROM shop_orders GROUP BY 1, 2
"""

DUPLICATE_ORDER_ROWS_SQL = """
SELECT order_id, customer_id, ordered_at, status, total_amount, updated_at, count(*) AS copies
FROM shop_orders GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_ORDER_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT order_id, status AS latest_status FROM d
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT order_id, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses,
       any_value(l.latest_status) AS latest_status
FROM d JOIN l USING (order_id) GROUP BY order_id HAVING count(*) >= 2
"""

LATE_LOADED_ORDERS_SQL = """
SELECT strftime(ordered_at, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE updated_at > ordered_at + INTERVAL 7 DAY) AS late_rows,
       CAST(max(date_diff('microsecond', ordered_at, updated_at)) AS DOUBLE) / 86400000000.0 AS max_delay_days
FROM shop_orders WHERE ordered_at IS NOT NULL GROUP BY 1
"""

SUSPICIOUS_ORDER_DATES_SQL = """
SELECT CASE WHEN ordered_at IS NULL THEN 'missing'
            WHEN ordered_at < TIMESTAMP '2000-01-01 00:00:00' THEN 'before_2000'
            WHEN ordered_at >= TIMESTAMP '2027-01-01 00:00:00' THEN 'future'
            WHEN ordered_at = date_trunc('day', ordered_at) THEN 'midnight'
            ELSE 'normal' END AS category, count(*) AS rows
FROM shop_orders GROUP BY 1
"""

COUNTRY_CODE_ISSUES_SQL = """
SELECT country, count(*) AS customers FROM shop_customers
WHERE country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}') GROUP BY 1
"""

_TAGGED = """
SELECT o.*, c.full_name, c.country,
       coalesce(o.customer_id IS NOT NULL AND c.full_name IS NOT NULL AND c.full_name <> ''
                AND o.status IN ('completed', 'pending', 'cancelled', 'refunded')
                AND o.total_amount IS NOT NULL AND o.total_amount >= 0, false) AS ok
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
"""

VALIDATION_RATE_BY_MONTH_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS invalid_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS invalid_pct
FROM ({_TAGGED}) t GROUP BY 1
"""

SIZE_LABELS_BY_MONTH_SQL = f"""
SELECT strftime(ordered_at, '%Y-%m') AS month,
       CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
            WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label, count(*) AS orders
FROM ({_TAGGED}) t WHERE ok AND status = 'completed' AND ordered_at IS NOT NULL GROUP BY 1, 2
"""

HIGH_VALUE_SHARE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS orders, count(*) FILTER (WHERE total_amount > 500) AS high_value_orders,
       CAST(count(*) FILTER (WHERE total_amount > 500) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS high_value_pct
FROM ({_TAGGED}) t WHERE ok AND status = 'completed' GROUP BY 1
"""

CUSTOMER_NAME_ISSUES_SQL = """
WITH c AS (
  SELECT full_name AS n,
         full_name IS NOT NULL AND length(full_name) > 0 AND regexp_full_match(full_name, '[ \\t\\n\\r]+') AS blank
  FROM shop_customers
), k AS (
  SELECT 'null' AS category, count(*) FILTER (WHERE n IS NULL) AS customers FROM c
  UNION ALL SELECT 'empty', count(*) FILTER (WHERE n = '') FROM c
  UNION ALL SELECT 'blank', count(*) FILTER (WHERE blank) FROM c
  UNION ALL SELECT 'padded', count(*) FILTER (WHERE NOT blank AND regexp_matches(n, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) FROM c
  UNION ALL SELECT 'double_space', count(*) FILTER (WHERE contains(n, '  ')) FROM c
  UNION ALL SELECT 'not_nfc', count(*) FILTER (WHERE nfc_normalize(n) <> n) FROM c
  UNION ALL SELECT 'long', count(*) FILTER (WHERE length(n) > 100) FROM c
)
SELECT category, customers FROM k WHERE customers > 0
"""


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders move between statuses: per pair of consecutive distinct
    versions of one order (by ``updated_at``, NULL oldest, exact copies
    collapsed), the number of such steps from one raw status to the next.

    The window is partitioned by ``order_id``; an order has a handful of
    versions, so no partition grows with the data."""
    from pyspark.sql import Window

    from shoplake.operators.versions import ORDER_COLUMNS

    versions = read_orders(spark, tables_dir).select(*ORDER_COLUMNS).distinct()
    order = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc_nulls_first(), F.col("status").asc_nulls_first())
    steps = versions.select(F.lag("status").over(order).alias("from_status"), F.col("status").alias("to_status"),
                            F.row_number().over(order).alias("_n"))
    return steps.filter(F.col("_n") > 1).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


# A day is a volume drop when its orders fall below this share of the
# average of the seven calendar days before it ...
DROP_SHARE = 0.2
# ... and that average is at least this many orders a day.
DROP_MIN_AVERAGE = 5


def order_volume_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose orders placed (all statuses, repeated rows counted) fall
    below a fifth of the average of the seven calendar days before, while
    that average is at least five orders a day: the trace an outage of the
    order extract leaves.  Days without any order count as zero, so a total
    outage shows too.  The window runs over one row per calendar day."""
    from pyspark.sql import Window

    orders = read_orders(spark, tables_dir).filter(F.col("ordered_at").isNotNull())
    daily = orders.groupBy(F.to_date("ordered_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    calendar = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    daily = calendar.join(daily, "day", "left").select("day", F.coalesce("orders", F.lit(0)).alias("orders"))
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    before = Window.orderBy(day_number).rangeBetween(-7, -1)
    scored = daily.withColumn("trailing_7d_avg", F.coalesce(F.sum("orders").over(before), F.lit(0)).cast("double") / 7.0)
    return scored.filter(
        (F.col("trailing_7d_avg") >= DROP_MIN_AVERAGE) & (F.col("orders") < F.col("trailing_7d_avg") * DROP_SHARE)
    )


ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM shop_orders),
s AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at ASC NULLS FIRST, status ASC NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions FROM s WHERE n > 1 GROUP BY 1, 2
"""

ORDER_VOLUME_DROPS_SQL = """
WITH found AS (SELECT CAST(ordered_at AS DATE) AS day, count(*) AS orders FROM shop_orders
               WHERE ordered_at IS NOT NULL GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM found),
d AS (SELECT day, coalesce(orders, 0) AS orders FROM calendar LEFT JOIN found USING (day)),
t AS (SELECT day, orders,
             CAST(coalesce(sum(orders) OVER (ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                             AND INTERVAL 1 DAY PRECEDING), 0) AS DOUBLE) / 7.0 AS trailing_7d_avg
      FROM d)
SELECT day, orders, trailing_7d_avg FROM t WHERE trailing_7d_avg >= 5 AND orders < trailing_7d_avg * 0.2
"""
