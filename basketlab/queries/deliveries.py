"""Order file ingestion queries: accepted records, per-file line counts and upserted orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.jobs import deliveries
from basketlab.plans.staging import new_work_folder
from basketlab.queries.sql_parts import CLEAN_ORDERS_CTE
from basketlab.sources.tables import GroceryTables


def ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered files into typed orders, quarantining lines that violate the schema."""
    return _run_ingestion(spark, folder)["accepted"]


INGEST_ORDER_FILES_SQL = r"""
WITH records AS (
    SELECT file_id, line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM order_files
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), texts AS (
    SELECT file_id, r.line_no,
        nullif(r.fields[list_position(h.fields, 'eval_set')], '') AS eval_set,
        [
            nullif(nullif(nullif(r.fields[list_position(h.fields, title)], ''), 'NA'), 'NaN')
            FOR title IN ['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day',
                'days_since_prior_order']
        ] AS numbers
    FROM records r JOIN records h USING (file_id)
    WHERE h.line_no = 1 AND r.line_no <> 1 AND len(r.fields) = len(h.fields)
)
SELECT file_id, line_no, try_cast(numbers[1] AS BIGINT) AS order_id,
    try_cast(numbers[2] AS BIGINT) AS user_id, eval_set,
    try_cast(numbers[3] AS INT) AS order_number, try_cast(numbers[4] AS INT) AS order_dow,
    try_cast(numbers[5] AS INT) AS order_hour_of_day,
    try_cast(numbers[6] AS DOUBLE) AS days_since_prior_order
FROM texts
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
    AND (numbers[4] IS NULL OR order_dow IS NOT NULL)
    AND (numbers[5] IS NULL OR order_hour_of_day IS NOT NULL)
    AND list_bool_and([regexp_full_match(digits, '-?[0-9]+') FOR digits IN numbers[1:5]])
    AND (numbers[6] IS NULL OR regexp_full_match(numbers[6], '-?[0-9]+(\.[0-9]+)?')
        AND isfinite(days_since_prior_order))
"""


def order_file_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the header, empty, accepted and rejected lines in each delivered file."""
    return _run_ingestion(spark, folder)["accounts"]


ORDER_FILE_ACCOUNTS_SQL = f"""
SELECT file_id, count(*) AS line_count,
    count(*) FILTER (line_no = 1 AND line_text <> '') AS header_lines,
    count(*) FILTER (line_text = '') AS empty_lines, count(order_id) AS accepted_lines,
    line_count - header_lines - empty_lines - accepted_lines AS rejected_lines
FROM order_files LEFT JOIN ({INGEST_ORDER_FILES_SQL}) USING (file_id, line_no)
GROUP BY file_id
"""


def upsert_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected orders and return the table, with the latest record per order."""
    orders_table = deliveries.OrderBook(spark, new_work_folder(spark, "orders"))
    orders_table.start_from(GroceryTables(spark, folder).orders)
    orders_table.merge(ingest_order_files(spark, folder))
    return orders_table.read()


UPSERT_DELIVERED_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT * EXCLUDE (file_id, line_no), file_id AS source_file_id
FROM (SELECT * FROM clean_orders UNION ALL BY NAME ({INGEST_ORDER_FILES_SQL}))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
"""


def _run_ingestion(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    file_lines = GroceryTables(spark, folder).order_files
    return deliveries.ingest_order_files(
        file_lines, new_work_folder(spark, "deliveries")
    )
