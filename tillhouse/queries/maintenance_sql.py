"""DuckDB reference SQL for the ``maintenance`` queries. File counts are omitted."""

from tillhouse.queries.common_sql import MASTER_CTE, sales

SALES_AFTER_DELETE = """
SELECT * FROM trans_pos WHERE (arrived >= DATE '2023-01-01' AND (amt <= 0 OR spendby = 'voucher')) IS NOT TRUE"""

EXTREME_CUSTOMERS_SALES = """
WITH sizes AS (SELECT custno, count(*) AS n FROM trans_pos WHERE custno IS NOT NULL GROUP BY custno)
SELECT 'largest' AS lookup, * FROM trans_pos WHERE custno = (SELECT first(custno ORDER BY n DESC, custno) FROM sizes)
UNION ALL
SELECT 'smallest', * FROM trans_pos WHERE custno = (SELECT first(custno ORDER BY n, custno) FROM sizes)"""

TOTALS_AFTER_COMPACTION = """
SELECT arrived, count(*) AS row_count, count(DISTINCT custno) AS customer_count,
       coalesce(sum(txnno), 0)::DECIMAL(38,0) AS txnno_sum, 0::BIGINT AS overlapping_pairs
FROM trans_pos GROUP BY arrived"""

RETENTION_COUNTS = """
SELECT datadt, count(*) AS rows_before, datadt < DATE '2022-09-10' AS expired,
       count(*) FILTER (datadt >= DATE '2022-09-10') AS rows_after
FROM cust_ext GROUP BY datadt"""

RESET_COUNTS = f"""
WITH {sales()}, {MASTER_CTE}
SELECT 'raw_pos' AS table_name, count(*) AS rows_before, false AS survived, count(*) AS rows_after FROM sales
UNION ALL SELECT 'curated_pos', 2 * count(*), false, count(*) FROM sales WHERE NOT invalid
UNION ALL SELECT 'curated_consumer', count(*), true, count(*) FROM master"""

ERASURE_COUNTS = """
WITH lapsed AS (SELECT custno FROM cust_ext GROUP BY custno HAVING max(datadt) < DATE '2023-09-01'),
marked(table_name, erased) AS (
    SELECT 'consumer', custno IN (FROM lapsed) FROM consumer
    UNION ALL SELECT 'cust_ext', custno IN (FROM lapsed) FROM cust_ext
    UNION ALL SELECT 'trans_pos', custno IN (FROM lapsed) FROM trans_pos
    UNION ALL SELECT 'trans_online', customerid IN (FROM lapsed) FROM trans_online
    UNION ALL SELECT 'trans_mobile_channel', txnno IN (SELECT txnno FROM trans_pos SEMI JOIN lapsed USING (custno))
              FROM trans_mobile_channel)
SELECT name AS table_name, count(table_name) AS rows_before, count(*) FILTER (erased) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM unnest(['consumer', 'cust_ext', 'trans_pos', 'trans_online', 'trans_mobile_channel']) AS names(name)
LEFT JOIN marked ON table_name = name GROUP BY name"""
