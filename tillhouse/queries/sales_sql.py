"""DuckDB reference SQL for the ``sales`` queries that have exact results."""

from tillhouse.queries.common_sql import (
    TOTAL_AMOUNT,
    DAILY_CTES,
    CUSTOMER_DETAILS,
    MASTER_CTE,
    TODAY,
    events,
    sales,
)

CORRECTED_SALES = f"""
WITH {sales()}
SELECT * FROM (
    SELECT txnno, day AS txndt, custno, amt AS amount, category, coalesce(product, 'NA') AS product,
           city, state, spendby, arrived
    FROM sales WHERE txnno IS NOT NULL AND NOT invalid)
QUALIFY row_number() OVER (
    PARTITION BY txnno
    ORDER BY arrived DESC, amount DESC, txndt, custno, category, product, city, state, spendby) = 1"""

DAILY_TOTALS = f"""
WITH {sales()},
usable AS (SELECT * FROM sales WHERE txnno IS NOT NULL AND day IS NOT NULL AND isfinite(amt)),
counted AS (
    SELECT * FROM (SELECT *, true AS earlier FROM usable WHERE arrived < {TODAY} UNION ALL SELECT *, false FROM usable)
    QUALIFY row_number() OVER (PARTITION BY earlier, txnno ORDER BY arrived DESC, amt DESC, day DESC) = 1)
SELECT day AS txndt,
       count(*) FILTER (earlier) AS previous_count, coalesce(sum(amt) FILTER (earlier), 0) AS previous_amount,
       count(*) FILTER (NOT earlier) AS txn_count, coalesce(sum(amt) FILTER (NOT earlier), 0) AS amount
FROM counted GROUP BY day"""

SALES_WITH_CUSTOMER = f"""
WITH {sales()}, {DAILY_CTES}
SELECT txnno, day AS txndt, s.custno, amt, datadt, name, age, profession
FROM (SELECT * FROM sales WHERE day IS NOT NULL) s
ASOF LEFT JOIN (SELECT custno, {CUSTOMER_DETAILS}, datadt FROM daily) d ON s.custno = d.custno AND day >= datadt"""

SALES_WITH_LOCATION = f"""
WITH {events()},
earliest AS (
    SELECT txnno, count(*) OVER (PARTITION BY txnno) AS n, ts, point_lon AS lon, lat, town_name
    FROM events WHERE ts IS NOT NULL AND good_place
    QUALIFY row_number() OVER (PARTITION BY txnno ORDER BY ts, long, lat, town_name NULLS LAST) = 1)
SELECT txnno, custno, amt, coalesce(n, 0) AS sightings, ts, lon, lat, town_name
FROM trans_pos LEFT JOIN earliest USING (txnno)"""

SPEND_BY_SEGMENT = f"""
WITH {MASTER_CTE}
SELECT m.custno IS NOT NULL AS known, if(m.custno IS NULL, NULL, coalesce(m.profession, 'not provided')) AS profession,
       if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INT AS age_band,
       count(*) AS row_count, count(DISTINCT s.custno) AS customer_count, {TOTAL_AMOUNT} AS amount
FROM trans_pos s LEFT JOIN master m ON s.custno = m.custno GROUP BY ALL"""

SALES_ROLLUP = f"""
WITH {sales()}
SELECT CASE grouping(sale_year, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'total' END
           AS grain,
       sale_year, state, city, count(*) AS row_count, count(DISTINCT custno) AS customer_count, {TOTAL_AMOUNT} AS amount
FROM (SELECT *, year(day)::INT AS sale_year FROM sales WHERE day IS NOT NULL)
GROUP BY ROLLUP (sale_year, state, city) HAVING count(*) > 0"""
