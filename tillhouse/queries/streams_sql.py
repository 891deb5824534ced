"""DuckDB reference SQL for the ``streams`` queries. Surrogate keys are omitted, as they only need to be unique."""

from tillhouse.queries.common_sql import (
    DAILY_CTES,
    CUSTOMER_DETAILS,
    events,
    items,
    sales,
)

CUSTOMERS_WITH_FIRST_DATE = f"""
WITH {DAILY_CTES}
SELECT custno, {CUSTOMER_DETAILS}, datadt, first_datadt
FROM newest JOIN (SELECT custno, min(datadt) AS first_datadt FROM daily GROUP BY custno) USING (custno)"""

SALES_BY_SINK = f"""
WITH {sales()}
SELECT if(invalid, 'quarantine', 'curated') AS sink, txnno::DECIMAL(38,9) AS txnno, day AS txndt,
       if(invalid, sales.txndt, NULL) AS bad_txndt, custno, amt AS amount, category,
       coalesce(product, 'NA') AS product, city, state, spendby, arrived AS loaddt
FROM sales"""

DISTINCT_SALES = "SELECT DISTINCT * EXCLUDE (arrived) FROM trans_pos"

SALE_EVENT_PAIRS = f"""
WITH {sales()}, {events()}
SELECT txnno, s.day AS txndt, custno, amt, dt + (ts - e.day::TIMESTAMP) AS ts, activity, town_name
FROM sales s JOIN events e USING (txnno) WHERE good_hour AND dt - s.day IN (0, 1)"""

ITEMS_WITH_FURNITURE_COUNTS = f"""
WITH {items()}
SELECT customerid, productname, productcategory, productprice, productidint, prodidstr, arrived AS loaddt,
       if(productcategory = 'Furniture', 1, 0)::BIGINT AS furniture_copies
FROM items WHERE NOT invalid"""

ROUTED_EVENTS = f"""
WITH {events()}
SELECT year(day)::INT AS table_year, txnno::DECIMAL(38,9) AS txnno, day AS dt, ts, point_lon AS lon, point_lat AS lat,
       provider, activity, arrived AS loaddt
FROM routed"""

HOURLY_ACTIVITY = f"""
WITH {events()}
SELECT date_trunc('hour', ts) AS window_start, provider, count(*) AS event_count,
       count(*) FILTER (arrived - day > 31) AS late_count
FROM events WHERE ts IS NOT NULL GROUP BY ALL"""
