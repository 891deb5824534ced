"""DuckDB reference SQL for the ``quality`` queries."""

from tillhouse.queries.common_sql import TOTAL_AMOUNT, OUTCOME, TODAY, events, sales

_FLAT_COLUMNS = {
    "trans_pos": "txnno txndt custno amt category product city state spendby arrived",
    "trans_mobile_channel": "txnno dt hour long lat net provider activity postal_code town_name arrived",
    "consumer": "custno firstname lastname age profession",
    "cust_ext": "custno firstname lastname age profession datadt arrived",
}

COLUMN_PROFILE = " UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, coalesce(max(alike), 0) AS top_count,
       if(typeof(min(v)) = 'VARCHAR', count(*) FILTER (trim(v::VARCHAR, ' ') = ''), NULL) AS blank_count,
       if(typeof(min(v)) = 'VARCHAR', max(length(v::VARCHAR))::INT, NULL) AS max_length
FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS alike FROM {table})"""
    for table, columns in _FLAT_COLUMNS.items()
    for column in columns.split()
)

RULE_VIOLATIONS = f"""
WITH {sales()}, {events()},
checks(rule_name, arrived, broken) AS (
    SELECT 'pos_date', arrived, invalid FROM sales
    UNION ALL SELECT 'pos_key', arrived, txnno IS NULL OR custno IS NULL FROM sales
    UNION ALL SELECT 'online_empty', arrived, products IS NULL OR len(products) = 0 FROM trans_online
    UNION ALL SELECT 'online_productid', arrived, true IN [
                  p.productid IS NOT NULL AND TRY_CAST(regexp_replace(p.productid, '[^0-9]', '', 'g') AS BIGINT) IS NULL
                  FOR p IN products] FROM trans_online
    UNION ALL SELECT 'mobile_hour', arrived, bad_hour FROM events
    UNION ALL SELECT 'mobile_coordinates', arrived, bad_place FROM events
    UNION ALL SELECT 'mobile_future', arrived, dt > {TODAY} FROM events)
SELECT rule_name, arrived, count(*) AS checked, count(*) FILTER (broken) AS violations FROM checks GROUP BY ALL"""

ORPHAN_KEYS = """
SELECT custno, count(*) FILTER (at_till) AS pos_rows, count(*) FILTER (NOT at_till) AS online_orders,
       min(arrived) AS first_arrived, max(arrived) AS last_arrived
FROM (SELECT custno, arrived, true AS at_till FROM trans_pos
      UNION ALL SELECT customerid, arrived, false FROM trans_online)
ANTI JOIN consumer USING (custno)
WHERE custno IS NOT NULL GROUP BY custno"""

ROUTING_AUDIT = f"""
WITH {events()}
SELECT {OUTCOME} AS outcome,
       year(dt)::INT AS source_year, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM events GROUP BY ALL"""

LOAD_RECONCILIATION = f"""
WITH {sales()}
SELECT arrived, outcome, count(*) AS row_count, {TOTAL_AMOUNT} AS amount, count(*) FILTER (arrived - day > 31) AS late_rows
FROM (
    SELECT *, CASE WHEN invalid THEN 'rejected' WHEN txnno IS NULL THEN 'no_key'
                   WHEN arrived = min(arrived) OVER (PARTITION BY txnno) THEN 'new'
                   WHEN arrived > min(arrived) OVER alike THEN 'resent' ELSE 'corrected' END AS outcome
    FROM sales WINDOW alike AS (PARTITION BY txnno, txndt, custno, amt, category, product, city, state, spendby))
GROUP BY ALL"""

DUPLICATE_REPORT = """
SELECT custno, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows, max(age) AS top_age,
       count(*) FILTER (age IS NOT DISTINCT FROM highest) AS candidates,
       CASE WHEN distinct_rows = 1 THEN 'copies' WHEN candidates > 1 THEN 'ambiguous' ELSE 'decided' END AS kind
FROM (SELECT *, max(age) OVER (PARTITION BY custno) AS highest
      FROM (SELECT *, count(*) AS n FROM consumer GROUP BY ALL))
GROUP BY custno HAVING sum(n) > 1"""
