"""DuckDB reference SQL for the ``curation`` queries. Surrogate keys are omitted because they only need to be unique."""

from tillhouse.queries.common_sql import (
    AUDIT_COLUMNS,
    CLOCK,
    MASTER_CTE,
    TODAY,
    events,
    items,
    sales,
)

_CURATED_ROWS = f"""{MASTER_CTE}, {sales()}, {items()}, {events()},
curated(table_name, id, day) AS (
    SELECT 'consumer_full_load', custno, NULL::DATE FROM master
    UNION ALL SELECT 'trans_online_part', productidint, NULL FROM items WHERE NOT invalid
    UNION ALL SELECT 'trans_online_part_furniture', productidint, NULL
              FROM items WHERE NOT invalid AND productcategory = 'Furniture'
    UNION ALL SELECT 'trans_pos_part_cluster', txnno, day FROM sales WHERE NOT invalid
    UNION ALL SELECT 'trans_mobile_autopart_' || year(day), txnno, day FROM routed)"""

CONTROL_TOTALS = f"""
WITH {_CURATED_ROWS}
SELECT name AS table_name, count(table_name) AS row_count, coalesce(sum(id), 0)::DECIMAL(38,0) AS id_sum,
       CASE WHEN count(table_name) > 0 THEN {CLOCK} END AS loadts
FROM unnest(['consumer_full_load', 'trans_online_part', 'trans_online_part_furniture', 'trans_pos_part_cluster',
             'trans_mobile_autopart_2021', 'trans_mobile_autopart_2022', 'trans_mobile_autopart_2023']) AS names(name)
LEFT JOIN curated ON table_name = name GROUP BY name"""

ROWS_PER_TABLE_AND_MONTH = f"""
WITH {_CURATED_ROWS}
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count FROM curated GROUP BY ALL"""

CURATED_CONSUMERS = f"""
WITH {MASTER_CTE}
SELECT custno, firstname || ' ' || lastname AS fullname, age, TRY_CAST(2023 - age::HUGEINT AS BIGINT) AS yearofbirth,
       coalesce(profession, 'not provided') AS profession, {AUDIT_COLUMNS}
FROM master"""

CURATED_ITEMS = f"""
WITH {items()}
SELECT customerid, productname, productcategory, productprice, productidint, prodidstr, {AUDIT_COLUMNS}
FROM items WHERE NOT invalid"""

FURNITURE_ITEMS = f"""
WITH {items()}
SELECT customerid, productname, productcategory, productprice, productidint, prodidstr,
       {TODAY} AS loaddt, true AS in_parent
FROM items WHERE NOT invalid AND productcategory = 'Furniture'"""

BACKFILL_TOTALS = f"""
WITH {items()}
SELECT arrived AS loaddt, productcategory, count(*) AS row_count, count(*) AS key_count,
       coalesce(sum(productprice), 0)::DECIMAL(38,0) AS price_sum
FROM items WHERE NOT invalid AND arrived > (SELECT min(arrived) FROM trans_online) GROUP BY ALL"""

NUMBERED_ITEMS = f"""
WITH {items()}
SELECT arrived, customerid, productname, productcategory, productprice, productid,
       row_number() OVER (PARTITION BY arrived, customerid, productname, productcategory, productprice, productid)
           AS occurrence,
       productidint, CASE WHEN arrived = (SELECT max(arrived) FROM trans_online) THEN true END AS same_on_rerun
FROM items"""

CURATED_SALES = f"""
WITH {sales()}
SELECT txnno::DECIMAL(38,9) AS txnno, day AS txndt, custno, amt AS amount, category,
       coalesce(product, 'NA') AS product, city, state, spendby, {AUDIT_COLUMNS}
FROM sales WHERE NOT invalid"""

LEGACY_LAYOUT_SALES = f"""
SELECT * REPLACE (product AS category, category AS product) FROM ({CURATED_SALES})"""
