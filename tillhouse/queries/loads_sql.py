"""DuckDB reference SQL for the ``loads`` queries. Surrogate keys are omitted because they only need to be unique."""

from tillhouse.queries.common_sql import (
    DAILY_CTES,
    OUTCOME,
    TODAY,
    events,
    items,
    sales,
)

_SALE_DETAILS = "custno, amt AS amount, category, coalesce(product, 'NA') AS product, city, state, spendby"
_NUMBER, _YEAR = "[0-9][0-9]?", "[0-9]{4}"
_TIME = "([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){1,2}"

SALES_AFTER_RELEASE = f"""
WITH {sales()},
reread AS (
    SELECT *, CASE WHEN regexp_full_match(txndt, '{_NUMBER}/{_NUMBER}/{_YEAR}') THEN try_strptime(txndt, '%m/%d/%Y')
                   WHEN regexp_full_match(txndt, '{_YEAR}-{_NUMBER}-{_NUMBER}') THEN try_strptime(txndt, '%Y-%m-%d')
                   WHEN regexp_full_match(txndt, '{_NUMBER}-{_NUMBER}-{_YEAR} {_TIME}')
                   THEN try_strptime(split_part(txndt, ' ', 1), '%m-%d-%Y') END::DATE AS other_day,
           coalesce(year(other_day) > 0, false) AS released
    FROM sales)
SELECT if(invalid AND NOT released, 'quarantine', 'curated') AS sink, txnno::DECIMAL(38,9) AS txnno,
       if(released, other_day, day) AS txndt, if(invalid AND NOT released, reread.txndt, NULL) AS bad_txndt,
       {_SALE_DETAILS}, {TODAY} + released::INT AS loaddt
FROM reread"""

EVENTS_AFTER_RELEASE = f"""
WITH {events()},
judged AS (
    SELECT *, coalesce(NOT invalid AND year(day) >= 2021, false) AS loaded,
           coalesce(abs(lat) > 90 AND abs(lat) <= 180 AND abs(long) <= 90 AND NOT bad_hour AND year(day) >= 2021,
                    false) AS released
    FROM events)
SELECT if(loaded OR released, year(day), NULL)::INT AS table_year, if(loaded OR released, NULL, {OUTCOME}) AS reason,
       txnno::DECIMAL(38,9) AS txnno, if(loaded OR released, day, dt) AS dt,
       CASE WHEN loaded THEN point_lon WHEN released THEN lat ELSE long END AS lon,
       CASE WHEN loaded THEN point_lat WHEN released THEN long ELSE lat END AS lat,
       net, provider, activity, postal_code, town_name, {TODAY} + released::INT AS loaddt
FROM judged"""

MIGRATED_SALES = f"""
WITH {sales()}
SELECT txnno::DECIMAL(38,9) AS txnno, day AS txndt, {_SALE_DETAILS}, arrived + TIME '10:23:10' AS loadts,
       arrived AS loaddt
FROM sales WHERE NOT invalid"""

LEDGER = f"""
WITH {sales()}, {items()}
SELECT 'till' AS channel, txnno::DECIMAL(38,9) AS txnno, day AS txndt, custno, category,
       coalesce(product, 'NA') AS product, NULL AS productidint, amt AS amount, NULL AS productprice, spendby,
       arrived AS loaddt
FROM sales WHERE NOT invalid
UNION ALL
SELECT 'web', NULL, NULL, customerid, productcategory, productname, productidint, NULL, productprice, NULL, arrived
FROM items WHERE NOT invalid"""

SALES_WITH_DIMENSION = f"""
WITH {DAILY_CTES},
early_placeholders AS (
    SELECT custno FROM trans_pos WHERE arrived < DATE '2023-09-01'
    EXCEPT SELECT custno FROM cust_ext WHERE arrived < DATE '2023-09-01')
SELECT txnno, amt, trans_pos.arrived, custno, age, if(datadt IS NULL, NULL, coalesce(profession, 'na')) AS profession,
       CASE WHEN custno IS NULL THEN 'anonymous' WHEN datadt IS NULL THEN 'placeholder'
            WHEN custno IN (FROM early_placeholders) THEN 'completed' ELSE 'known' END AS status
FROM trans_pos LEFT JOIN newest USING (custno)"""

TRANSFERRED_EXTRACTS = """
SELECT *, array_to_string([
    CASE WHEN field = '' OR regexp_matches(field, '[;"]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE coalesce(field, '') END
    FOR field IN [custno::VARCHAR, firstname, lastname, age::VARCHAR, profession, datadt::VARCHAR, arrived::VARCHAR]
], ';') AS line
FROM cust_ext
WHERE NOT regexp_matches(concat(firstname, lastname, profession), '[\\r\\n]')
  AND year(datadt) BETWEEN 1 AND 9999 AND year(arrived) BETWEEN 1 AND 9999"""
