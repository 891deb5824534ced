"""DuckDB reference SQL for the ``landing`` queries."""

from tillhouse.queries.common_sql import events, items, sales
from tillhouse.queries.files_sql import (
    CONSUMER_LINES,
    CUST_DAILY_LINES,
    EVENT_TEXTS,
    EVENT_TYPES,
    MOBILE_LINES,
    ONLINE_LINES,
    POS_LINES,
    TYPE_PATTERNS,
    event_value,
    is_castable,
    split_lines,
)

_RAW_TABLES = {
    "pos_lines": "trans_pos",
    "online_lines": "trans_online",
    "consumer_lines": "consumer",
    "mobile_lines": "trans_mobile_channel",
}
_ARCHIVES = (*_RAW_TABLES, "cust_daily_lines")
_LANDED_FEED_CTES = f"{POS_LINES}, {ONLINE_LINES}, {CONSUMER_LINES}, {MOBILE_LINES}"

LANDED_SALES = f"""
WITH {POS_LINES}
SELECT txnno, txndt, custno, amt, category, product, city, state, spendby FROM pos_lines_rows"""

LANDED_CONSUMERS = f"""
WITH {CONSUMER_LINES}
SELECT custno, firstname, lastname, age, profession FROM consumer_lines_rows"""

LANDED_EVENTS = f"""
WITH {MOBILE_LINES}
SELECT txnno, dt, hour, long, lat, net, provider, activity, postal_code, town_name FROM mobile_lines_rows"""

LANDED_ORDER_ITEMS = f"""
WITH {ONLINE_LINES}
SELECT customerid, product_count::INT AS product_count, item_no::INT AS item_no,
       p.productname, p.productcategory, p.productprice, p.productid
FROM (
    SELECT customerid, len(products) AS product_count, generate_subscripts(products, 1) AS item_no,
           unnest(products) AS p
    FROM online_lines_rows
    UNION ALL
    SELECT customerid, len(products), NULL, NULL FROM online_lines_rows WHERE coalesce(len(products), 0) = 0)"""

LANDING_REPORT = f"WITH {_LANDED_FEED_CTES}" + " UNION ALL".join(f"""
SELECT '{table}' AS table_name, count(*) FILTER (status = 'accepted') AS files_loaded,
       count(*) FILTER (status = 'refused') AS files_refused, coalesce(sum(bad_lines), 0)::BIGINT AS bad_lines,
       (SELECT count(*) FROM {archive}_rows) AS row_count
FROM {archive}_files""" for archive, table in _RAW_TABLES.items())

CURATED_COUNTS_FROM_FILES = f"""
WITH {_LANDED_FEED_CTES}, {sales("pos_lines_rows")}, {items("online_lines_rows")}, {events("mobile_lines_rows")}
SELECT 'consumer_full_load' AS table_name, count(*) AS row_count, count(custno) AS distinct_ids
FROM (SELECT DISTINCT custno FROM consumer_lines_rows)
UNION ALL
SELECT 'trans_online_part', count(*), count(DISTINCT customerid) FROM items WHERE NOT invalid
UNION ALL
SELECT 'trans_online_part_furniture', count(*), count(DISTINCT customerid)
FROM items WHERE NOT invalid AND productcategory = 'Furniture'
UNION ALL
SELECT 'trans_pos_part_cluster', count(*), count(DISTINCT custno) FROM sales WHERE NOT invalid
UNION ALL
SELECT 'trans_mobile_autopart_' || y, count(day), count(DISTINCT txnno)
FROM range(2021, 2024) AS years(y) LEFT JOIN routed ON year(day) = y GROUP BY y"""

FILE_AUDIT = f"WITH {_LANDED_FEED_CTES}, {CUST_DAILY_LINES}" + " UNION ALL".join(
    f"\nSELECT '{archive}' AS feed, * FROM {archive}_files" for archive in _ARCHIVES
)

BAD_LINES = f"WITH {_LANDED_FEED_CTES}, {CUST_DAILY_LINES}" + " UNION ALL".join(
    f"\nSELECT '{archive}' AS feed, uri, line_no, reason, line FROM {archive}_judged WHERE reason IS NOT NULL"
    for archive in _ARCHIVES
)

CSV_COLUMNS = f"""
WITH {split_lines("mobile_lines")}
SELECT uri, column_no::INT AS column_no, nullif(name, '') AS column_name,
       CASE WHEN bool_and({is_castable("text", "BIGINT")}) FILTER (given) THEN 'bigint'
            WHEN bool_and({is_castable("text", "DOUBLE")}) FILTER (given) THEN 'double'
            WHEN bool_and({is_castable("text", "DATE")}) FILTER (given) THEN 'date'
            WHEN bool_and({is_castable("text", "TIME")}) FILTER (given) THEN 'time' ELSE 'string' END AS inferred_type,
       count(*) FILTER (given) AS value_count, count(*) FILTER (NOT given) - 1 AS empty_count
FROM (
    SELECT *, NOT is_first AND coalesce(text, '') <> '' AS given
    FROM (
        SELECT uri, is_first, generate_subscripts(header, 1) AS column_no, unnest(header) AS name,
               unnest(fields) AS text
        FROM mobile_lines_split WHERE len(fields) = len(header)))
GROUP BY uri, column_no, name"""

JSON_MEMBERS = """
WITH RECURSIVE nodes(uri, path, value) AS (
    SELECT uri, NULL::VARCHAR, doc
    FROM (SELECT uri, CASE WHEN json_valid(line) THEN line END::JSON AS doc FROM online_lines)
    WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT uri, CASE WHEN is_array THEN path || '[]' ELSE concat_ws('.', path, name) END, child
    FROM (
        SELECT uri, path, json_type(value) = 'ARRAY' AS is_array, unnest(json_keys(value)) AS name,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM nodes))
SELECT path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'float'
           ELSE if(TRY_CAST(value::VARCHAR AS BIGINT) IS NULL, 'float', 'integer') END AS kind,
       count(*) AS value_count, count(DISTINCT uri) AS file_count
FROM nodes WHERE path IS NOT NULL GROUP BY ALL"""

_CAST_FAILURES = [
    f"if({name} <> '' AND NOT {is_castable(name, dtype)}, '{name}', NULL)"
    for name, dtype in EVENT_TYPES.items()
    if dtype in TYPE_PATTERNS
]

TYPED_EVENT_TEXTS = f"""
WITH {EVENT_TEXTS}
SELECT uri, line_no, nullif(concat_ws(',', {", ".join(_CAST_FAILURES)}), '') AS bad_columns,
       {", ".join(map(event_value, EVENT_TYPES))}
FROM event_texts"""

UNDECLARED_COLUMNS = f"""
WITH {split_lines("mobile_lines")}, {split_lines("consumer_lines")},
lines AS (
    SELECT *, first_value(line) OVER (PARTITION BY feed, uri ORDER BY line_no) AS heading
    FROM (SELECT 'mobile_lines' AS feed, * FROM mobile_lines_split
          UNION ALL SELECT 'consumer_lines', * FROM consumer_lines_split)),
cells AS (
    SELECT feed, heading, line <> heading AS stored, generate_subscripts(header, 1)::INT AS column_no,
           unnest(header) AS name, unnest(fields) AS text
    FROM lines WHERE len(fields) = len(header)),
types AS (
    SELECT feed, heading, column_no,
           CASE WHEN bool_and({is_castable("text", "BIGINT")}) FILTER (stored AND text <> '') THEN 'bigint'
                WHEN bool_and({is_castable("text", "DOUBLE")}) FILTER (stored AND text <> '') THEN 'double'
                WHEN bool_and({is_castable("text", "DATE")}) FILTER (stored AND text <> '') THEN 'date'
                ELSE 'string' END AS stored_type
    FROM cells GROUP BY ALL),
typed AS (
    SELECT *, if(stored AND stored_type = 'bigint', TRY_CAST(text AS BIGINT), NULL) AS whole,
           if(stored AND stored_type = 'double', TRY_CAST(text AS DOUBLE) + 0, NULL) AS fraction,
           if(stored AND stored_type = 'date', TRY_CAST(text AS DATE), NULL) AS day,
           if(stored AND stored_type = 'string', text, NULL) AS words,
           coalesce(whole::VARCHAR, fraction::VARCHAR, day::VARCHAR, words) AS value
    FROM cells JOIN types USING (feed, heading, column_no))
SELECT feed, heading AS header, column_no, nullif(name, '') AS column_name, stored_type,
       count(*) FILTER (stored) AS row_count, count(value) AS value_count, count(DISTINCT value) AS distinct_count,
       max(whole) AS max_bigint, max(fraction) AS max_double, max(day) AS max_date, max(words) AS max_string
FROM typed GROUP BY ALL"""

WIDENED_ORDER_ITEMS = f"""
WITH {ONLINE_LINES}
SELECT uri, customerid, p.productname, p.productcategory, p.productprice, p.productid,
       if(json_type(element->'qty') IN ('BIGINT', 'UBIGINT'), TRY_CAST(element->>'qty' AS BIGINT), NULL) AS qty,
       if(json_type(doc->'gift') = 'BOOLEAN', TRY_CAST(doc->>'gift' AS BOOLEAN), NULL) AS gift,
       if(json_type(doc->'$.coupon.code') = 'VARCHAR', doc->>'$.coupon.code', NULL) AS coupon_code,
       if(json_type(doc->'$.coupon.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(rate), rate, NULL)
           AS coupon_rate
FROM (
    SELECT uri, customerid, line::JSON AS doc, TRY_CAST(line->>'$.coupon.rate' AS DOUBLE) AS rate,
           unnest(products) AS p, unnest(json_extract(line, '$.products[*]')) AS element
    FROM online_lines_rows)"""
