"""DuckDB reference SQL for the ``customers`` queries."""

from tillhouse.queries.common_sql import (
    TOTAL_AMOUNT,
    DAILY_CTES,
    CUSTOMER_DETAILS,
    MASTER_CTE,
    MASTER_ORDER,
    items,
    sales,
)
from tillhouse.queries.files_sql import BUSINESS_DATE, CUST_DAILY_LINES

SNAPSHOTS_WITH_FILES = f"""
WITH {CUST_DAILY_LINES}
SELECT uri, custno, {CUSTOMER_DETAILS}, {BUSINESS_DATE} AS datadt FROM cust_daily_lines_rows"""

SNAPSHOTS = f"SELECT * EXCLUDE (uri) FROM ({SNAPSHOTS_WITH_FILES})"

LATEST_DELIVERIES = f"""
SELECT custno, {CUSTOMER_DETAILS}, datadt, arrived FROM cust_ext QUALIFY arrived = max(arrived) OVER (PARTITION BY datadt)"""

# Each customer keeps the rows from its earliest date, updated from the latest date with exactly one row for it.
_MERGED_CTES = """
firsts AS (SELECT * FROM history QUALIFY custno IS NULL OR datadt = min(datadt) OVER (PARTITION BY custno)),
updates AS (
    SELECT * FROM (
        SELECT * FROM history WHERE custno IS NOT NULL QUALIFY count(*) OVER (PARTITION BY custno, datadt) = 1)
    QUALIFY datadt = max(datadt) OVER (PARTITION BY custno)),
merged AS (
    SELECT updates.* FROM firsts JOIN updates USING (custno)
    UNION ALL
    SELECT * FROM firsts ANTI JOIN updates USING (custno))"""

CURRENT_FROM_FILES = (
    f"WITH history AS ({SNAPSHOTS}), {_MERGED_CTES} SELECT * FROM merged"
)

CURRENT_FROM_EXTRACTS = f"WITH history AS ({LATEST_DELIVERIES}), {_MERGED_CTES} SELECT * EXCLUDE (arrived) FROM merged"

ROWS_PER_DATE = f"""
WITH history AS ({SNAPSHOTS}), {_MERGED_CTES}
SELECT 'history' AS table_name, datadt, count(*) AS row_count FROM history GROUP BY datadt
UNION ALL
SELECT 'current', datadt, count(*) FROM merged GROUP BY datadt"""

LATEST_DETAILS = (
    f"WITH {DAILY_CTES} SELECT custno, {CUSTOMER_DETAILS}, datadt, arrived FROM newest"
)

VERSIONS = f"""
WITH {DAILY_CTES},
starts AS (
    SELECT * FROM (SELECT custno, {CUSTOMER_DETAILS}, datadt FROM daily)
    QUALIFY (name, age, profession)
            IS DISTINCT FROM lag((name, age, profession)) OVER (PARTITION BY custno ORDER BY datadt))
SELECT custno, (row_number() OVER w)::INT AS version_no, name, age, profession, datadt AS valid_from,
       lead(datadt) OVER w AS valid_to, lead(datadt) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY custno ORDER BY datadt)"""

RESTORED_CURRENT = f"""
WITH known AS (
    SELECT * FROM cust_ext WHERE arrived <= DATE '2023-09-05'
    QUALIFY row_number() OVER (PARTITION BY custno ORDER BY datadt DESC, arrived DESC, {MASTER_ORDER}) = 1)
SELECT r.*, (r.name, r.age, r.profession) IS DISTINCT FROM (n.name, n.age, n.profession) AS changed
FROM (SELECT custno, {CUSTOMER_DETAILS}, datadt FROM known) r JOIN ({LATEST_DETAILS}) n USING (custno)"""

CHANGE_FEED = f"""
WITH {DAILY_CTES},
calendar AS (
    SELECT datadt, lead(datadt) OVER (ORDER BY datadt) AS next_date FROM (SELECT DISTINCT datadt FROM cust_ext)),
n AS (SELECT custno, {CUSTOMER_DETAILS}, datadt FROM daily),
o AS (
    SELECT custno, name, age, profession, next_date AS datadt
    FROM n JOIN calendar USING (datadt) WHERE next_date IS NOT NULL)
SELECT custno, datadt,
       CASE WHEN o.custno IS NULL THEN 'insert' WHEN n.custno IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.name AS old_name, o.age AS old_age, o.profession AS old_profession,
       n.name AS new_name, n.age AS new_age, n.profession AS new_profession
FROM o FULL JOIN n USING (custno, datadt)
WHERE (o.name, o.age, o.profession) IS DISTINCT FROM (n.name, n.age, n.profession)"""

MASTER_MISMATCHES = f"""
WITH {DAILY_CTES}, {MASTER_CTE}
SELECT custno,
       CASE WHEN d.custno IS NULL THEN 'master_only' WHEN m.custno IS NULL THEN 'daily_only'
            ELSE 'different' END AS status,
       if(m.custno = d.custno, (m.firstname, m.lastname) IS DISTINCT FROM (d.firstname, d.lastname), NULL)
           AS name_differs,
       if(m.custno = d.custno, m.age IS DISTINCT FROM d.age, NULL) AS age_differs,
       if(m.custno = d.custno, m.profession IS DISTINCT FROM d.profession, NULL) AS profession_differs
FROM (SELECT * FROM master WHERE custno IS NOT NULL) m FULL JOIN newest d USING (custno)
WHERE status <> 'different' OR name_differs OR age_differs OR profession_differs"""

CHANNEL_SUMMARY = f"""
WITH {sales()}, {items()},
numbers AS (SELECT custno FROM consumer UNION SELECT custno FROM trans_pos UNION SELECT customerid FROM trans_online),
till AS (SELECT custno, count(*) AS n, {TOTAL_AMOUNT} AS amount, max(day) AS last_sale FROM sales GROUP BY ALL),
web AS (SELECT customerid AS custno, count(*) AS n FROM trans_online GROUP BY ALL),
bought AS (SELECT customerid AS custno, count(*) AS n, sum(productprice) AS amount FROM items GROUP BY ALL),
app AS (
    SELECT custno, count(*) AS n
    FROM (SELECT DISTINCT custno, txnno FROM trans_pos) JOIN trans_mobile_channel USING (txnno) GROUP BY ALL)
SELECT custno, coalesce(custno IN (SELECT custno FROM consumer), false) AS known,
       coalesce(till.n, 0) AS pos_rows, coalesce(till.amount, 0) AS pos_amount, last_sale,
       coalesce(web.n, 0) AS online_orders, coalesce(bought.n, 0) AS online_items,
       coalesce(bought.amount, 0)::DECIMAL(38,0) AS online_amount, coalesce(app.n, 0) AS mobile_rows
FROM numbers LEFT JOIN till USING (custno) LEFT JOIN web USING (custno)
     LEFT JOIN bought USING (custno) LEFT JOIN app USING (custno)
WHERE custno IS NOT NULL"""

_PEOPLE_CTE = """
people AS (
    SELECT DISTINCT custno, age, lower(trim(firstname, ' ')) AS given, lower(trim(lastname, ' ')) AS surname
    FROM consumer WHERE custno IS NOT NULL AND age IS NOT NULL AND given <> '' AND surname <> '')"""

# Two names are within edit distance 1 if they match after their common prefix once either or both skip one character.
SIMILAR_NAMES = f"""
WITH {_PEOPLE_CTE},
named AS (SELECT custno, age, given || ' ' || surname AS name FROM people),
near AS (
    SELECT x.custno AS custno_a, y.custno AS custno_b, x.name AS a, y.name AS b,
           len([i FOR i IN range(1, length(a) + 1) IF a[:i] = b[:i]]) AS shared
    FROM named x JOIN named y ON x.age = y.age AND x.custno < y.custno AND levenshtein(x.name, y.name) <= 4)
SELECT custno_a, custno_b, min((a <> b)::INT) AS distance
FROM near WHERE a[shared + 2:] IN (b[shared + 1:], b[shared + 2:]) OR a[shared + 1:] = b[shared + 2:]
GROUP BY ALL"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {_PEOPLE_CTE},
links AS (SELECT DISTINCT x.custno AS a, y.custno AS b FROM people x JOIN people y USING (age, given, surname)),
reached(custno, other) AS (
    SELECT custno, custno FROM consumer WHERE custno IS NOT NULL
    UNION
    SELECT custno, b FROM reached JOIN links ON other = a)
SELECT custno, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY custno"""
