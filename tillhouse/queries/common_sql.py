"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

CLOCK = "TIMESTAMP '2023-09-10 10:23:10'"
TODAY = "DATE '2023-09-10'"
AUDIT_COLUMNS = f"{CLOCK} AS loadts, {TODAY} AS loaddt"

TIME_OF_DAY_PATTERN = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
MASTER_ORDER = "age DESC NULLS LAST, firstname NULLS LAST, lastname NULLS LAST, profession NULLS LAST"
CUSTOMER_DETAILS = "firstname || ',' || lastname AS name, age, coalesce(profession, 'na') AS profession"
TOTAL_AMOUNT = "coalesce(sum(amt) FILTER (isfinite(amt)), 0)"
OUTCOME = f"""CASE WHEN invalid THEN 'rejected' WHEN dt IS NULL THEN 'no_date' WHEN dt > {TODAY} THEN 'clamped'
            WHEN year(dt) < 2021 THEN 'too_old' ELSE 'routed' END"""


def sales(source: str = "trans_pos") -> str:
    """Return the ``sales`` CTE: every sale with its parsed ``day`` and an ``invalid`` date flag."""
    return f"""
sales AS (
    SELECT *, txndt IS NOT NULL AND day IS NULL AS invalid
    FROM (
        SELECT *, CASE WHEN regexp_full_match(txndt, '[0-9][0-9]?-[0-9][0-9]?-[0-9]{{4}}') AND txndt NOT LIKE '%0000'
                       THEN try_strptime(txndt, '%m-%d-%Y')::DATE END AS day
        FROM {source}))"""


def items(source: str = "trans_online") -> str:
    """Return the ``items`` CTE: every order item with its parsed product ID parts and an ``invalid`` ID flag."""
    return f"""
items AS (
    SELECT *, productid IS NOT NULL AND productidint IS NULL AS invalid
    FROM (
        SELECT * EXCLUDE (p), p.productname, p.productcategory, p.productprice, p.productid,
               TRY_CAST(regexp_replace(p.productid, '[^0-9]', '', 'g') AS BIGINT) AS productidint,
               coalesce(nullif(regexp_replace(lower(p.productid), '[^a-z]', '', 'g'), ''), 'na') AS prodidstr
        FROM (SELECT * EXCLUDE (products), unnest(products) AS p FROM {source})))"""


def events(source: str = "trans_mobile_channel") -> str:
    """Return the CTEs ``events`` (mobile events with validity flags and derived columns) and ``routed`` (year table rows)."""
    return f"""
events AS (
    SELECT *, bad_hour OR bad_place AS invalid,
           CASE WHEN good_hour THEN day + to_seconds(TRY_CAST(split_part(hour, ':', 1) AS INT) * 3600
               + TRY_CAST(split_part(hour, ':', 2) AS INT) * 60 + TRY_CAST(split_part(hour, ':', 3) AS INT)) END AS ts,
           CASE WHEN lat IS NULL THEN NULL WHEN abs(long) <= 180 THEN long ELSE wrapped END AS point_lon,
           CASE WHEN long IS NOT NULL THEN lat END AS point_lat,
           long IS NOT NULL AND lat IS NOT NULL AND NOT bad_place AS good_place
    FROM (
        SELECT *, CASE WHEN dt > {TODAY} THEN {TODAY} ELSE dt END AS day,
               coalesce(regexp_full_match(hour, '{TIME_OF_DAY_PATTERN}'), false) AS good_hour,
               coalesce(NOT regexp_full_match(hour, '{TIME_OF_DAY_PATTERN}'), false) AS bad_hour,
               coalesce(abs(lat) > 90 OR NOT isfinite(lat) OR NOT isfinite(long), false) AS bad_place,
               long - 360 * floor((long + 180) / 360) AS wrapped
        FROM {source})),
routed AS (SELECT * FROM events WHERE NOT invalid AND year(day) >= 2021)"""


DAILY_CTES = f"""
daily AS (
    SELECT * FROM cust_ext WHERE custno IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY custno, datadt ORDER BY arrived DESC, {MASTER_ORDER}) = 1),
newest AS (SELECT * FROM daily QUALIFY datadt = max(datadt) OVER (PARTITION BY custno))"""

MASTER_CTE = f"""
master AS (SELECT * FROM consumer QUALIFY row_number() OVER (PARTITION BY custno ORDER BY {MASTER_ORDER}) = 1)"""
