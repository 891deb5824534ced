"""DuckDB reference SQL for the ``transforms`` queries."""

from tillhouse.queries.common_sql import (
    AUDIT_COLUMNS,
    MASTER_CTE,
    OUTCOME,
    events,
    items,
    sales,
)
from tillhouse.queries.files_sql import EVENT_TEXTS, event_value

ITEMS = f"WITH {items()} SELECT arrived, customerid, productname, productcategory, productprice, productid FROM items"
FURNITURE_ITEMS = f"{ITEMS} WHERE productcategory = 'Furniture'"
ID_NUMBERS = f"WITH {items()} SELECT productid, productidint FROM items"
ID_LETTERS = f"WITH {items()} SELECT productid, prodidstr FROM items"

DEDUPLICATED_MASTER_ROWS = f"WITH {MASTER_CTE} SELECT * FROM master"
NAMES = "SELECT custno, firstname || ' ' || lastname AS fullname, firstname || ',' || lastname AS name FROM consumer"
YEARS_OF_BIRTH = "SELECT custno, age, TRY_CAST(2023 - age::HUGEINT AS BIGINT) AS yearofbirth FROM consumer"
CONSUMERS_WITH_AUDIT_COLUMNS = f"SELECT *, {AUDIT_COLUMNS} FROM consumer"

PRODUCTS_WITH_DEFAULT = (
    "SELECT txnno, coalesce(product, 'NA') AS product FROM trans_pos"
)
SALE_DATES = f"WITH {sales()} SELECT txnno, txndt, day AS sale_date FROM sales"
SALES_DATE_FIRST = f"WITH {sales()} SELECT day AS txndt, * EXCLUDE (txndt, arrived, day, invalid) FROM sales"

CAST_EVENT_FIELDS = f"""
WITH {EVENT_TEXTS}
SELECT {event_value("txnno")}, {event_value("dt")}, {event_value("postal_code")} FROM event_texts"""
EVENTS_OF_2022 = "SELECT * FROM trans_mobile_channel WHERE year(dt) = 2022"
EVENT_OUTCOMES = f"WITH {events()} SELECT txnno, dt, {OUTCOME} AS outcome FROM events"
CORRECTED_DATES = f"WITH {events()} SELECT txnno, dt, day AS corrected_dt FROM events"
EVENT_TIMESTAMPS = f"WITH {events()} SELECT txnno, dt, hour, dt + (ts - day::TIMESTAMP) AS ts FROM events"
EVENT_POINTS = f"""
WITH {events()}
SELECT txnno, long, lat, if(good_place, point_lon, NULL) AS point_lon, if(good_place, lat, NULL) AS point_lat
FROM events"""

ROWS_PER_BUSINESS_DATE = (
    "SELECT datadt, count(*) AS row_count FROM cust_ext GROUP BY datadt"
)
EARLIEST_BUSINESS_DATES = f"{ROWS_PER_BUSINESS_DATE} ORDER BY datadt LIMIT 10"
