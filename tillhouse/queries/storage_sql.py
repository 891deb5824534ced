"""DuckDB reference SQL for the ``storage`` queries."""

from tillhouse.queries.files_sql import BUSINESS_DATE, CUST_DAILY_LINES

PENDING_CUSTOMERS = f"""
WITH {CUST_DAILY_LINES}
SELECT custno, firstname, lastname, age, profession, uri, {BUSINESS_DATE} AS datadt FROM cust_daily_lines_rows"""

FILE_VALIDATION_RESULTS = f"WITH {CUST_DAILY_LINES} SELECT uri, good_lines, bad_lines, status FROM cust_daily_lines_files"
FILE_DATES = f"SELECT DISTINCT uri, {BUSINESS_DATE} AS datadt FROM cust_daily_lines"

ALL_CONSUMERS = "SELECT * FROM consumer"
ALL_EXTRACTS = "SELECT * FROM cust_ext"
ALL_EVENTS = "SELECT * FROM trans_mobile_channel"
