"""DuckDB CTEs that parse and validate the raw line archives.

For an archive ``x`` they define ``x_judged`` (data lines with typed fields and a rejection ``reason``), ``x_files``
(the validation status of each file) and ``x_rows`` (the valid rows of accepted files).
"""

from tillhouse.queries.common_sql import TIME_OF_DAY_PATTERN

CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "DECIMAL(38,9)": "[+-]?[0-9]{1,29}([.][0-9]{1,9})?",
    "DOUBLE": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
BUSINESS_DATE = """CASE WHEN regexp_full_match(right(uri, 8), '[0-9]{8}') AND right(uri, 8) NOT LIKE '0000%'
    THEN try_strptime(right(uri, 8), '%Y%m%d')::DATE END"""


def is_castable(expr: str, type_name: str) -> str:
    """Build a predicate that checks whether the non-empty string in ``expr`` can be cast to ``type_name``."""
    if type_name == "TIME":
        return f"regexp_full_match({expr}, '{TIME_OF_DAY_PATTERN}')"
    value = f"TRY_CAST({expr} AS {type_name})"
    in_range = {"DOUBLE": f"isfinite({value})", "DATE": f"year({value}) > 0"}.get(
        type_name, f"{value} IS NOT NULL"
    )
    return f"(regexp_full_match({expr}, '{TYPE_PATTERNS[type_name]}') AND coalesce({in_range}, false))"


def split_lines(archive: str) -> str:
    """Build the ``<archive>_split`` CTE: non-blank lines with their unquoted ``fields`` and their file's ``header``."""
    return f"""
{archive}_split AS (
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file = 1 AS is_first
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{CSV_FIELD_PATTERN}),)*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"') ELSE nullif(f[:-2], '') END
            FOR f IN regexp_extract_all(line || ',', '(?:{CSV_FIELD_PATTERN}),')] END AS fields
        FROM {archive} WHERE trim(line, ' ') <> '')
    WINDOW file AS (PARTITION BY uri ORDER BY line_no))"""


def _file_status_ctes(archive: str, limit: int = 0, misnamed: str = "false") -> str:
    return f"""
{archive}_files AS (
    SELECT uri, count(line_no) - count(reason) AS good_lines, count(reason) AS bad_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           CASE WHEN {misnamed} THEN 'bad_name' WHEN count(reason) > {limit} THEN 'refused'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT uri FROM {archive}) LEFT JOIN {archive}_judged USING (uri) GROUP BY uri),
{archive}_rows AS (
    SELECT * FROM {archive}_judged
    WHERE reason IS NULL AND uri IN (SELECT uri FROM {archive}_files WHERE status = 'accepted'))"""


def _csv_ctes(archive: str, schema: str, header: bool, by_name: bool = False) -> str:
    types = dict(column.split() for column in schema.split(", "))
    header_positions = {
        name: f"len(header) + 1 - list_position(list_reverse(header), '{name}')"
        for name in types
    }
    field_exprs = {
        name: f"fields[{header_positions[name] if by_name else pos}]"
        for pos, name in enumerate(types, 1)
    }
    typed_cols = [name for name in types if types[name] in TYPE_PATTERNS]
    cast_failures = [
        f"({field_exprs[name]} <> '' AND NOT {is_castable(field_exprs[name], types[name])})"
        for name in typed_cols
    ]
    cast_exprs = [
        f"TRY_CAST({field_exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in types.items()
    ]
    return f"""{split_lines(archive)},
{archive}_judged AS (
    SELECT uri, line_no, line, {", ".join(cast_exprs)},
           CASE WHEN fields IS NULL OR ({by_name} AND header IS NULL) THEN 'quoting'
                WHEN len(fields) <> {"len(header)" if by_name else len(types)} THEN 'field_count'
                WHEN {" OR ".join(cast_failures)} THEN 'type' END AS reason
    FROM {archive}_split WHERE NOT ({header} AND is_first))"""


def _is_json_text(value: str) -> str:
    return f"coalesce(json_type({value}), 'NULL') IN ('NULL', 'VARCHAR')"


def _is_json_integer(value: str) -> str:
    return f"""(coalesce(json_type({value}), 'NULL') = 'NULL'
        OR json_type({value}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST({value}::VARCHAR AS BIGINT) IS NOT NULL)"""


CUSTOMER_SCHEMA = (
    "custno BIGINT, firstname VARCHAR, lastname VARCHAR, age BIGINT, profession VARCHAR"
)
SALE_SCHEMA = (
    "txnno DECIMAL(38,9), txndt VARCHAR, custno BIGINT, amt DOUBLE, "
    "category VARCHAR, product VARCHAR, city VARCHAR, state VARCHAR, spendby VARCHAR"
)
EVENT_SCHEMA = (
    "txnno BIGINT, dt DATE, hour VARCHAR, long DOUBLE, lat DOUBLE, "
    "net VARCHAR, provider VARCHAR, activity VARCHAR, postal_code BIGINT, town_name VARCHAR"
)

POS_LINES = f"{_csv_ctes('pos_lines', SALE_SCHEMA, header=False)}, {_file_status_ctes('pos_lines')}"
CONSUMER_LINES = f"{_csv_ctes('consumer_lines', CUSTOMER_SCHEMA, header=True)}, {_file_status_ctes('consumer_lines')}"
MOBILE_LINES = f"{_csv_ctes('mobile_lines', EVENT_SCHEMA, header=True, by_name=True)}, {_file_status_ctes('mobile_lines')}"
CUST_DAILY_LINES = f"""{_csv_ctes("cust_daily_lines", CUSTOMER_SCHEMA, header=True)},
{_file_status_ctes("cust_daily_lines", limit=2, misnamed=f"{BUSINESS_DATE} IS NULL")}"""
ONLINE_LINES = f"""
online_lines_judged AS (
    SELECT uri, line_no, line, TRY_CAST(doc->>'customerid' AS BIGINT) AS customerid,
           from_json(doc->'products', '[{{"productname": "VARCHAR", "productcategory": "VARCHAR",
                                          "productprice": "BIGINT", "productid": "VARCHAR"}}]') AS products,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'syntax'
                WHEN NOT {_is_json_integer("(doc->'customerid')")}
                  OR json_type(doc->'products') NOT IN ('NULL', 'ARRAY')
                  OR false IN [coalesce(json_type(p), 'NULL') IN ('NULL', 'OBJECT')
                               AND {_is_json_text("(p->'productname')")} AND {_is_json_text("(p->'productcategory')")}
                               AND {_is_json_integer("(p->'productprice')")} AND {_is_json_text("(p->'productid')")}
                               FOR p IN json_extract(doc, '$.products[*]')] THEN 'type' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS doc
          FROM online_lines WHERE trim(line, ' ') <> '')),
{_file_status_ctes("online_lines")}"""

EVENT_TYPES = dict(column.split() for column in EVENT_SCHEMA.split(", "))
_EVENT_TEXTS = [
    f"fields[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS {name}"
    for name in EVENT_TYPES
]
EVENT_TEXTS = f"""{split_lines("mobile_lines")},
event_texts AS (
    SELECT uri, line_no, {", ".join(_EVENT_TEXTS)}
    FROM mobile_lines_split WHERE NOT is_first AND len(fields) = len(header))"""


def event_value(name: str) -> str:
    """Build an expression that casts an ``event_texts`` column to its declared type, or null if the cast fails."""
    dtype = EVENT_TYPES[name]
    return (
        f"if({is_castable(name, dtype)}, TRY_CAST({name} AS {dtype}), NULL) AS {name}"
        if dtype in TYPE_PATTERNS
        else name
    )
