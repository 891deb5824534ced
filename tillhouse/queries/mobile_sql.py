"""DuckDB reference SQL for the ``mobile`` queries."""

from tillhouse.queries.common_sql import AUDIT_COLUMNS, TODAY, events

_EVENT = """txnno::DECIMAL(38,9) AS txnno, day AS dt, ts, point_lon AS lon, point_lat AS lat,
       net, provider, activity, postal_code, town_name"""

CURATED_EVENTS = f"WITH {events()} SELECT year(day)::INT AS table_year, {_EVENT}, {AUDIT_COLUMNS} FROM routed"

DISTINCT_EVENTS = f"WITH {events()} SELECT DISTINCT {_EVENT} FROM routed"

MONTHLY_EVENT_ACTIVITY = f"""
WITH {events()}
SELECT date_trunc('month', day)::DATE AS month_start, provider, activity,
       count(*) AS row_count, count(DISTINCT txnno) AS txn_count
FROM routed GROUP BY ALL"""

EVENTS_SINCE_2022 = f"""
SELECT table_year::VARCHAR AS table_suffix, txnno, dt, ts, provider, activity, town_name
FROM ({CURATED_EVENTS}) WHERE table_year >= 2022"""

ROWS_PER_YEAR_AND_LOAD = f"""
WITH {events()}
SELECT year(least(dt, loaddt))::INT AS table_year, loaddt, count(*) AS row_count,
       min(least(dt, loaddt)) AS first_dt, max(least(dt, loaddt)) AS last_dt
FROM (SELECT dt, unnest([{TODAY}, DATE '2024-01-15']) AS loaddt FROM routed) GROUP BY ALL"""

MAP_GRID = f"""
WITH {events()},
placed AS (
    SELECT zoom AS cells_per_degree, floor(wrapped * zoom)::INT AS cell_x, floor(lat * zoom)::INT AS cell_y,
           txnno, activity
    FROM (SELECT *, unnest([1, 8, 64]) AS zoom FROM events WHERE good_place))
SELECT cells_per_degree, cell_x, cell_y, count(*) AS row_count, count(DISTINCT txnno) AS txn_count,
       first(activity ORDER BY votes DESC, activity) AS top_activity
FROM (SELECT *, count(activity) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, activity) AS votes FROM placed)
GROUP BY ALL"""

HOTSPOTS = f"""
WITH RECURSIVE {events()},
dense AS (
    SELECT floor(wrapped * 64)::INT AS x, floor(lat * 64)::INT AS y, count(*) AS n
    FROM events WHERE good_place GROUP BY ALL HAVING count(*) >= 5),
touching AS (
    SELECT a.x, a.y, b.x AS to_x, b.y AS to_y, b.n AS to_n
    FROM dense a JOIN dense b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 23039)),
reached(cell_x, cell_y, row_count, x, y, n) AS (
    SELECT x, y, n, x, y, n FROM dense
    UNION
    SELECT cell_x, cell_y, row_count, to_x, to_y, to_n FROM reached JOIN touching USING (x, y))
SELECT cell_x, cell_y, row_count, min(x) AS hotspot_x, first(y ORDER BY x, y) AS hotspot_y,
       count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_rows
FROM reached GROUP BY ALL"""

NEAREST_TOWNS = f"""
WITH {events()},
located AS (SELECT *, coalesce(trim(town_name, ' ') <> '', false) AS named FROM events WHERE good_place),
pairs AS (
    SELECT probe.long, probe.lat, site.town_name,
           sin(radians(site.lat - probe.lat) / 2) ** 2 + cos(radians(site.lat)) * cos(radians(probe.lat))
               * sin(radians(site.wrapped - probe.wrapped) / 2) ** 2 AS haversine,
           2 * 6371008.8 * asin(sqrt(least(haversine, 1))) AS metres
    FROM (SELECT DISTINCT long, lat, wrapped FROM located WHERE NOT named) AS probe, (FROM located WHERE named) AS site
    QUALIFY metres <= min(metres) OVER (PARTITION BY probe.long, probe.lat) + 0.001),
nearest AS (SELECT long, lat, min(town_name) AS nearest_town, min(metres) AS metres FROM pairs GROUP BY ALL)
SELECT txnno, dt, hour, long, lat, nearest_town, if(metres < 0.001, 0, metres) AS distance_m
FROM located LEFT JOIN nearest USING (long, lat) WHERE NOT named"""
