"""DuckDB reference SQL for the ``products`` queries."""

from tillhouse.queries.common_sql import items

PRODUCT_DIMENSION = f"""
WITH {items()}
SELECT productidint, prodidstr,
       first(productname ORDER BY name_votes DESC, productname) AS productname,
       first(productcategory ORDER BY category_votes DESC, productcategory) AS productcategory,
       min(productprice) AS min_price, max(productprice) AS max_price, count(*) AS times_sold,
       min(arrived) AS first_arrived, max(arrived) AS last_arrived
FROM (
    SELECT *, count(productname) OVER (PARTITION BY productidint, prodidstr, productname) AS name_votes,
           count(productcategory) OVER (PARTITION BY productidint, prodidstr, productcategory) AS category_votes
    FROM items WHERE productidint IS NOT NULL)
GROUP BY productidint, prodidstr"""

TOP_PRODUCTS = f"""
WITH {items()}
SELECT load_year, productcategory,
       (row_number() OVER (PARTITION BY load_year, productcategory ORDER BY revenue DESC, productname))::INT AS place,
       productname, revenue, times_sold
FROM (
    SELECT year(arrived)::INT AS load_year, productcategory, productname,
           sum(productprice)::DECIMAL(38,0) AS revenue, count(*) AS times_sold
    FROM items WHERE productname IS NOT NULL AND productprice IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT basket, p.productid AS item
    FROM (SELECT basket, unnest(products) AS p FROM (SELECT row_number() OVER () AS basket, products FROM trans_online))
    WHERE p.productid IS NOT NULL),
total AS (SELECT count(DISTINCT basket) AS n FROM held),
frequent(basket, members) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM held
    UNION ALL
    SELECT basket, list_append(members, item) FROM frequent JOIN held USING (basket)
    WHERE len(members) = 0 OR (len(members) < 4 AND item > members[-1])
    QUALIFY count(*) OVER (PARTITION BY members, item) >= (SELECT greatest(5, n / 500) FROM total))
SELECT members[1] AS item_1, members[2] AS item_2, members[3] AS item_3, members[4] AS item_4,
       len(members)::INT AS set_size, count(*) AS basket_count, count(*) / (SELECT n FROM total) AS support
FROM frequent WHERE len(members) > 0 GROUP BY members"""
