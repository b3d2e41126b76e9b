"""Reference SQL (DuckDB dialect) for the service basket jobs, used to test them."""

from sluice.plans.warehouse_sql import ENRICHED_CTE

BASKETS_CTE = ENRICHED_CTE + """,
baskets AS (
    SELECT district_id, CAST(submitted_at AS DATE) AS basket_date,
           list_sort(list_distinct(list(service_name))) AS items
    FROM enriched WHERE submitted_at IS NOT NULL AND service_name IS NOT NULL
    GROUP BY 1, 2 HAVING len(list_distinct(list(service_name))) >= 2
)"""

DISTRICT_DAY_BASKETS_SQL = "WITH " + BASKETS_CTE + """
SELECT district_id, basket_date, items, CAST(len(items) AS INTEGER) AS size FROM baskets
"""

ITEMSETS_CTE = BASKETS_CTE + """,
nb AS (SELECT count(*) AS n FROM baskets),
bi AS (SELECT district_id, basket_date, unnest(items) AS item FROM baskets),
s1 AS (SELECT [item] AS itemset, count(*) AS c FROM bi GROUP BY item),
s2 AS (SELECT [x.item, y.item] AS itemset, count(*) AS c FROM bi x JOIN bi y
       ON x.district_id = y.district_id AND x.basket_date = y.basket_date AND x.item < y.item GROUP BY 1),
s3 AS (SELECT [x.item, y.item, z.item] AS itemset, count(*) AS c FROM bi x
       JOIN bi y ON x.district_id = y.district_id AND x.basket_date = y.basket_date AND x.item < y.item
       JOIN bi z ON y.district_id = z.district_id AND y.basket_date = z.basket_date AND y.item < z.item
       GROUP BY 1),
itemsets AS (
    SELECT itemset, CAST(len(itemset) AS INTEGER) AS length, CAST(c AS BIGINT) AS baskets,
           CAST(c AS DOUBLE) / n AS support
    FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3), nb
    WHERE c * 100 >= 5 * n
)"""

SERVICE_ITEMSETS_SQL = "WITH " + ITEMSETS_CTE + "\nSELECT * FROM itemsets"

SERVICE_RULES_SQL = "WITH " + ITEMSETS_CTE + """,
splits AS (
    SELECT [itemset[1]] AS a, [itemset[2]] AS c, support, baskets FROM itemsets WHERE length = 2
    UNION ALL SELECT [itemset[2]], [itemset[1]], support, baskets FROM itemsets WHERE length = 2
    UNION ALL SELECT [itemset[1]], [itemset[2], itemset[3]], support, baskets FROM itemsets WHERE length = 3
    UNION ALL SELECT [itemset[2]], [itemset[1], itemset[3]], support, baskets FROM itemsets WHERE length = 3
    UNION ALL SELECT [itemset[3]], [itemset[1], itemset[2]], support, baskets FROM itemsets WHERE length = 3
    UNION ALL SELECT [itemset[1], itemset[2]], [itemset[3]], support, baskets FROM itemsets WHERE length = 3
    UNION ALL SELECT [itemset[1], itemset[3]], [itemset[2]], support, baskets FROM itemsets WHERE length = 3
    UNION ALL SELECT [itemset[2], itemset[3]], [itemset[1]], support, baskets FROM itemsets WHERE length = 3
)
SELECT s.a AS antecedent, s.c AS consequent, ia.support AS antecedent_support, ic.support AS consequent_support,
       s.support, s.support / ia.support AS confidence, s.support / ia.support / ic.support AS lift
FROM splits s JOIN itemsets ia ON ia.itemset = s.a JOIN itemsets ic ON ic.itemset = s.c
WHERE CAST(s.baskets AS HUGEINT) * (SELECT n FROM nb) >= CAST(ia.baskets AS HUGEINT) * ic.baskets
"""
