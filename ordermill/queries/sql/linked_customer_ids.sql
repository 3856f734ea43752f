WITH RECURSIVE shared AS (
    SELECT order_id, customer_id
    FROM (SELECT DISTINCT order_id, customer_id FROM valid)
    QUALIFY count(*) OVER (PARTITION BY order_id) BETWEEN 2 AND 3
),
links AS (
    SELECT one.customer_id AS source, other.customer_id AS target
    FROM shared AS one JOIN shared AS other USING (order_id)
),
reachable AS (
    SELECT DISTINCT source, target FROM links
    UNION
    SELECT reachable.source, links.target
    FROM reachable JOIN links ON links.source = reachable.target
)
SELECT source AS customer_id, min(target) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY source
