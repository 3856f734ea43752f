WITH strict AS (
    SELECT order_date, count(*) AS orders, sum(amount) AS revenue FROM strict_clean GROUP BY ALL
),
script AS (
    SELECT order_date, count(*) AS orders, round(sum(unrounded), 2) AS revenue
    FROM round_last_clean
    GROUP BY ALL
)
SELECT
    order_date::VARCHAR AS order_date,
    coalesce(strict.orders, 0) AS strict_orders,
    coalesce(script.orders, 0) AS script_orders,
    coalesce(strict.revenue, 0)::DOUBLE AS strict_revenue,
    coalesce(script.revenue, 0)::DOUBLE AS script_revenue,
    (coalesce(strict.revenue, 0) - coalesce(script.revenue, 0))::DOUBLE AS gap
FROM strict FULL JOIN script USING (order_date)
