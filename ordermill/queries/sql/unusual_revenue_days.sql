WITH compared AS (
    SELECT
        today.order_date,
        today.orders,
        today.revenue,
        list_sort(list(coalesce(past.revenue, 0)))[3] AS usual
    FROM (SELECT *, unnest([7, 14, 21, 28, 35]) AS days_back FROM daily) AS today
    LEFT JOIN daily AS past ON past.order_date = today.order_date - days_back
    GROUP BY ALL
)
SELECT
    order_date::VARCHAR AS order_date,
    if(revenue > usual, 'high', 'low') AS direction,
    revenue::DOUBLE AS total_revenue,
    usual::DOUBLE AS baseline,
    orders AS order_count
FROM compared
WHERE usual > 0 AND (revenue * 2 > usual * 3 OR revenue * 2 < usual)
