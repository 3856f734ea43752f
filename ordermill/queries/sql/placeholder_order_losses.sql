SELECT
    order_id,
    count(DISTINCT sales.customer_id) AS customer_count,
    clean.amount::DOUBLE AS kept_amount,
    count(*) - 1 AS lost_sales,
    (sum(sales.amount) - clean.amount)::DOUBLE AS lost_revenue
FROM (SELECT DISTINCT order_id, customer_id, order_date, amount FROM valid) AS sales
JOIN clean USING (order_id)
GROUP BY order_id, clean.amount
HAVING customer_count > 3
