SELECT
    today.order_date::VARCHAR AS order_date,
    today.revenue::DOUBLE AS total_revenue,
    sum(past.revenue) FILTER (today.order_date - past.order_date < 7)::DOUBLE AS revenue_7d,
    sum(past.revenue) FILTER (today.order_date - past.order_date < 28)::DOUBLE AS revenue_28d,
    sum(past.revenue) FILTER (past.order_date >= date_trunc('month', today.order_date))::DOUBLE
        AS month_to_date,
    sum(past.revenue)::DOUBLE AS running_total
FROM daily AS today JOIN daily AS past ON past.order_date <= today.order_date
GROUP BY today.order_date, today.revenue
