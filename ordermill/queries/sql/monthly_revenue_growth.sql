WITH months AS (
    SELECT country, date_trunc('month', order_date) AS month, sum(amount)::DOUBLE AS revenue
    FROM clean
    GROUP BY ALL
)
SELECT
    this.country,
    strftime(this.month, '%Y-%m') AS order_month,
    this.revenue,
    previous.revenue AS previous_revenue,
    year_ago.revenue AS year_ago_revenue,
    this.revenue / previous.revenue AS month_ratio,
    this.revenue / year_ago.revenue AS year_ratio
FROM months AS this
LEFT JOIN months AS previous
    ON previous.country = this.country AND previous.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.country = this.country AND year_ago.month = this.month - INTERVAL 12 MONTH
