WITH rates AS (
    SELECT *, order_gmv / order_gmv_eur AS rate,
        median(rate) OVER (PARTITION BY country_code, order_created_date) AS middle
    FROM ($country_sales)
    WHERE order_gmv > 0 AND order_gmv_eur > 0
)
SELECT country_code, order_created_date, count() AS orders, sum(order_gmv) / sum(order_gmv_eur) AS local_per_eur,
    max(middle) AS median_rate, count() FILTER (abs(rate - middle) > 0.05 * middle) AS stray_orders
FROM rates
GROUP BY ALL
