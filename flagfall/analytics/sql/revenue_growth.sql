WITH monthly AS (
    SELECT $month AS report_month, pickup_borough, sum(fare_usd)::DECIMAL(26, 2) AS total_revenue
    FROM enriched_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT now.*,
    (now.total_revenue - m.total_revenue)::DOUBLE / m.total_revenue::DOUBLE AS month_growth,
    (now.total_revenue - y.total_revenue)::DOUBLE / y.total_revenue::DOUBLE AS year_growth,
    (
        SELECT sum(total_revenue) FROM monthly so_far
        WHERE so_far.pickup_borough = now.pickup_borough
            AND so_far.report_month BETWEEN date_trunc('year', now.report_month) AND now.report_month
    )::DECIMAL(26, 2) AS year_to_date_revenue
FROM monthly now
LEFT JOIN monthly m ON m.pickup_borough = now.pickup_borough AND m.total_revenue > 0
    AND m.report_month = now.report_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.pickup_borough = now.pickup_borough AND y.total_revenue > 0
    AND y.report_month = now.report_month - INTERVAL 12 MONTH
