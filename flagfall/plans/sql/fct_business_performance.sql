SELECT $month AS report_month, pickup_borough, $business_figures FROM enriched_trips GROUP BY 1, 2
