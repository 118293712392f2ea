SELECT 'payment' AS filter_name, method AS choice, code FROM ${payment_methods}
UNION SELECT 'borough', borough, NULL FROM ${dim_zones}
UNION SELECT 'min_date', '2023-01-01', NULL
UNION SELECT 'max_date', max(day)::VARCHAR, NULL FROM ${agg_daily_stats} HAVING count(*) > 0
