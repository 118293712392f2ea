SELECT day, trips, revenue FROM ${agg_daily_stats} WHERE day >= DATE '2023-01-01' ORDER BY day
