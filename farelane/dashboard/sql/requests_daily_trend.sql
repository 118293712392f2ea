SELECT request_id, day, trips, revenue
FROM dashboard_requests
JOIN ${agg_daily_stats} ON day BETWEEN coalesce(start_date, DATE '2023-01-01')
                                   AND coalesce(end_date, 'infinity'::DATE)
