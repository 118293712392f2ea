SELECT max(day) AS latest_day, if(count(*) > 0, 'fresh', 'empty') AS status FROM ${agg_daily_stats}
