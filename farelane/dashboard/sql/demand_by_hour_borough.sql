SELECT pickup_hour, pickup_borough, count(*) AS total_trips FROM ${default_selection} GROUP BY ALL
