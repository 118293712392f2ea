SELECT pickup_hour,
    count(*) FILTER (pickup_borough = 'Bronx') AS bronx,
    count(*) FILTER (pickup_borough = 'Brooklyn') AS brooklyn,
    count(*) FILTER (pickup_borough = 'EWR') AS ewr,
    count(*) FILTER (pickup_borough = 'Manhattan') AS manhattan,
    count(*) FILTER (pickup_borough = 'Queens') AS queens,
    count(*) FILTER (pickup_borough = 'Staten Island') AS staten_island,
    count(*) FILTER (pickup_borough = 'Unknown') AS unknown_borough,
    count(*) - bronx - brooklyn - ewr - manhattan - queens - staten_island - unknown_borough
        AS other_boroughs
FROM ${default_selection}
GROUP BY pickup_hour
