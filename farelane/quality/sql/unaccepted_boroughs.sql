WITH facts AS MATERIALIZED ${fct_trips}
SELECT borough, count(*) AS zones,
    (SELECT count(*) FROM facts WHERE pu_borough = borough) AS pickups,
    (SELECT count(*) FROM facts WHERE do_borough = borough) AS dropoffs
FROM ${stg_zones}
WHERE borough NOT IN ${accepted_boroughs}
GROUP BY borough
