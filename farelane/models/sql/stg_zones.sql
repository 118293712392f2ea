SELECT LocationID::INT AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zone_lookup
WHERE LocationID <= 263 AND regexp_matches(Borough, '[^ ]')
