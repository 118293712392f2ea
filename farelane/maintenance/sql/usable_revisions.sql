-- The revisions that describe a zone and say from when.
SELECT revision_id, effective_date, LocationID::INT AS location_id, Borough AS borough,
    Zone AS zone, service_zone
FROM zone_revisions
WHERE LocationID <= 263 AND regexp_matches(Borough, '[^ ]') AND effective_date IS NOT NULL
