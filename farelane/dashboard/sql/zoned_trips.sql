-- The trips that start in a zone, with its borough and label.
SELECT trip.*, borough AS pickup_borough, borough_zone_name AS pickup_zone
FROM ${measured_trips} AS trip
JOIN ${dim_zones} ON location_id = pu_location_id
