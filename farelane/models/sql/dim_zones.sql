SELECT DISTINCT *, borough || ' - ' || zone AS borough_zone_name FROM ${stg_zones}
