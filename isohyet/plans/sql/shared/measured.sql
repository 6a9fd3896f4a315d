SELECT * FROM daily WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND isfinite(value)
