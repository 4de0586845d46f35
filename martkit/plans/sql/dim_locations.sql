SELECT * FROM dim_locations
