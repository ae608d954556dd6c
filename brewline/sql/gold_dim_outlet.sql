SELECT * FROM dim_outlet
