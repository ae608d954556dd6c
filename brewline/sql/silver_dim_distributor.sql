SELECT * FROM dim_distributor
