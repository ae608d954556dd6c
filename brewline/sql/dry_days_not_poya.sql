SELECT * FROM dim_date WHERE is_dry_day AND NOT is_poya_day
