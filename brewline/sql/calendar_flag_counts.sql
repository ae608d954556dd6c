SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE calendar_date IS NULL)::BIGINT AS null_dates,
  count(*) FILTER (WHERE is_public_holiday)::BIGINT AS public_holidays, count(*) FILTER (WHERE is_poya_day)::BIGINT AS poya_days,
  count(*) FILTER (WHERE is_dry_day)::BIGINT AS dry_days, count(*) FILTER (WHERE is_dry_day AND NOT is_poya_day)::BIGINT AS dry_not_poya_days,
  count(*) FILTER (WHERE is_public_holiday IS NULL OR is_poya_day IS NULL OR is_dry_day IS NULL)::BIGINT AS unreadable_flags
FROM dim_date
