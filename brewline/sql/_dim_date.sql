SELECT
  coalesce(CASE WHEN regexp_full_match(cal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cal_date, '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(cal_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(cal_date, '%d/%m/%Y')::DATE END) AS calendar_date,
  CASE WHEN upper(trim(public_holiday, ' ')) IN ('YES','Y','TRUE','1') THEN true WHEN upper(trim(public_holiday, ' ')) IN ('NO','N','FALSE','0') THEN false END AS is_public_holiday,
  CASE WHEN upper(trim(poya_day, ' ')) IN ('YES','Y','TRUE','1') THEN true WHEN upper(trim(poya_day, ' ')) IN ('NO','N','FALSE','0') THEN false END AS is_poya_day,
  CASE WHEN upper(trim(liquor_sales_prohibited, ' ')) IN ('YES','Y','TRUE','1') THEN true WHEN upper(trim(liquor_sales_prohibited, ' ')) IN ('NO','N','FALSE','0') THEN false END AS is_dry_day
FROM holiday_calendar
