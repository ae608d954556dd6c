SELECT strftime(ingest_date, '%Y-%m') AS landing_month, count(*)::BIGINT AS lines, count(lag)::BIGINT AS dated_lines,
       count(*) FILTER (WHERE lag > 2)::BIGINT AS late_lines, count(*) FILTER (WHERE lag > 30)::BIGINT AS very_late_lines,
       max(lag)::INTEGER AS max_lag_days
FROM (SELECT ingest_date, date_diff('day', {date:AEDAT}, ingest_date) AS lag FROM billing_lines)
GROUP BY 1
