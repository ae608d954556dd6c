WITH seg AS (SELECT CASE WHEN customer_id = 'UNKNOWN' THEN 'UNKNOWN' ELSE 'KNOWN' END AS segment, * FROM repaired),
names AS (SELECT * FROM (VALUES ('KNOWN'), ('UNKNOWN')) t(segment))
SELECT n.segment, count(DISTINCT s.customer_id)::BIGINT AS customers, count(s.segment)::BIGINT AS row_count,
       coalesce(sum(s.net_value), 0)::DECIMAL(25,2) AS net_value,
       round(100.0 * count(s.segment) / (SELECT count(*) FROM repaired), 2)::DECIMAL(5,2) AS pct_of_rows
FROM names n LEFT JOIN seg s ON s.segment = n.segment GROUP BY n.segment
