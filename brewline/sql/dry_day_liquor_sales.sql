SELECT billing_date, material_id, count(*)::BIGINT AS lines, sum(quantity)::DECIMAL(25,3) AS total_units, sum(net_value)::DECIMAL(25,2) AS total_net_value
FROM invoices
WHERE billing_date IN (SELECT calendar_date FROM dim_date WHERE is_dry_day)
  AND material_id IN (SELECT CASE WHEN length(material_id) >= 18 THEN material_id ELSE lpad(material_id, 18, '0') END
                      FROM materials WHERE abv_percentage > 0)
GROUP BY billing_date, material_id
