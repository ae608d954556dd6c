SELECT billing_doc, line_item, count(*)::BIGINT AS versions
FROM (SELECT DISTINCT * FROM clean_billing)
WHERE billing_doc IS NOT NULL AND line_item IS NOT NULL
GROUP BY billing_doc, line_item HAVING count(*) > 1
