SELECT 'row' AS basis, (SELECT count(*) FROM clean_billing)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_billing))::BIGINT AS unique_count,
       ((SELECT count(*) FROM clean_billing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_billing)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'key', count(*)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT billing_doc, line_item FROM clean_billing WHERE billing_doc IS NOT NULL AND line_item IS NOT NULL))::BIGINT,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT billing_doc, line_item FROM clean_billing WHERE billing_doc IS NOT NULL AND line_item IS NOT NULL)))::BIGINT
FROM clean_billing
