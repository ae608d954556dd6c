WITH p AS (SELECT DISTINCT CASE WHEN length(trim(MATNR, ' ')) >= 18 THEN trim(MATNR, ' ') ELSE lpad(trim(MATNR, ' '), 18, '0') END AS k FROM material_master),
f AS (SELECT DISTINCT material_id AS k FROM invoices WHERE material_id IS NOT NULL)
SELECT (SELECT count(*) FROM p)::BIGINT AS product_keys,
       (SELECT count(*) FROM p WHERE k IN (SELECT k FROM f))::BIGINT AS matched_product_keys,
       (SELECT count(*) FROM p WHERE k NOT IN (SELECT k FROM f))::BIGINT AS unmatched_product_keys,
       (SELECT count(*) FROM f)::BIGINT AS fact_keys,
       (SELECT count(*) FROM f WHERE k NOT IN (SELECT k FROM p))::BIGINT AS unmatched_fact_keys
