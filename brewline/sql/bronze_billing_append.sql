SELECT strftime(ingest_date, '%Y-%m') AS landing_month, count(*) AS row_count, count(DISTINCT source_file) AS files, 1::BIGINT AS batches,
       count(ZZLOYALTY_ID) AS loyalty_rows, count(ZZPROMO_CODE) AS promo_rows
FROM billing_lines GROUP BY 1
