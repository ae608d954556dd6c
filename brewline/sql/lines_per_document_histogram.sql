SELECT lines_per_document, count(*)::BIGINT AS documents
FROM (SELECT billing_doc, count(*)::BIGINT AS lines_per_document FROM invoices GROUP BY billing_doc)
GROUP BY lines_per_document
