SELECT 'repeated_customer_id' AS check_name,
       (SELECT count(*) FROM (SELECT customer_id FROM subscribers GROUP BY 1 HAVING count(*) > 1)) AS n
UNION ALL SELECT 'stream_customer_unknown',
       (SELECT count(DISTINCT customer_id) FROM streams
        WHERE customer_id NOT IN (SELECT customer_id FROM subscribers))
UNION ALL SELECT 'invoice_customer_unknown',
       (SELECT count(DISTINCT customer_id) FROM invoices
        WHERE customer_id NOT IN (SELECT customer_id FROM subscribers))
UNION ALL SELECT 'subscriber_without_invoice',
       (SELECT count(DISTINCT customer_id) FROM subscribers
        WHERE customer_id NOT IN (SELECT customer_id FROM invoices))
UNION ALL SELECT 'subscriber_without_stream',
       (SELECT count(DISTINCT customer_id) FROM subscribers
        WHERE customer_id NOT IN (SELECT customer_id FROM streams))
UNION ALL SELECT 'invoice_item_unknown',
       (SELECT count(*) FROM invoices
        WHERE invoice_item_id NOT IN (SELECT invoice_item_id FROM invoice_items))
UNION ALL SELECT 'stream_id_missing', (SELECT count(*) FROM streams WHERE stream_id IS NULL)
UNION ALL SELECT 'repeated_stream_row',
       (SELECT (SELECT count(*) FROM streams) - (SELECT count(*) FROM (SELECT DISTINCT * FROM streams)))
