WITH subs AS (
    SELECT DISTINCT * FROM subscribers
), cust AS (
    SELECT s.customer_id, c.country_name,
           CAST(2025 - year(
               CASE WHEN regexp_matches(s.dob, '^[0-9]{2}/[0-9]{2}/[0-9]{2}$') THEN
                   TRY_CAST(printf('%04d-%s-%s',
                       CASE WHEN CAST(substr(s.dob, 7, 2) AS INT) >= 20
                            THEN 1900 ELSE 2000 END + CAST(substr(s.dob, 7, 2) AS INT),
                       substr(s.dob, 1, 2), substr(s.dob, 4, 2)) AS DATE)
               END) AS INTEGER) AS age,
           s.first_name || ' ' || s.last_name AS customer_name
    FROM subs s LEFT JOIN countries c ON s.country_id = c.country_id
), last_day AS (
    SELECT customer_id, max(date) AS d, count(DISTINCT stream_id) AS num_streams
    FROM streams GROUP BY customer_id
), status AS (
    SELECT s.customer_id,
           CASE WHEN max(CASE WHEN s.subscription_stopped = 1 THEN 1 ELSE 0 END) = 1
                THEN 0 ELSE 1 END AS is_subscriber
    FROM streams s JOIN last_day l ON s.customer_id = l.customer_id AND s.date = l.d
    GROUP BY s.customer_id
), plan AS (
    SELECT customer_id, invoice_item AS subscriber_type FROM (
        SELECT i.customer_id, it.invoice_item,
               row_number() OVER (PARTITION BY i.customer_id
                                  ORDER BY i.invoice_date, i.invoice_id) AS rn
        FROM invoices i JOIN invoice_items it ON i.invoice_item_id = it.invoice_item_id
    ) WHERE rn = 1
)
SELECT c.customer_id, c.country_name, c.age, c.customer_name,
       CAST(st.is_subscriber AS INTEGER) AS is_subscriber, p.subscriber_type,
       l.num_streams
FROM cust c
JOIN plan p ON c.customer_id = p.customer_id
JOIN last_day l ON c.customer_id = l.customer_id
JOIN status st ON c.customer_id = st.customer_id
WHERE l.num_streams > 0
