WITH order_company AS (
    SELECT o.order_key,
           CAST(o.delivered_on AS DATE) AS day,
           lower(CASE WHEN b.invoice_email IS NOT NULL THEN split_part(b.invoice_email, '@', -1)
                      ELSE o.customer_email_domain END) AS company,
           o.customer_email_domain
    FROM order_headers o LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
)
SELECT order_key, company FROM order_company
