WITH order_company AS (
    SELECT o.order_key,
           CAST(o.delivered_on AS DATE) AS day,
           lower(CASE WHEN b.invoice_email IS NOT NULL THEN split_part(b.invoice_email, '@', -1)
                      ELSE o.customer_email_domain END) AS company,
           o.customer_email_domain,
           CASE WHEN o.contract_id IS NULL THEN 0 ELSE 1 END AS is_contract
    FROM order_headers o LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
),
daily AS (
    SELECT oc.company, oc.day, oc.is_contract, CAST(SUM(p.final_price) AS DECIMAL(38,2)) AS sales
    FROM product_sales p
    JOIN order_company oc ON p.order_key = oc.order_key
    LEFT JOIN domain_industry i ON lower(oc.customer_email_domain) = lower(i.domain)
    WHERE p.final_price > 0
    GROUP BY oc.company, oc.day, oc.is_contract
)
SELECT company, day, is_contract, sales FROM daily
