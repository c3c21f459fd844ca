WITH order_company AS (
    SELECT o.order_key,
           CAST(o.delivered_on AS DATE) AS day,
           lower(CASE WHEN b.invoice_email IS NOT NULL THEN split_part(b.invoice_email, '@', -1)
                      ELSE o.customer_email_domain END) AS company,
           o.customer_email_domain
    FROM order_headers o LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
),
daily AS (
    SELECT oc.company, oc.day, CAST(SUM(p.final_price) AS DECIMAL(38,2)) AS sales
    FROM product_sales p
    JOIN order_company oc ON p.order_key = oc.order_key
    LEFT JOIN domain_industry i ON lower(oc.customer_email_domain) = lower(i.domain)
    WHERE p.final_price > 0
    GROUP BY oc.company, oc.day
),
active AS (
    SELECT company, COUNT(*) AS active_days FROM daily WHERE company IS NOT NULL GROUP BY company
),
eligible AS (
    SELECT company, active_days FROM active
    WHERE active_days > 700
      AND company NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'aol.com', 'me.com', 'comcast.net', 'mac.com',
        'msn.com', 'live.com', 'linkedin.com', 'sbcglobal.net', 'outlook.com', 'icloud.com',
        'earthlink.net', 'bill.com', 'verizon.net', 'att.net')
)
SELECT company, active_days FROM eligible
