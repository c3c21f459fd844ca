SELECT 'lines_total' AS "check", COUNT(*) AS "rows" FROM product_sales
UNION ALL SELECT 'lines_repeated', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_sales)) FROM product_sales
UNION ALL SELECT 'lines_without_order', COUNT(*) FROM product_sales p
    WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_key = p.order_key)
UNION ALL SELECT 'lines_not_positive', COUNT(*) FROM product_sales WHERE final_price IS NULL OR final_price <= 0
UNION ALL SELECT 'orders_without_day', COUNT(*) FROM order_headers WHERE delivered_on IS NULL
UNION ALL SELECT 'orders_without_domain', COUNT(*) FROM order_headers WHERE customer_email_domain IS NULL
UNION ALL SELECT 'orders_without_account', COUNT(*) FROM order_headers o
    WHERE o.billing_account_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM billing_accounts b WHERE b.id = o.billing_account_id)
UNION ALL SELECT 'accounts_without_email', COUNT(*) FROM billing_accounts WHERE invoice_email IS NULL
UNION ALL SELECT 'accounts_email_without_at', COUNT(*) FROM billing_accounts
    WHERE invoice_email IS NOT NULL AND strpos(invoice_email, '@') = 0
UNION ALL SELECT 'industry_rows_repeated', COALESCE(SUM(c), 0) FROM (
    SELECT COUNT(*) AS c FROM domain_industry GROUP BY lower(domain) HAVING COUNT(*) > 1)
