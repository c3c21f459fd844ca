SELECT p.sale_line_id, p.order_key, p.final_price, o.delivered_on, o.customer_email_domain,
       o.billing_account_id, o.contract_id
FROM product_sales p JOIN order_headers o ON p.order_key = o.order_key
WHERE p.final_price > 0
