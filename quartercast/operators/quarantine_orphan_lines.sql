SELECT p.sale_line_id, p.order_key, p.line_no, p.product_code, p.quantity, p.final_price, p.loaded_at
FROM product_sales p
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_key = p.order_key)
