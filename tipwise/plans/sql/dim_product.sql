SELECT DISTINCT product_id, product_name, aisle_id FROM basket_lines
