SELECT order_id, product_id, add_to_cart_order FROM basket_lines
