SELECT DISTINCT aisle_id, aisle AS aisle_name, department_id FROM basket_lines
