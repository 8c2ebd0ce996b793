SELECT DISTINCT department_id, department AS department_name FROM basket_lines
