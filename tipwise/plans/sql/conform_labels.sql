-- needs: conformed
q AS (SELECT 1)
SELECT order_id, tip FROM valid_labels
