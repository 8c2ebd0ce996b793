-- needs: conformed
q AS (SELECT 1)
SELECT * FROM valid_lines
