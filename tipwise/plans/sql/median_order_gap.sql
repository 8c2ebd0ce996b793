-- needs: conformed
q AS (SELECT 1)
SELECT m AS median_gap_hours, n_gaps FROM median_gap
