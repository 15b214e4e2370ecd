-- The set-up rows that are enabled and in force on the default run date.
SELECT *
FROM lookup_values
WHERE enabled_flag = 'Y'
  AND (start_date IS NULL OR start_date <= DATE '2025-07-01')
  AND (end_date IS NULL OR end_date >= DATE '2025-07-01')
