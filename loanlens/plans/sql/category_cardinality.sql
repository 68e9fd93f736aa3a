SELECT 'loan_book' AS table_name, feature AS column_name, count(DISTINCT category) AS n_distinct
FROM loan_categories GROUP BY feature
UNION ALL
SELECT 'applications', feature, count(DISTINCT category) FROM delivered_categories GROUP BY feature
