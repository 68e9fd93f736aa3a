SELECT (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS slot,
    feature, category,
    'cat__' || feature || '_' || coalesce(category, 'nan') AS slot_name, count(*) AS n_loans
FROM loan_categories JOIN column_places USING (feature)
GROUP BY place, feature, category
