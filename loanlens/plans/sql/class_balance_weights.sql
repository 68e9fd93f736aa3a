SELECT loan_id, target, count(*) OVER (PARTITION BY target) AS class_rows,
    class_rows / count(*) OVER () AS class_share,
    count(*) OVER () / (count(DISTINCT target) OVER () * class_rows) AS weight
FROM loan_book
