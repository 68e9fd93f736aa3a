SELECT target, count(*) AS class_rows, count(*) / sum(count(*)) OVER () AS class_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM loan_book
GROUP BY target
