SELECT DISTINCT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
    1 + (score >= 0.15)::INT + (score >= 0.35)::INT + (score >= 0.60)::INT AS band_no
FROM score_history
WHERE score::TEXT NOT LIKE '%nan'
