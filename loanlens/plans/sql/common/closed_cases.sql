SELECT * FROM past_scores WHERE target IS NOT NULL
