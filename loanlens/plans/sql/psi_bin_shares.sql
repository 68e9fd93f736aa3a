SELECT feature, bin_no, bin_start, bin_end, baseline_count, current_count, baseline_share,
    current_share
FROM drift_bins
WHERE study = 'feed' AND bin_no IS NOT NULL
