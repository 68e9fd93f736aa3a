SELECT applicant_id, application_id, submitted_at, default_probability, prediction, risk_category
FROM decided_forms
WHERE is_valid AND applicant_id IS NOT NULL AND submitted_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY applicant_id ORDER BY submitted_at DESC, application_id DESC) = 1
