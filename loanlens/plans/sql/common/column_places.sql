-- The loan book's data columns in table order.
SELECT feature, place
FROM unnest([
    'duration', 'credit_amount', 'age', 'employment_since', 'income', 'existing_credits',
    'installment_commitment', 'residence_since', 'num_dependents', 'existing_debt', 'balance',
    'credit_limit',
    'housing', 'purpose', 'checking_status', 'credit_history', 'savings_status', 'employment',
    'personal_status', 'other_parties', 'property_magnitude', 'other_payment_plans', 'job',
    'own_telephone', 'foreign_worker', 'target'
]) WITH ORDINALITY AS listed(feature, place)
