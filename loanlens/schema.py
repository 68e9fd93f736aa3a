"""Schemas of the lender's tables."""

from collections.abc import Mapping

LABEL = "target"

NUMERIC_TYPES = {
    "duration": "bigint",
    "credit_amount": "double",
    "age": "bigint",
    "employment_since": "double",
    "income": "double",
    "existing_credits": "bigint",
    "installment_commitment": "double",
    "residence_since": "double",
    "num_dependents": "double",
}
NUMERIC_COLUMNS = tuple(NUMERIC_TYPES)
CATEGORICAL_COLUMNS = (
    "housing",
    "purpose",
    "checking_status",
    "credit_history",
    "savings_status",
    "employment",
    "personal_status",
    "other_parties",
    "property_magnitude",
    "other_payment_plans",
    "job",
    "own_telephone",
    "foreign_worker",
)
CATEGORICAL_TYPES = dict.fromkeys(CATEGORICAL_COLUMNS, "string")

# The fields of an application form.
FIELD_TYPES = NUMERIC_TYPES | CATEGORICAL_TYPES
FIELDS = tuple(FIELD_TYPES)

# Closed loans also have account columns; the CSV export omits two of the form's numeric fields.
ACCOUNT_NUMERIC_COLUMNS = ("existing_debt", "balance", "credit_limit")
LOAN_NUMERIC_COLUMNS = NUMERIC_COLUMNS + ACCOUNT_NUMERIC_COLUMNS
EXTRACT_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in ("employment_since", "income")
)

TABLE_SCHEMAS = {
    "extract_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "loan_book": {
        "loan_id": "bigint",
        **NUMERIC_TYPES,
        **dict.fromkeys(ACCOUNT_NUMERIC_COLUMNS, "double"),
        **CATEGORICAL_TYPES,
        LABEL: "int",
    },
    "applications": {
        "application_id": "bigint",
        "applicant_id": "bigint",
        "branch_id": "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        **FIELD_TYPES,
    },
    "scoring_requests": {
        "request_id": "bigint",
        "branch_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "body": "string",
    },
    "loan_outcomes": {
        "report_id": "bigint",
        "application_id": "bigint",
        "reported_at": "timestamp",
        "class": "string",
    },
    "score_history": {
        "case_id": "bigint",
        "model_name": "string",
        "branch_id": "bigint",
        "scored_at": "timestamp",
        "score": "double",
        LABEL: "int",
    },
    "scorecard_terms": {
        "term": "string",
        "kind": "string",
        "feature": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
    "tree_nodes": {
        "node_id": "bigint",
        "tree_no": "int",
        "node_path": "string",
        "is_leaf": "boolean",
        "term": "string",
        "threshold": "double",
        "leaf_value": "double",
    },
}

# Feeds use at-least-once delivery, so rows with the same key are duplicates.
DEDUP_KEYS = {
    "applications": ("application_id",),
    "scoring_requests": ("request_id",),
    "loan_outcomes": ("report_id",),
    "score_history": ("case_id", "model_name"),
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
