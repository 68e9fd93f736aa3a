"""Small edge-case tables for tests. All people, loans and malformed records are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from loanlens.schema import CATEGORICAL_COLUMNS, FIELDS, LOAN_NUMERIC_COLUMNS
from tests.support import append_table_file

NAN = float("nan")
MONDAY = datetime(2025, 1, 6, tzinfo=UTC)

# Values differing only in case, whitespace or Unicode normalization, and two that UTF-16 missorts.
TEXTS = ["own", "Own", "own ", "", None, "nan", "café", "café", "～", "\U0001f3e0"]

EXPORT = {
    "plain.csv": [
        "duration,credit_amount,age,existing_credits,purpose,class",
        "12,1000,30,1,car,good",
        "12,1000,30,1,car,good",
        "12.0,1000,30,1,car,good",
        '"12","1000",30,1,"car",good',
        '24,"1,250.00",NA,2,"a ""nice"", old car",bad',
        "12d, 900 ,1e2,,,Bad",
        "١٢,1e999,.5,5.,null,",
        "6,0,-3,0x10, car,bad",
        '6,250000,41,1,"",#N/A N/A',
        "",
        " ",
        "6,100,20,1,car",
        "6,100,20,1,car,good,extra",
        '6,100,20,1,"cut,good',
        '6,100,20,1,c"ar,good',
        '6,100,20,1,"car"s,good',
        '6,100,20,1,"' + '"",' * 20_000 + '",good',
        *(
            f"{n},{100 * n},{20 + n},1,tv,{'bad' if n % 3 else 'good'}"
            for n in range(1, 15)
        ),
    ],
    "renamed.csv": [
        '"Class",Purpose,ExistingCredits,Age,Credit  Amount,duration,Duration,DTI,--,débt',
        "good,car,1,30,1000,12,99,1,2,3",
        "bad,car,1,30,1000,12,99,1.5,,x",
    ],
    "unlabelled.csv": ["duration,age", "12,30", "12", ""],
    "header_only.csv": ["duration,class"],
    "broken_header.csv": ['duration,"class', "12,good"],
    "no_header.csv": [None, "12,good", ""],
}

FORM = '"duration": 12, "credit_amount": 1000, "age": 30'
SINGLE_BODIES = [
    f"{{{FORM}}}",
    f' \n{{{FORM},\n"income": 0.5, "housing": "own", "purpose": "caf\\u00e9 \\"x\\""}}\t',
    '{"duration": 48.0, "credit_amount": "1.2e4", "age": " 24 ", "existing_credits": 4e0}',
    '{"duration": 0, "credit_amount": 0, "age": 17}',
    '{"duration": 1.5, "credit_amount": "12d", "age": true, "income": 1e999, "job": 3}',
    '{"duration": null, "Age": 30, "extra": {"credit_amount": 5}, "housing": ["own"], "job": {}}',
    f'{{{FORM}, "age": 19, "purpose": 1, "purpose": "", "income": "NaN"}}',
    f'{{{FORM}, "age": 70, "extra": {{"a": 1, "a": 2}}}}',
    f'{{{FORM}, "existing_credits": 9223372036854775807, "housing": "12"}}',
    f'{{{FORM}, "existing_credits": 9223372036854775808, "income": ""}}',
    "{}",
    f"{{{FORM}}} trailing",
    f"{{{FORM}}}, {{{FORM}}}",
    f"{{{FORM}}}]",
    f"{{{FORM},}}",
    f'{{{FORM}, "income": NaN}}',
    "{'duration': 12}",
    f"[{{{FORM}}}]",
    f"{{{FORM}",
    "null",
    "",
    None,
]
BATCH_BODIES = [
    f'{{"applications": [{{{FORM}}}, {{{FORM}}}, {{{FORM}, "age": 22}}]}}',
    f'{{"applications": [{{{FORM}}}, 7, null, "text", [], {{"age": 30}}]}}',
    f'{{"applications": [7], "applications": [{{{FORM}}}]}}',
    '{"applications": []}',
    f'{{"applications": {{{FORM}}}}}',
    '{"applications": "[]"}',
    '{"applications": null}',
    '{"Applications": []}',
    f"[{{{FORM}}}]",
    None,
]

TERMS = [
    ("intercept", "intercept", "", "", 0.0, 1.0, -0.9),
    ("months", "num", "duration", "", 24.0, 15.0, 0.4),
    ("strain", "num", "dti_ratio", "", 0.2, 0.5, 0.3),
    ("burden", "num", "loan_burden", "", -1.0, 900.0, 0.01),
    ("size", "num", "log_credit_amount", "", 8.0, 1.5, 0.2),
    ("nobody's", "num", "residence_since", "", 3.0, 2.0, 0.7),
    ("owner", "cat", "housing", "own", 0.0, 1.0, -0.5),
    ("blank", "cat", "housing", "", 0.0, 1.0, 0.6),
    ("cafe", "cat", "purpose", "café", 0.0, 1.0, 1.1),
    ("young", "cat", "age_group", "18-25", 0.0, 1.0, 0.35),
    ("idle", "cat", "job", "own", 0.0, 1.0, 0.0),
]

# Each tree maps a path from the root to a split's (term, threshold) or to a leaf value.
TREES = [
    {"": -1.0},
    {"": ("months", 0.0), "L": -0.2, "R": ("months", 0.8), "RL": 0.1, "RR": 0.5},
    {
        "": ("owner", 0.5),
        "L": ("strain", 0.0),
        "LL": ("young", 0.5),
        "LLL": ("strain", -0.3),
        "LLLL": -0.4,
        "LLLR": -0.1,
        "LLR": 0.3,
        "LR": 0.6,
        "R": ("blank", 0.5),
        "RL": ("months", -0.8),
        "RLL": -0.7,
        "RLR": -0.25,
        "RR": 0.9,
    },
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all eight edge-case tables to `data_dir` and return its path."""
    rng = random.Random(7)
    append_table_file(data_dir, "extract_lines", _extract_lines())
    append_table_file(data_dir, "loan_book", _loan_book(rng))
    append_table_file(data_dir, "applications", _applications(rng))
    append_table_file(data_dir, "scoring_requests", _requests(rng))
    append_table_file(data_dir, "loan_outcomes", _outcomes(rng))
    append_table_file(data_dir, "score_history", _score_history(rng))
    term_columns = ("term", "kind", "feature", "category", "center", "spread", "weight")
    append_table_file(
        data_dir, "scorecard_terms", [dict(zip(term_columns, term)) for term in TERMS]
    )
    return append_table_file(data_dir, "tree_nodes", _tree_nodes())


def _random_application_fields(rng: random.Random) -> dict:
    """Generate fields with many ties, zeros, negatives and nulls. `residence_since` is never set."""
    return {
        "duration": rng.choice([None, 0, 6, 12, 12, 24, 24, 36, 37, 48]),
        "credit_amount": rng.choice(
            [NAN, 0.0, 1e3, 1e4, *[rng.expovariate(1e-3) ** 1.3] * 6]
        ),
        "age": rng.choice([None, 0, 17, 18, 24, 25, 26, 35, 45, 55, 56, 100, 101]),
        "employment_since": rng.choice([None, 0.0, -0.0, 0.1, 0.3, 2.5]),
        "income": rng.choice(
            [None, NAN, 0.0, 0.5, 20000.0, 20000.0, rng.uniform(-3e3, 9e4)]
        ),
        "existing_credits": rng.choice([None, 1, 1, 1, 3, 4]),
        "installment_commitment": 0.1,
        "num_dependents": rng.choice([1.0] * 30 + [6.0]),
        **{name: rng.choice(TEXTS) for name in ("housing", "purpose")},
        **{name: rng.choice(["a", "b"]) for name in CATEGORICAL_COLUMNS[2:6]},
        "job": rng.choice(["x" * 5000 + "a", "x" * 5000 + "b", *map(str, range(12))]),
        "foreign_worker": "no",
    }


def _extract_lines() -> list[dict]:
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in EXPORT.items()
        for line_no, line in enumerate(content, start=1)
        if line is not None
    ]
    return [{"line_id": 1000 - index, **line} for index, line in enumerate(lines)]


def _loan_book(rng: random.Random) -> list[dict]:
    loans = [
        {
            **_random_application_fields(rng),
            "balance": rng.choice([None, -5.0, 0.0, 500.0, 9000.0]),
            "credit_limit": rng.choice([None, 0.0, 1000.0, 4000.0]),
            "target": int(rng.random() < 0.3),
        }
        for _ in range(120)
    ]
    loans += [loans[0]] * 60 + [{**loans[0], "target": 1 - loans[0]["target"]}]
    loans += [
        {"target": 0},
        {**dict.fromkeys(LOAN_NUMERIC_COLUMNS[3:5], NAN), "target": 0},
    ]
    loans += [
        {"existing_debt": 70.0, "target": 1},
        {**loans[1], "existing_debt": 300.0},
    ]
    ids = rng.sample(range(-50, 5000), len(loans))
    return [{**loan, "loan_id": loan_id} for loan_id, loan in zip(ids, loans)]


def _applications(rng: random.Random) -> list[dict]:
    rows = []
    for application_id in range(240):
        # The fourth week has no submissions, and many timestamps fall on a day boundary.
        day = rng.choice([0, 2, 6, 7, 13, 14, 20, 28, 35])
        submitted_at = MONDAY + timedelta(
            days=day, seconds=rng.choice([0, 43_200, 86_399.999999])
        )
        fields = (
            _random_application_fields(rng)
            if application_id % 20 != 19
            else {name: rows[-1].get(name) for name in FIELDS}
        )
        if day >= 28:
            fields |= {"income": None, "housing": "boat", "installment_commitment": 0.2}
        row = {
            "application_id": application_id,
            "applicant_id": rng.choice([None, *range(25)]),
            "branch_id": rng.choice([None, 1, 1, 1, 2, 3]) if application_id else 9,
            "submitted_at": None if application_id % 17 == 3 else submitted_at,
            "received_at": submitted_at
            + timedelta(days=rng.choice([0, 0, 0, 0, 8, -1])),
        }
        rows.append(row | fields)
    return rows + rng.choices(rows, k=30) + [rows[5]] * 100


def _requests(rng: random.Random) -> list[dict]:
    random_bodies = [
        json.dumps(_random_application_fields(rng)).replace("NaN", "null")
        for _ in range(30)
    ]
    requests = [("single", body) for body in SINGLE_BODIES + random_bodies]
    requests += [("batch", body) for body in BATCH_BODIES] + [
        ("Batch", BATCH_BODIES[0])
    ]
    rows = [
        {
            "request_id": request_id,
            "branch_id": rng.choice([None, 1, 1, 2]),
            "received_at": MONDAY,
            "endpoint": endpoint,
            "body": body,
        }
        for request_id, (endpoint, body) in enumerate(requests)
    ]
    return rows + rows[::3]


def _outcomes(rng: random.Random) -> list[dict]:
    rows = [
        {
            "report_id": report_id,
            "application_id": rng.randrange(60, 260),
            "reported_at": MONDAY + timedelta(days=rng.choice([10, 60, 90])),
            "class": rng.choice(["good", "good", "bad", "bad", "Bad", None]),
        }
        for report_id in range(250)
    ]
    return rng.sample(rows + rows[:20], 270)


def _score_history(rng: random.Random) -> list[dict]:
    edge_case_scores = [
        0.0,
        0.05,
        0.15,
        0.26,
        0.34996,
        0.35,
        0.5,
        0.6,
        0.94,
        1.0,
        0.03125,
        0.09375,
        NAN,
        None,
    ]
    rows = []
    for case_id in range(300):
        target = rng.choice([None, 0, 0, 0, 1, 1])
        month_start = datetime(2023, rng.choice([2, 4, 5]), 1, tzinfo=UTC)
        case = {
            "case_id": case_id,
            "branch_id": rng.choice([None, 1, 1, 2, 3]),
            "scored_at": month_start - timedelta(microseconds=rng.choice([0, 1])),
            "target": target,
        }
        scores = {
            "linear_v1": rng.choice(edge_case_scores),
            "crowded": 0.3 + rng.random() * 1e-6,
            "": 0.26,
        }
        if case_id % 4:
            scores["sharp"] = scores["Sharp"] = rng.betavariate(
                1 + 3 * (target or 0), 3
            )
        scores[{0: "only repaid", 1: "only defaults", None: "only open"}[target]] = (
            rng.random()
        )
        rows += [
            {**case, "model_name": name, "score": score}
            for name, score in scores.items()
        ]
    return rows + rng.choices(rows, k=100)


def _tree_nodes() -> list[dict]:
    nodes = [
        (tree_no, path, node)
        for tree_no, tree in enumerate(TREES)
        for path, node in tree.items()
    ]
    return [
        {
            "node_id": node_id,
            "tree_no": tree_no,
            "node_path": path,
            "is_leaf": (is_leaf := isinstance(node, float)),
            "term": "" if is_leaf else node[0],
            "threshold": 0.0 if is_leaf else node[1],
            "leaf_value": node if is_leaf else 0.0,
        }
        for node_id, (tree_no, path, node) in enumerate(nodes)
    ]
