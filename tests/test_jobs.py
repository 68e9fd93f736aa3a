"""Tests for batch job outputs, error handling and idempotency."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pytest

from loanlens import cli
from loanlens.jobs import monitoring, preparation
from loanlens.operators import metrics
from loanlens.plans import scoring
from loanlens.plans.catalog import discover_queries
from loanlens.settings import Settings, load_settings
from loanlens.sources.storage import write_table
from loanlens.sources.tables import read_table
from loanlens.sources.versions import read_current
from tests.support import assert_same_rows, roc_auc, sample_table, collect_sorted


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    """Write the smallest sample export to CSV files and return their directory."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    lines = sample_table("sf0.001", "extract_lines").to_pandas().sort_values("line_no")
    for name, content in lines.groupby("file_name")["line"]:
        (export_dir / name).write_text(
            "".join(f"{line}\n" for line in content), encoding="utf-8"
        )
    return export_dir


def read_attempt_ids(output_dir) -> dict[str, str | None]:
    stage_files = Path(output_dir).glob("*/_stage.json")
    return {
        path.parent.name: json.loads(path.read_text()).get("attempt")
        for path in stage_files
    }


def test_cleaning_quarantines_with_reasons_and_is_idempotent(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/extract_lines.parquet"
    first_run = collect_sorted(
        preparation.clean_export(spark, source, str(tmp_path))["loans"]
    )
    tables = preparation.clean_export(spark, source, str(tmp_path))
    assert collect_sorted(tables["loans"]) == first_run
    assert collect_sorted(tables["repeats"].select("n_dropped")) == [(3,)]
    reason_counts = tables["quarantine"].groupBy("reason").count()
    assert collect_sorted(reason_counts) == [("malformed", 9), ("unlabelled", 1)]
    assert (
        tables["missing_values"].where("column_name = 'age'").first().pattern == "MNAR"
    )


def test_rejected_requests_keep_their_body_and_errors(spark, odd_dir, tmp_path):
    first_run = scoring.score_batch_requests_job(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        scoring.score_batch_requests_job(spark, odd_dir, str(tmp_path)), first_run
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    rejected = {row.body: row.problems for row in quarantine_df.collect()}
    assert len(rejected) == 7
    assert (
        rejected[None]
        == rejected['{"applications": null}']
        == [(None, ["body:malformed"])]
    )
    [entry_errors] = (errors for errors in rejected.values() if len(errors) > 1)
    assert (
        entry_errors[-1] == (5, ["duration:missing", "credit_amount:missing"])
        and len(entry_errors) == 5
    )


def test_validation_splits_entries_into_valid_and_reject_tables(
    spark, odd_dir, tmp_path
):
    result_df = scoring.validate_applications(spark, odd_dir, str(tmp_path))
    for name, predicate in (("valid", "is_valid"), ("rejects", "NOT is_valid")):
        stored_df = spark.read.parquet(f"{tmp_path}/{name}").select(
            "request_id", "entry_no"
        )
        assert collect_sorted(stored_df) == collect_sorted(
            result_df.where(predicate).select(stored_df.columns)
        )


def test_monitoring_reports_drift_and_summary(spark, odd_dir, tmp_path):
    loans, applications = (
        read_table(spark, odd_dir, name) for name in ("loan_book", "applications")
    )
    as_of = datetime(2025, 7, 1, tzinfo=UTC)
    loans_with_shared_id = loans.withColumnRenamed("loan_id", "branch_id")
    report = monitoring.monitor(
        loans_with_shared_id, applications, str(tmp_path), as_of=as_of
    )
    assert report["drift"].count() == 9
    assert report["summary"].toArrow().to_pylist() == [
        {
            "n_rows": applications.count(),
            "n_columns": 22,
            "n_issues": report["issues"].count(),
            "passed": False,
            "reported_at": as_of,
        }
    ]


def test_drift_from_stored_baseline_matches_direct_computation(
    spark, odd_dir, tmp_path
):
    loans, applications = (
        read_table(spark, odd_dir, name) for name in ("loan_book", "applications")
    )
    loans = loans.select("age", "income", "balance")
    monitoring.store_baseline(loans, loans.columns, f"{tmp_path}/fitted")
    drift_df = monitoring.report_drift_from_baseline(
        f"{tmp_path}/fitted", applications, f"{tmp_path}/later"
    )
    assert_same_rows(
        drift_df, monitoring.report_drift(loans, applications, f"{tmp_path}/now")
    )


def test_redelivery_overwrites_only_affected_days(spark, tmp_path):
    def validate_batch(*rows):
        timestamped_rows = [
            (datetime(2025, 1, day, tzinfo=UTC), age) for day, age in rows
        ]
        batch_df = spark.createDataFrame(
            timestamped_rows, "received_at timestamp, age bigint"
        )
        monitoring.validate_daily_batches(batch_df, str(tmp_path), ["age"])

    def read_ages(name):
        return sorted(
            row.age for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        )

    validate_batch((1, 30), (1, 31), (2, -1), (2, 40), (3, 50))
    assert (read_ages("accepted"), read_ages("quarantine")) == ([30, 31, 50], [-1, 40])
    validate_batch((2, 41), (2, 40), (3, -50))
    assert (read_ages("accepted"), read_ages("quarantine")) == ([30, 31, 40, 41], [-50])
    status_df = read_current(spark, f"{tmp_path}/verdicts").select(
        "received_day", "passed"
    )
    assert collect_sorted(status_df) == [
        (date(2025, 1, day), day < 3) for day in (1, 2, 3)
    ]


def test_classification_report_from_known_counts(spark):
    columns = ["n_defaults", "n_repaid", "false_negatives", "false_positives"]
    report = metrics.classification_report(
        spark.createDataFrame([(300, 700, 17, 367)], columns), []
    )
    repaid, defaults = (row[1:] for row in collect_sorted(report)[:2])
    assert repaid == pytest.approx((0.951, 0.476, 0.634, 700, 0.616), abs=5e-4)
    assert defaults == pytest.approx((0.435, 0.943, 0.596, 300, 0.616), abs=5e-4)


def test_load_settings_applies_overrides_and_rejects_invalid_input(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "threshold = 0.2\n[training]\ntrees = 7\n[extract]\nnumbers = ['age']\n"
    )
    settings = load_settings(str(path))
    assert (settings.threshold, settings.training.trees, settings.training.depth) == (
        0.2,
        7,
        4,
    )
    assert settings.extract.numbers == ("age",)

    path.write_text("[training]\ntress = 7\n")
    with pytest.raises(ValueError, match="tress"):
        load_settings(str(path))
    with pytest.raises(FileNotFoundError):
        load_settings(str(tmp_path / "absent.json"))


def test_example_settings_match_defaults():
    assert (
        load_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
        == Settings()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs


def test_trains_on_labelled_csv_with_custom_schema(spark, tmp_path):
    rng = np.random.default_rng(0)
    header = "Income,Debt,Balance,CreditLimit,Note,target,Went bad"
    lines = [header, "8,2,3,4,,7,1", "1,1,1,1,,1,NA"]
    for income, debt, balance in rng.integers(10, 1000, (200, 3)):
        lines.append(
            f'{income},{debt},{balance},1000,"a,\nb",{debt % 2},{int(balance > 600)}'
        )
    (tmp_path / "own.csv").write_text("\n".join(lines + lines[1:2]))
    (tmp_path / "quick.toml").write_text("[training]\ntrees = 2\nfolds = 2")
    args = ["--input", f"{tmp_path}/own.csv", "--settings", f"{tmp_path}/quick.toml"]
    assert (
        cli.main(["train", *args, "--label", "Went bad", "--output", str(tmp_path)])
        == 0
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    roles = {
        row.column_name: (row.stored_as, row.role)
        for row in read_output("clean/roles").collect()
    }
    assert (
        roles["CreditLimit"] == ("credit_limit", "number")
        and roles["Note"][1] == "category"
    )
    assert roles["target"] == ("target_6", "number") and roles["Went bad"] == (
        "target",
        "label",
    )
    loans = read_output("features/loans")
    assert collect_sorted(loans.select("record_id")) == [
        (record_id,) for record_id in range(201)
    ]
    ratios = loans.where("income = 8").select("dti_ratio", "utilization_ratio")
    assert collect_sorted(ratios) == [(0.25, 0.75)]
    assert read_output("clean/unlabelled").count() == 1
    predictions = read_output("evaluate/predictions").toPandas()
    assert roc_auc(predictions["target"], predictions["probability"]) > 0.99
    top_feature = (
        read_output("evaluate/top_features").where("rank_no = 1").first().feature
    )
    assert top_feature in ("num__balance", "num__utilization_ratio")


def test_cli_fails_with_exit_code_and_error_message(spark, tmp_path, capsys):
    args = ["run", "--input", f"{tmp_path}/in.csv", "--output", f"{tmp_path}/out"]
    assert cli.main(args) == 1
    assert "No CSV export" in capsys.readouterr().err

    (tmp_path / "in.csv").write_text("age\n30\n")
    assert cli.main(args) == 1
    assert "label column 'class'" in capsys.readouterr().err

    with pytest.raises(SystemExit, match="2"):
        cli.main([*args, "--until", "deploy"])


def test_cli_score_monitor_and_query_commands_write_output(spark, odd_dir, tmp_path):
    model_path = f"{odd_dir}/scorecard_terms.parquet"
    input_path = f"{odd_dir}/applications.parquet"
    commands = {
        "decisions": ["score", "--model", model_path, "--applications", input_path],
        "drift": [
            "monitor",
            "--baseline",
            f"{odd_dir}/loan_book.parquet",
            "--current",
            input_path,
        ],
        "result": ["query", "age_group_counts", "--data", odd_dir],
    }
    for table, args in commands.items():
        assert cli.main([*args, "--output", str(tmp_path)]) == 0
        assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()
