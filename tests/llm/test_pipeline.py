"""End-to-end tests that check the output of each pipeline stage. The credential here is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from loanlens.llm.queries import read_corpus_table
from loanlens.llm.secrets import BlobLedger
from tests.llm.support import (
    write_data_dir,
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)


def test_pipeline_end_to_end(spark, tmp_path):
    clean_rows = [(n, prose(100 + n, 150 + n), "en", f"s{n % 3}") for n in range(60)]
    dirty_rows = [
        (100, clean_rows[0][1]),
        (101, f"{clean_rows[1][1]} and a little more"),
        (102, "$$$ ".join(words(prose(200, 100)))),
        (103, "too short"),
        (104, f"{prose(201, 200)} password=madeUpValue {prose(202, 9)}"),
    ]
    docs = make_documents(spark, clean_rows + dirty_rows + edge_case_rows())
    docs = with_clashing_columns(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    output_dir = f"{tmp_path}/out"
    ledger_dir = f"{tmp_path}/ledger"
    packed = corpus_pipeline.run(
        spark, write_data_dir(docs, tmp_path), output_dir, ledger_dir
    ).collect()
    tables = [
        read_corpus_table(spark, output_dir, name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    filtered, deduplicated, redacted, mixed = (table.collect() for table in tables)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    expected_ids = Counter([*range(60), 104, None, 9100, 9101, 9102, 9102, -(2**63)])
    assert count_ids(filtered) == expected_ids + Counter([100, 101, 9101])
    assert count_ids(deduplicated) == count_ids(redacted) == expected_ids
    [changed_row] = set(redacted) - set(deduplicated)
    assert changed_row.text == f"{prose(201, 200)} [REDACTED] {prose(202, 9)}"
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)

    words_in, words_out = (
        sum(len(words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, rel=0.001)
    assert sum(row.size for row in packed) == words_out
    placements = [
        (row.sequence_id, row.doc_id) for row in packed if row.doc_id is not None
    ]
    assert len(set(placements)) == len(placements)

    n_entries = BlobLedger(spark, ledger_dir).entries().count()
    rerun = corpus_pipeline.redact_secrets(
        spark, tables[1], str(tmp_path), ledger_dir
    ).collect()
    assert Counter(rerun) == Counter(redacted)
    assert BlobLedger(spark, ledger_dir).entries().count() == n_entries > 0


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(make_documents(spark, []), tmp_path)
        ).collect()
        == []
    )
