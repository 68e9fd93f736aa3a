"""Test gated attention against a reference implementation, and classifier accuracy on a holdout."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from loanlens.llm import classifier, passages, queries
from loanlens.llm.attention import GatedAttention, TrainingConfig, attention_pool
from loanlens.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    make_documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import sample_dir, sample_table, collect_sorted

LABEL_SCHEMA = "doc_id long, label int"


def reference_log_odds(model, bag):
    hidden = np.tanh(bag / 255 @ model.encoder + model.encoder_bias)
    gates = np.tanh(hidden @ model.tanh_gate) / (
        1 + np.exp(-hidden @ model.sigmoid_gate)
    )
    exp_scores = np.exp(gates @ model.attention)
    return (exp_scores / exp_scores.sum()) @ hidden @ model.classifier + model.bias[0]


def make_multi_passage_text(doc_id):
    """Generate a 20-passage text, with one low-quality passage if `doc_id` is odd."""
    parts = [prose(100 * doc_id + k, 120)[:511] for k in range(20)]
    if doc_id % 2:
        parts[doc_id % 20] = "$$$ ".join(parts[0].split())[:511]
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_multi_passage_text(n)) for n in range(80)] + edge_case_rows()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    return classifier.fit_classifier(
        docs_df, create_small_table(spark, labels, LABEL_SCHEMA)
    )


def test_scores_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    initial_model = GatedAttention.initial(5, TrainingConfig(hidden=4, gates=3))
    model = GatedAttention(*(rng.normal(size=param.shape) for param in initial_model))
    features = rng.integers(256, size=(8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.eye(3)[0]

    def log_odds():
        return np.array(
            [reference_log_odds(model, bag) for bag in np.split(features, [3, 4])]
        )

    np.testing.assert_allclose(
        attention_pool(*model.read(features), sizes)[1], log_odds()
    )
    for param, gradient in zip(model, model.gradient(features, sizes, labels)):
        for index in np.ndindex(param.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                param[index] += delta
                losses.append(
                    np.mean(np.logaddexp(0, log_odds()) - labels * log_odds())
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_passage_encoding_covers_full_text_and_is_batch_independent():
    def encode_texts(*texts):
        return np.vstack(
            [rows for _, rows in passages.encode(pa.array(texts, pa.string()))]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 512,
        "b" * 513,
        "again and again and again",
        prose(0, 60_000),
        "",
    ]
    unbatched = [encode_texts(text) for text in texts]
    assert list(map(len, unbatched)) == [
        -(-len((text or " ").encode()) // 512) for text in texts
    ]
    assert np.array_equal(encode_texts(*texts), np.vstack(unbatched))
    assert unbatched[-3][0, -3:-1].tolist() == [
        round(255 * (n / 5) ** 0.5) for n in (3, 1)
    ]
    assert not np.array_equal(encode_texts(texts[-2][:-1] + "#")[-1], unbatched[-2][-1])


def test_attention_identifies_low_quality_passage_in_held_out_text(spark, model):
    docs_df = make_documents(
        spark, [(n, make_multi_passage_text(n)) for n in range(100, 140)]
    )
    for doc_id, score, attention in classifier.score_documents(
        docs_df, model
    ).collect():
        assert (score < 0.5) == doc_id % 2 and sum(attention) == pytest.approx(1)
        assert attention[doc_id % 20] > 0.5 if doc_id % 2 else max(attention) < 0.5


def test_scoring_handles_edge_case_rows(spark, model):
    rows = edge_case_rows()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    scored = classifier.score_documents(docs_df, model, docs_df.columns).collect()
    scores = {(row.text or "", row.score) for row in scored}
    assert len(scored) == len(rows) and len(scores) == len(
        {row[1] or "" for row in rows}
    )
    assert all(0 <= score <= 1 for _, score in scores) and dict(scores)[""] < 0.5
    assert classifier.score_documents(docs_df.limit(0), model).collect() == []


def test_passages_reconstruct_document_text_and_score(spark, model):
    texts = [make_multi_passage_text(105), "x" + "\U0001f3e0é" * 700, *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    actual = (
        classifier.score_passages(docs_df, model).toPandas().sort_values("passage_no")
    )
    for doc_id, score, attention in classifier.score_documents(
        docs_df, model
    ).collect():
        doc_rows = actual[actual["doc_id"] == doc_id]
        assert "".join(doc_rows["passage"]) == (texts[doc_id] or "")
        assert doc_rows["attention"].tolist() == pytest.approx(attention)
        assert 1 / (
            1 + np.exp(-doc_rows["attention"] @ doc_rows["log_odds"])
        ) == pytest.approx(score)
    assert "$$$" in actual.query("doc_id == 0 and attention > 0.5")["passage"].item()
    assert classifier.score_passages(docs_df.limit(0), model).collect() == []


def test_save_and_load_preserves_exact_weights(spark, model, tmp_path):
    untrained = GatedAttention.initial(passages.N_FEATURES, TrainingConfig())
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        classifier.load_classifier(spark, model_dir)
    assert [
        classifier.save_classifier(spark, m, model_dir) for m in (model, untrained)
    ] == [0, 1]
    assert all(
        map(np.array_equal, classifier.load_classifier(spark, model_dir), untrained)
    )
    assert all(
        map(
            np.array_equal,
            classifier.load_classifier(spark, model_dir, version=0),
            model,
        )
    )


def test_training_sample_respects_limits_and_deduplicates_texts(spark, monkeypatch):
    docs_df = make_documents(
        spark, [(n, f"{max(n, 180):0600}") for n in range(200)] + [(200, "x" * 9000)]
    )
    labels_df = create_small_table(
        spark, [(n, int(n > 0)) for n in range(201)], LABEL_SCHEMA
    )
    monkeypatch.setattr(
        GatedAttention, "fit", lambda _, sizes, labels, __: (sizes, labels)
    )
    sizes, mean_labels = classifier.fit_classifier(docs_df, labels_df, max_bytes=20_000)
    assert sizes.tolist() == [2] * 20 and sorted(mean_labels) == [180 / 181] + [1] * 19
    assert len(classifier.fit_classifier(docs_df, labels_df, max_bytes=3100)[0]) == 5
    assert len(classifier.fit_classifier(docs_df, labels_df, max_documents=3)[0]) == 3


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1)], 0.6, 1)]
)
def test_fit_handles_no_labels_or_single_class(spark, labels, low, high):
    docs_df = make_documents(spark, [(1, prose(1, 50)), (2, None)])
    fitted = classifier.fit_classifier(
        docs_df, create_small_table(spark, labels, LABEL_SCHEMA)
    )
    scored = classifier.score_documents(docs_df, fitted).collect()
    assert all(low <= row.score <= high for row in scored)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    result_df = queries.quality_scores(spark, sample_dir("sf0.01"))
    actual = result_df.toPandas().merge(sample_table("sf0.01", "labels").to_pandas())
    assert actual["held_out"].equals(
        actual["doc_id"].map(lambda n: zlib.crc32(b"%d" % n) % 3 == 1)
    )
    assert (actual["predicted"] == actual["quality"])[actual["held_out"]].mean() >= 0.98

    labels_df = queries.read_corpus_table(spark, sample_dir("sf0.01"), "labels")
    flipped_label = expr(f"IF({queries.IS_HELD_OUT}, 1 - quality, quality)")
    write_data_dir(labels_df.withColumn("quality", flipped_label), tmp_path, "labels")
    texts_df = queries.read_corpus_table(spark, sample_dir("sf0.01")).select(
        "doc_id", "text"
    )
    assert collect_sorted(
        queries.quality_scores(spark, write_data_dir(texts_df, tmp_path))
    ) == collect_sorted(result_df)
