"""Score document quality using attention over passages, trained on document-level labels.

Averaging over a long text would dilute a single passage that determines its quality. Instead, every
passage is encoded and the model learns which ones to attend to. Executors encode the training
sample and score the corpus; only the sample's features are collected, to fit the weights.
"""

from collections.abc import Sequence
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from loanlens.llm import passages
from loanlens.llm.attention import (
    GatedAttention,
    TrainingConfig,
    attention_pool,
    sigmoid,
)
from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.llm.passages import N_FEATURES
from loanlens.runtime import (
    broadcast_with_code,
    register_pickle_by_value,
    create_small_table,
)
from loanlens.sources.versions import VersionStore

SCORE_DECIMALS = 10


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train a text-only classifier on the `docs` whose `doc_id` has a 0/1 `label` in `labels`.

    Training uses a seeded sample of whole texts, limited to `max_documents` and `max_bytes` in
    total. Texts over a quarter of `max_bytes` are excluded. Identical texts are deduplicated and
    their labels averaged, so duplicates can't dominate the sample. Null labels and ids are skipped,
    and null text is treated as empty. With one class, all scores skew towards it; with no labels,
    all scores are 0.5.
    """
    text = coalesce(col("text"), lit(""))
    keyed = docs.select("doc_id", text.alias("text"), xxhash64(lit(config.seed), text))
    keyed = keyed.toDF("doc_id", "text", "key")
    doc_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    candidates = (
        keyed.select("doc_id", "key", octet_length("text").alias("n_bytes"))
        .filter(col("n_bytes") <= max_bytes // 4)
        .join(doc_labels, "doc_id")
        .groupBy("key", "n_bytes")
        .agg(avg("label").alias("label"))
        .orderBy("key")
        .head(max_documents)
    )
    within_budget = (
        total <= max_bytes for total in accumulate(row.n_bytes for row in candidates)
    )
    selected = [(row.key, row.label) for row in compress(candidates, within_budget)]
    sample = broadcast(
        create_small_table(docs.sparkSession, selected, "key long, label double")
    )

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        doc_indices, features = map(np.concatenate, zip(*passages.encode(texts)))
        bags = np.split(features, np.flatnonzero(np.diff(doc_indices)) + 1)
        return pa.array([bag.tobytes() for bag in bags], pa.binary())

    texts = keyed.drop("doc_id").join(sample, "key").dropDuplicates(["key"])
    bags = (
        texts.select("key", "label", encode_features("text").alias("rows"))
        .toArrow()
        .sort_by("key")
    )
    features = np.frombuffer(b"".join(bags["rows"].to_pylist()), np.uint8).reshape(
        -1, N_FEATURES
    )
    sizes = pc.binary_length(bags["rows"]).to_numpy() // N_FEATURES
    return GatedAttention.fit(features, sizes, bags["label"].to_numpy(), config)


def score_documents(
    docs: DataFrame, model: GatedAttention, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns, a `score` from 0 to 1, and per-passage `attention`.

    The score is the probability of label 1 and depends only on the text. Attention weights are in
    passage order and sum to 1; identical passages get equal weights. Texts are never truncated, and
    a null or empty text is treated as one empty passage. Duplicate rows get the same result, and
    empty input returns no rows. Output columns replace carried columns of the same name. No shuffle
    is required.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("score double, attention array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        doc_indices, logits, passage_log_odds = _run_passage_inference(
            broadcast_model.value, texts
        )
        weights, doc_log_odds = attention_pool(
            logits, passage_log_odds, np.bincount(doc_indices)
        )
        attention = pa.ListArray.from_arrays(
            doc_indices.searchsorted(range(len(texts) + 1)), weights
        )
        # Round off floating-point error in matrix products, which varies with a row's batch position.
        scores = sigmoid(doc_log_odds).round(SCORE_DECIMALS)
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])

    scored = pack_carry_columns(docs, carry, judged=score_batch("text")).select(
        "carried", "judged.*"
    )
    return unpack_carry_columns(scored, "score", "attention")


def score_passages(
    docs: DataFrame, model: GatedAttention, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Explain document scores with one row per `passage`, numbered from 0 by `passage_no`.

    `log_odds` are those of a document that attends only to this passage. Their sum, weighted by
    `attention`, equals the log-odds of `score_documents`. Concatenating the passages in order
    reproduces the text, and a null or empty text is treated as one empty passage. Duplicate rows
    get the same passages, and empty input returns no rows. Output columns replace carried columns
    of the same name.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    fields = ["passage", "attention", "log_odds"]

    @arrow_udf("array<struct<passage: string, attention: double, log_odds: double>>")
    def score_batch(texts: pa.Array) -> pa.Array:
        doc_indices, logits, passage_log_odds = _run_passage_inference(
            broadcast_model.value, texts
        )
        weights, _ = attention_pool(logits, passage_log_odds, np.bincount(doc_indices))
        records = pa.StructArray.from_arrays(
            [passages.split(texts), weights, passage_log_odds], fields
        )
        return pa.ListArray.from_arrays(
            doc_indices.searchsorted(range(len(texts) + 1)), records
        )

    scored = pack_carry_columns(docs, carry, weighed=score_batch("text"))
    exploded = scored.select(
        "carried", posexplode("weighed").alias("passage_no", "part")
    )
    return unpack_carry_columns(exploded.select("*", "part.*"), "passage_no", *fields)


def save_classifier(spark: SparkSession, model: GatedAttention, store_path: str) -> int:
    """Save the model as a new version, so that later crawls are scored on the same scale."""
    versions = VersionStore(spark, store_path)
    version = versions.unused()
    versions.complete(
        version, **{name: param.tolist() for name, param in model._asdict().items()}
    )
    return version


def load_classifier(
    spark: SparkSession, store_path: str, version: int | None = None
) -> GatedAttention:
    """Load a model exactly as it was saved. Defaults to the latest version."""
    versions = VersionStore(spark, store_path)
    version = versions.latest() if version is None else version
    if version is None or not versions.is_complete(version):
        raise FileNotFoundError(f"No such classifier at {store_path}")
    return GatedAttention(
        **{name: np.array(param) for name, param in versions.note(version).items()}
    )


def _run_passage_inference(
    model: GatedAttention, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the document index, attention logit and log-odds of every passage."""
    outputs = [
        (doc_indices, *model.read(features))
        for doc_indices, features in passages.encode(texts)
    ]
    return tuple(map(np.concatenate, zip(*outputs)))


register_pickle_by_value(__name__)
