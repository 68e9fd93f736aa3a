"""Predefined corpus queries, each taking a Spark session and a data directory.

The directory contains the tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os
from fractions import Fraction
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    expr,
    flatten,
    floor,
    forall,
    sha2,
    size,
    spark_partition_id,
    transform,
)

from loanlens.llm import (
    classifier,
    divergence,
    extraction,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    secrets,
    sharding,
    tokens,
    whitening,
)
from loanlens.llm.frames import materialize_to_parquet
from loanlens.llm.vector_search import PermutationIndex
from loanlens.runtime import scratch_folder, create_small_table
from loanlens.sources.tables import table_path

N_SHARDS = 40
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "piece_bpe_32k.model"
IS_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 <=> 1"

# Embeddings are quantized to an integer grid before whitening, using this scale and zero point.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
N_COMPONENTS = 16

SOURCE_DIVERGENCES_SQL = (files(__package__) / "source_divergences.sql").read_text(
    encoding="utf-8"
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it if it has fewer input splits than cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id()).distinct()
    needs_repartition = len(df.inputFiles()) < cores and partition_ids.count() < cores
    return df.repartition(cores) if needs_repartition else df


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is typical of its language and source."""
    verdicts = quality.evaluate_quality(read_corpus_table(spark, data_dir))
    first_cols = ["doc_id", *quality.COUNT_COLUMNS[:5], "base_failed", "kept"]
    return verdicts.select(
        *first_cols, *(c for c in verdicts.columns if c not in first_cols)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 other embeddings by inner product for every twentieth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    config = jaccard.Similarity(width=4, threshold=Fraction(85, 100))
    return jaccard.cluster_near_duplicates(read_corpus_table(spark, data_dir), config)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    clusters: DataFrame | None = None,
    config: packing.PackingConfig = packing.PackingConfig(),
) -> DataFrame:
    """Pack all document chunks into sequences, keeping duplicates in separate sequences.

    If `clusters` from `near_duplicate_classes` is given, no sequence contains two documents from
    the same cluster.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    if clusters is None:
        return packing.pack_documents(docs, config)
    clustered = docs.join(
        clusters.select("doc_id", "component_id").distinct(), "doc_id", "left"
    )
    return packing.pack_documents(clustered, config, cluster=col("component_id"))


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, using the vocabulary in TOKENIZER_DIR by default."""
    if not (model_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass model_path, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    counter = tokens.UnigramCounter.from_sentencepiece(model_path)
    return tokens.count_tokens(read_corpus_table(spark, data_dir), counter)


def shard_layout(
    spark: SparkSession, data_dir: str, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to 40 size-balanced shards, with consecutive `slot` numbers per shard."""
    map_folder = map_folder or scratch_folder(spark, "slot-map")
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir), N_SHARDS, map_folder
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir), MIX_CONFIG)
    parts = flatten("draws.parts")
    shard_cols = [parts["shard"].alias("shards"), parts["words"].alias("shard_words")]
    return plan.select("doc_id", "size", "source_size", "target", "taken", *shard_cols)


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page with the default extractor."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages, extraction.fit_default_extractor(pages))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr(IS_HELD_OUT))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, carry=["doc_id", "held_out"])


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of generic ones."""
    ledger_folder = ledger_folder or scratch_folder(spark, "secret-ledger")
    findings_df = secrets.find_secrets(
        read_corpus_table(spark, data_dir), ledger_folder
    )
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term divergences between same-language sources, and each one's top 10 outliers."""
    return divergence.audit_sources(read_corpus_table(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on distinct quantized vectors.

    `n` is the number of those vectors. `deviation` is exactly n^2 times the squared distance from
    their mean, or null on 64-bit overflow. Vectors with an element that is infinite or too large
    to quantize are dropped.
    """
    scaled = transform("embedding", lambda x: GRID_STEPS * x.cast("double"))
    quantized = transform(scaled, lambda x: floor(x) + GRID_ORIGIN)
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(forall(scaled, lambda x: F.abs(x) < 2.0**61))
        .select("vec_id", quantized.alias("embedding"))
    )
    distinct_vectors = materialize_to_parquet(vectors.select("embedding").distinct())
    models = whitening.fit_whitening(distinct_vectors, N_COMPONENTS)
    max_error = max(
        whitening.identity_errors(distinct_vectors, models).values(), default=0.0
    )

    model_rows = [
        (dim, model.centre.n, model.centre.totals, model.explained.tolist())
        for dim, model in models.items()
    ]
    schema = "length int, n long, totals array<decimal(38, 0)>, shares array<double>"
    model_stats = broadcast(create_small_table(spark, model_rows, schema))
    diff = "try_cast(CAST(n AS DECIMAL(17, 0)) * x - total AS BIGINT)"
    diffs = f"zip_with(embedding, totals, (x, total) -> {diff})"
    deviation = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    return (
        whitening.whiten(vectors, models, vectors.columns)
        .join(model_stats, size("embedding") == col("length"))
        .withColumn("deviation", expr(deviation))
        .selectExpr("*", "posexplode(whitened) AS (place, value)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            "n",
            "deviation",
            "value AS whitened",
            "shares[place] AS explained",
            f"{max_error!r}D AS identity_error",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without `held_out` labels."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        f"NOT ({IS_HELD_OUT})"
    )
    model = classifier.fit_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
    return classifier.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )
