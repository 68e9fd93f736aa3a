"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including arbitrary extra ones. Every stage reads texts in full,
regardless of length, and returns no rows for empty input. Each stage's output is written as Parquet
to shared storage, so losing an executor only requires recomputing the current stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from loanlens.llm import jaccard, mixing, packing, quality, secrets
from loanlens.llm.queries import MIX_CONFIG, read_corpus_table
from loanlens.runtime import scratch_folder
from loanlens.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null id, language or source is allowed. Duplicate rows are
    kept or dropped together.
    """
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Exact duplicate rows are deduplicated. Rows with no id or no words never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Mask all secrets, merging overlapping matches into a single mask.

    All rows are kept, including duplicates. Null texts and texts without secrets are unchanged.
    Texts recorded in the `ledger` directory by earlier runs are not rescanned.
    """
    ledger = ledger or scratch_folder(spark, "secret-ledger")
    return _refresh_n_chars(secrets.redact_secrets(docs, ledger))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix.

    A source's last sample may be truncated. Null is treated as its own source, texts with no words
    are never sampled, and duplicate rows count as separate documents. Splitting samples is left to
    the packing stage; `mixing.split_into_shards` splits them into the mix's own shards instead.
    """
    return _refresh_n_chars(mixing.mix_documents(docs, MIX_CONFIG).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every sample's chunks into sequences. Samples of one document never share a sequence.

    A null id or source never causes a conflict, and a text with no words yields no chunks.
    Duplicate rows go to separate sequences. Ties are broken by lowest id and earliest sequence.
    """
    return packing.pack_documents(docs, cluster=col("doc_id"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`, write each result to `output_dir`, and return the last.

    Fails if an output table already exists. An empty corpus returns no rows. Each text is scanned
    for secrets only once across runs that share a `ledger` directory.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    base_dir, table_name = sf_dir, "documents"
    for stage_name, stage in STAGES:
        docs = read_corpus_table(spark, base_dir, table_name)
        base_dir, table_name = output_dir, stage_name
        run_stage = partial(stage, ledger=ledger) if stage is redact_secrets else stage
        run_stage(spark, docs, sf_dir).write.parquet(table_path(base_dir, table_name))
    return spark.read.parquet(table_path(base_dir, table_name))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(col("n_chars").isNotNull(), length))
