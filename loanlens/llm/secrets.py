"""Incrementally scan every version of every text for credentials, deduplicating by content.

Each version is a blob identified by the SHA-256 of its text. A ledger records which rule versions
have scanned each blob, and their findings. A run scans only the missing pairs: new content with all
rules, and known content with new or edited rules. Findings are then joined back to every path that
references the blob. The ledger stores offsets, never the secrets. Everything runs as SQL
expressions.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from loanlens.functions.text import quoted
from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.runtime import broadcast_if_small, checkpoint_table, create_small_table
from loanlens.sources import storage

LEDGER_SCHEMA = (
    "blob binary, rules array<bigint>, rule bigint, start bigint, end bigint"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture `group` has fewer than
    `min_length` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that editing a rule invalidates its earlier scans."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Credential assignments, access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials in standard formats: PEM private keys, JSON web tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[\w.%+-]++:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet table of completed scans.

    Each scan of a blob writes one marker row listing the versions of its `rules`, and one row per
    finding with its `rule`, `start` and `end`. A scan's rows are written to the same file, so an
    interrupted run never leaves a marker without its findings. Rescanning a blob is safe.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = storage.claim_table(spark, folder, "scans")

    def entries(self) -> DataFrame:
        """Return all scan markers and findings."""
        if not storage.exists(self.spark, self.path):
            return create_small_table(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, versions: DataFrame, blob_refs: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        """Scan the (blob, rule version) pairs that are not in the ledger yet.

        One `holder` (path hash) is selected per blob from the narrow `blob_refs` table, and only
        its text is joined in. This avoids skew from heavily duplicated blobs.
        """
        scanned = (
            self.entries()
            .filter("rules IS NOT NULL")
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        current_rules = _rule_versions(rules)
        pending = (
            blob_refs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .withColumn(
                "rules", coalesce(array_except(current_rules, "seen"), current_rules)
            )
            .filter(size("rules") > 0)
            .drop("seen")
        )
        # Every blob is pending on the first run, so skip the broadcast size check.
        is_first_run = not storage.exists(self.spark, self.path)
        pending = pending.hint("merge") if is_first_run else broadcast_if_small(pending)
        unscanned = versions.join(pending, ["blob", "holder"])
        _scan_blobs(unscanned, rules).write.mode("append").parquet(self.path)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the `findings` of each `blob` that matches `rules`, sorted by start, then rule."""
        order = (
            array_position(_rule_versions(rules), col("rule"))
            .cast("int")
            .alias("order")
        )
        kinds = array(*(lit(rule.kind) for rule in rules))
        spans = sort_array(collect_set(struct("start", order, "end")))

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["order"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        return (
            self.entries()
            .filter(col("rule").isin([rule.version for rule in rules]))
            .groupBy("blob")
            .agg(transform(spans, to_finding).alias("findings"))
        )


def find_secrets(
    history: DataFrame,
    ledger_folder: str,
    rules: Sequence[SecretRule] = RULES,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `key_cols`, `blob` hash and `findings` as (kind, start, end).

    Each row is one version of a text, identified by `key_cols`, for example file and revision.
    Offsets are zero-based code point indices, with an exclusive end. Null text is treated as empty
    and has no findings. Rows with null or duplicate keys each get the findings for their own text.
    Texts are scanned in full, in linear time. Empty input returns no rows. Other columns are
    dropped.
    """
    versions = _with_blob_hash(history, key_cols, key_cols)
    blob_refs = checkpoint_table(versions.drop("text"))
    ledger = BlobLedger(history.sparkSession, ledger_folder)
    ledger.update(versions, blob_refs, rules)
    joined = blob_refs.join(broadcast_if_small(ledger.findings(rules)), "blob", "left")
    result = joined.withColumn("findings", coalesce("findings", array()))
    return unpack_carry_columns(result, "blob", "findings")


def redact_secrets(
    history: DataFrame,
    ledger_folder: str,
    rules: Sequence[SecretRule] = RULES,
    key_cols: Sequence[str] = ("doc_id",),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets `find_secrets` detects in `text` with `mask`, keeping all other data.

    Overlapping or adjacent findings share one mask. Null texts and texts without findings are
    unchanged.
    """
    versions = _with_blob_hash(
        history, key_cols, [c for c in history.columns if c != "text"]
    )
    ledger = BlobLedger(history.sparkSession, ledger_folder)
    ledger.update(versions, versions.select("blob", "holder"), rules)
    joined = versions.join(broadcast_if_small(ledger.findings(rules)), "blob", "left")
    text = when(col("findings").isNull(), col("text")).otherwise(_mask_findings(mask))
    redacted = unpack_carry_columns(joined.withColumn("text", text), "text")
    return redacted.select(*map(quoted, history.columns))


def _with_blob_hash(
    history: DataFrame, key_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    return pack_carry_columns(
        history,
        carry,
        text=col("text"),
        blob=unhex(sha2(coalesce("text", lit("")), 256)),
        holder=xxhash64(*map(quoted, key_cols)),
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return array(*(lit(rule.version).cast("long") for rule in rules))


def _scan_blobs(unscanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan rows of `blob`, `text` and pending `rules`, and return ledger rows.

    Spark SQL returns regex matches without their offsets, so offsets are derived from a running
    sum of the lengths of the matches and of the gaps between them.
    """
    matches = {
        f"matches_{k}": when(
            array_contains("rules", lit(rule.version).cast("long")),
            regexp_extract_all("text", lit(rule.pattern), 0),
        )
        for k, rule in enumerate(rules)
    }
    steps = concat(*(_steps(rule, col(name)) for rule, name in zip(rules, matches)))
    steps_with_marker = posexplode(array_prepend(steps, lit(None))).alias(
        "place", "step"
    )
    running_window = Window.partitionBy("blob", "step.rule").orderBy("place")
    return (
        unscanned.withColumns(matches)
        .select("blob", "rules", steps_with_marker)
        .withColumn("rules", when(col("place") == 0, col("rules")))
        .distinct()
        .repartition("blob")
        .withColumn(
            "end", F.sum(col("step.gap") + col("step.length")).over(running_window)
        )
        .filter("step IS NULL OR step.passes")
        .selectExpr("blob", "rules", "step.rule", "end - step.length AS start", "end")
    )


def _steps(rule: SecretRule, matches: Column) -> Column:
    """Return each match's length, the preceding gap's length, and whether it meets `min_length`."""

    def build_step(match: Column, gap: Column) -> Column:
        captured = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule.version).cast("long").alias("rule"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(captured) >= rule.min_length).alias("passes"),
        )

    gaps = F.slice(split("text", rule.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, build_step)).otherwise(
        array()
    )


def _mask_findings(mask: str) -> Column:
    """Mask `findings` in `text`, keeping the gaps between independently sorted ends and starts."""
    gap_starts = array_prepend(sort_array("findings.end"), lit(0).cast("long"))
    gap_ends = array_append(col("findings.start"), length("text").cast("long"))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size("findings")),
    )

    def join_gaps(encoded: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            start, end = ((4 * gap[field]).cast("int") for field in ("start", "end"))
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's.
            with_bom = concat(lit(BOM_UTF32_BE), encoded.substr(start + 1, end - start))
            return decode(with_bom, "UTF-32")

        return array_join(transform(gaps, decode_gap), mask)

    # UTF-8 substrings require a scan from the start, while fixed-width UTF-32 allows random access.
    # Passing the bytes through a one-element array encodes the text once, not once per gap.
    return transform(array(encode("text", "UTF-32")), join_gaps)[0]
