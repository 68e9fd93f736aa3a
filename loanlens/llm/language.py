"""Word-based language identification with character n-gram backoff for unseen words.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word is scored by the mean log frequency of its longest n-grams seen in any
language (Jauhiainen et al., 2016). A word or n-gram missing from a language gets a smoothed
frequency well below any observed one.

The vocabulary grows with the corpus, so the model is stored as a DataFrame. The most frequent
words, which cover nearly all of any text, are also broadcast. Only the rest require a join.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    xxhash64,
)

from loanlens.functions.numbers import number_array
from loanlens.llm.frames import (
    pack_carry_columns,
    checkpoint_and_release,
    unpack_carry_columns,
)
from loanlens.runtime import (
    collect_at_most,
    checkpoint_table,
    broadcast_with_code,
    register_pickle_by_value,
    create_small_table,
)

UNDETERMINED = "und"
# Pseudocount for unseen features, relative to the language with the most training text.
UNSEEN_COUNT = 0.01
MAX_NGRAM_ORDER = 5
# Sentinel `order` for whole words. An n-gram's order is its length.
WHOLE_WORD_ORDER = 0
# Gains are quantized to multiples of this, so sums are exact regardless of summation order.
GAIN_STEP = 2.0**-24

MAX_LANGUAGES = 10_000
CACHED_GAINS, LONGEST_CACHED = 500_000, 40
SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: `languages` in order of precedence and a DataFrame of all `features`.

    Each row holds a `feature` string, its `order`, its count `n` and its `gains`. There is one gain
    per `language` index that has the feature: its log frequency minus that of an unseen feature.
    """

    languages: list[str]
    features: DataFrame

    def of_orders(self, *orders: int) -> DataFrame:
        """Return the features (whole words or n-grams) of the given orders."""
        return self.features.filter(col("order").isin(*orders))


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model on the words and n-grams of every `text` that has a `lang`, without pruning."""
    texts = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    return fit_from_word_counts(
        texts.mapInArrow(_count_words, "lang string, word string, n long")
    )


def fit_from_word_counts(counts: DataFrame) -> LanguageModel:
    """Fit a model from rows of `lang`, lowercase `word` and occurrence count `n`."""
    words = checkpoint_and_release(
        counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )

    count_exprs = ["1", "length(word)"]
    count_exprs += [
        f"greatest(length(word) + 3 - {k}, 0)" for k in range(2, MAX_NGRAM_ORDER + 1)
    ]
    totals = array(*(F.expr(f"sum(n * {expr})") for expr in count_exprs)).alias(
        "totals"
    )
    lang_totals = collect_at_most(
        words.groupBy("lang").agg(totals), MAX_LANGUAGES, "languages"
    )
    lang_totals.sort(key=lambda row: (-row["totals"][1], row["lang"]))
    indexed_rows = [(index, *row) for index, row in enumerate(lang_totals)]
    schema = "language int, lang string, totals array<long>"
    languages = broadcast(create_small_table(counts.sparkSession, indexed_rows, schema))

    max_totals = number_array(map(max, zip(*(row["totals"] for row in lang_totals))))
    unseen_frequency = UNSEEN_COUNT / get(max_totals, "order")
    gain = log(col("n") / get("totals", "order") / unseen_frequency)
    entry = struct("language", _quantize_gain(gain).alias("gain"))
    features = (
        words.mapInArrow(
            _count_features, "lang string, order int, feature string, n long"
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("n").alias("n"))
        .join(languages, "lang")
        .groupBy("order", "feature")
        .agg(F.sum("n").alias("n"), collect_list(entry).alias("gains"))
    )
    return LanguageModel(
        [row["lang"] for row in lang_totals], checkpoint_and_release(features)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language from its text. Return `carry` columns, `lang_pred` and `score`.

    The score is the predicted language's normalized likelihood, from 0 to 1. Texts that are null or
    have no letters get `und` with score 0, as do all texts if the model is empty. Ties, e.g. for an
    unseen script, go to the language with the most training text. Texts are not truncated.
    Duplicate rows get the same result, and empty input returns no rows. Output columns overwrite
    `carry` columns of the same name.
    """
    scored = language_gains(
        pack_carry_columns(docs, carry, text=col("text")), model, ["carried"]
    )
    lang_names = lit(model.languages).cast("array<string>")
    best_lang = get(lang_names, F.expr("int(array_position(gains, best)) - 1"))
    score_sql = (
        "try_divide(1, aggregate(gains, 0D, (total, gain) -> total + exp(gain - best)))"
    )
    predictions = scored.withColumn("best", array_max("gains")).select(
        "carried",
        coalesce(best_lang, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(F.expr(score_sql), lit(0.0)).alias("score"),
    )
    return unpack_carry_columns(predictions, "lang_pred", "score")


def language_gains(
    docs: DataFrame,
    model: LanguageModel,
    carry: Sequence[str] = ("doc_id",),
    cached_gains: int = CACHED_GAINS,
) -> DataFrame:
    """Return each row's `carry` columns and `gains`, the sum of its word gains per language.

    `gains` is null for a text with no letters. `cached_gains` limits how much of the model is
    collected and broadcast, and does not affect the result.
    """
    broadcast_words = broadcast_with_code(
        docs.sparkSession, _most_frequent_words(model, cached_gains)
    )
    n_languages = len(model.languages)

    @arrow_udf("common array<double>, others array<string>")
    def sum_cached_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [
                _sum_common_word_gains(
                    batch[row_slice], broadcast_words.value, n_languages
                )
                for row_slice in _slice_by_bytes(batch)
            ]
            yield pa.concat_arrays(parts)

    partial_df = pack_carry_columns(
        docs, carry, summed=sum_cached_gains("text")
    ).select("carried", "summed.*")
    partial_df = checkpoint_table(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    joined_gains = checkpoint_and_release(
        partial_df.select("row", explode("others").alias("feature"))
        .join(model.of_orders(WHOLE_WORD_ORDER).hint("merge"), "feature", "left")
        .selectExpr(
            "row", "IF(gains IS NULL, feature, NULL) AS word", "inline_outer(gains)"
        )
        .groupBy("row", "word", "language")
        .agg(F.sum("gain").alias("gain"), count("*").alias("times"))
    )
    oov_words = joined_gains.filter("word IS NOT NULL").withColumn(
        "key", xxhash64("word")
    )
    backoff_gains = (
        oov_words.select("row", "key", "times")
        .join(
            _score_with_backoff(oov_words.select("key", "word").distinct(), model).hint(
                "merge"
            ),
            "key",
        )
        .selectExpr("row", "language", "times * gain AS gain")
    )
    uncached_gains = (
        backoff_gains.union(
            joined_gains.filter("word IS NULL").select("row", "language", "gain")
        )
        .groupBy("row", "language")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("row")
        .agg(F.expr("map_from_entries(collect_list(struct(language, gain))) AS rest"))
    )
    gains = F.expr(
        "transform(common, (gain, k) -> gain + coalesce(try_element_at(rest, k), 0))"
    )
    return unpack_carry_columns(
        partial_df.join(uncached_gains, "row", "left").withColumn("gains", gains),
        "gains",
    )


def _most_frequent_words(model: LanguageModel, max_gains: int) -> pa.Table:
    """Collect the most frequent short words, up to a total of `max_gains` gain entries."""
    words = model.of_orders(WHOLE_WORD_ORDER).filter(
        length("feature") <= LONGEST_CACHED
    )
    by_count = words.groupBy("n").agg(F.sum(size("gains")).alias("n_gains"))
    cutoffs = by_count.selectExpr(
        "n", f"sum(n_gains) OVER (ORDER BY n DESC) <= {max_gains} AS fits"
    )
    min_count = cutoffs.filter("fits").agg(F.min("n")).first()[0]
    return (
        words.filter(col("n") >= min_count)
        .select("feature", "gains")
        .toArrow()
        .combine_chunks()
    )


def _sum_common_word_gains(
    texts: pa.Array, cached_words: pa.Table, n_languages: int
) -> pa.Array:
    """Sum each text's gains from `cached_words` by language, and list its uncached words."""
    doc_indices, words = _tokenize_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    gains = cached_words["gains"].take(
        pc.index_in(encoded.dictionary, cached_words["feature"])
    )
    languages, values = (field.to_numpy() for field in pc.list_flatten(gains).flatten())
    scores = np.zeros((n_languages, len(gains)))
    scores[languages, pc.list_parent_indices(gains).to_numpy()] = values
    sums = np.array(
        [
            np.bincount(doc_indices, lang_scores[word_ids], len(texts))
            for lang_scores in scores
        ],
        float,
    )

    offsets = np.arange(len(texts) + 1)
    has_no_letters = pc.invert(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    is_uncached = gains.is_null().to_numpy()[word_ids]
    totals = pa.ListArray.from_arrays(
        offsets * n_languages, sums.T.ravel(), mask=has_no_letters
    )
    uncached_words = pa.ListArray.from_arrays(
        doc_indices[is_uncached].searchsorted(offsets), words.filter(is_uncached)
    )
    return pa.StructArray.from_arrays([totals, uncached_words], ["common", "others"])


def _score_with_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean `gain` of each `word`'s longest known n-grams, by `key` and `language`.

    Most words match at the highest order, so shorter n-grams are generated only for the remainder.
    """
    words = checkpoint_and_release(words)
    highest_order_gains = checkpoint_and_release(
        _mean_gains(words, model, [MAX_NGRAM_ORDER])
    )
    unmatched_words = words.join(highest_order_gains, "key", "left_anti")
    return highest_order_gains.union(
        _mean_gains(unmatched_words, model, range(1, MAX_NGRAM_ORDER))
    )


def _mean_gains(
    words: DataFrame, model: LanguageModel, orders: Sequence[int]
) -> DataFrame:
    """Score each word at the highest of `orders` for which the model has any of its n-grams."""
    mean = col("gain") / F.expr("sum(n_known) OVER (PARTITION BY key)")
    return (
        words.mapInArrow(
            partial(_explode_ngrams, orders=orders),
            "key long, order int, feature string",
        )
        .join(model.of_orders(*orders).hint("merge"), ["order", "feature"])
        .selectExpr("key", "order", "posexplode(gains) AS (place, entry)")
        .groupBy("key", "order", "entry.language")
        .agg(
            F.sum("entry.gain").alias("gain"), F.expr("count_if(place = 0) AS n_known")
        )
        .selectExpr("*", "order = max(order) OVER (PARTITION BY key) AS is_highest")
        .filter("is_highest")
        .select("key", "language", _quantize_gain(mean).alias("gain"))
    )


def _quantize_gain(gain: Column) -> Column:
    return rint(gain / GAIN_STEP) * GAIN_STEP


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into slices of about `SLICE_BYTES` to bound memory use."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return code_points, pc.utf8_length(texts).to_numpy()


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize into lowercase runs of Unicode letters and marks. Return text indices and words."""
    code_points, lengths = _code_points(texts.fill_null(""))
    case_fold_table = np.bincount(code_points).astype("<u4")
    for character in map(chr, np.flatnonzero(case_fold_table)):
        is_word_char = unicodedata.category(character)[0] in "LM"
        case_fold_table[ord(character)] = ord(
            character.lower()[0] if is_word_char else " "
        )
    folded = case_fold_table[code_points].tobytes().decode("utf-32-le")
    folded_texts = [
        folded[start:end] for start, end in pairwise([0, *np.cumsum(lengths).tolist()])
    ]
    tokens = pc.ascii_split_whitespace(pa.array(folded_texts, pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and features (whole words or n-grams) for the given order.

    For orders of 2 or more, words are padded with a space on each side.
    """
    if order == WHOLE_WORD_ORDER:
        return np.arange(len(words)), words
    padding = " " if order > 1 else ""
    code_points, lengths = _code_points(
        pc.binary_join_element_wise(padding, words, padding, "")
    )
    word_indices = np.repeat(np.arange(len(words)), lengths)
    starts = np.flatnonzero(
        np.arange(len(code_points)) + order <= np.cumsum(lengths)[word_indices]
    )
    ngrams = np.column_stack([code_points[starts + k] for k in range(order)]).view(
        f"<U{order}"
    )
    return word_indices[starts], pa.chunked_array(pa.array(ngrams.ravel(), pa.string()))


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, order in product(_slice_by_bytes(batch["word"]), orders):
            word_indices, ngrams = _extract_features(batch["word"][row_slice], order)
            columns = [
                batch["key"][row_slice].take(word_indices),
                np.full(len(ngrams), order, np.int32),
                ngrams,
            ]
            yield from pa.table(columns, ["key", "order", "feature"]).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, lang_batch in _split_by_language(batches, "text"):
        words, counts = pc.value_counts(
            _tokenize_words(lang_batch["text"])[1]
        ).flatten()
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(words)), "word": words, "n": counts}
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, lang_batch in _split_by_language(batches, "word"):
        for order in range(MAX_NGRAM_ORDER + 1):
            word_indices, features = _extract_features(lang_batch["word"], order)
            occurrences = pa.table(
                {"feature": features, "n": lang_batch["n"].take(word_indices)}
            )
            sums = occurrences.group_by("feature", use_threads=False).aggregate(
                [("n", "sum")]
            )
            keys = [
                pa.repeat(key, len(sums))
                for key in (lang, pa.scalar(order, pa.int32()))
            ]
            feature_counts = pa.table(
                [*keys, *sums.columns], ["lang", "order", "feature", "n"]
            )
            yield from feature_counts.to_batches()


def _split_by_language(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Split batches into single-language slices with a bounded number of bytes in `column`."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang, lang_batch[row_slice])
                for row_slice in _slice_by_bytes(lang_batch[column])
            )


register_pickle_by_value(__name__)
