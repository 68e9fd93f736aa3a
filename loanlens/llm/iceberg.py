"""Find terms that meet a minimum document frequency, using level-wise prefix pruning.

A term's document frequency cannot exceed that of any of its prefixes. Prefixes of 4, 8, 16, ...
bytes are counted in turn, and a term is pruned as soon as one of its prefixes falls below the
threshold. This avoids grouping the vocabulary's long tail by term and shuffling very long, rare
terms. A term is complete at the first level whose prefix length exceeds its own length.

Distinct document counts need no document ids. When several terms in a document share a prefix, only
the first in byte order counts the document, so counts are additive across terms and batches.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, length, lit, substring, zeroifnull

from loanlens.llm import batches
from loanlens.llm.frames import materialize_to_parquet
from loanlens.runtime import broadcast_if_small, register_pickle_by_value

INITIAL_PREFIX_BYTES = 4
SLICE_BYTES = 16 << 20

TERM_COUNTS_SCHEMA = (
    "lang string, term binary, n_docs int, n_shadowed array<int>, "
    "sources array<string>, times array<int>"
)
# Terms are runs of ASCII letters and non-ASCII bytes. All other bytes map to 0.
_CASE_FOLD_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)
).lower()


def count_terms(docs: DataFrame) -> DataFrame:
    """Count terms in a single scan and materialize one row per batch and `term`.

    Expects non-null `lang`, `source` and `text`. `n_docs` is the term's document frequency in the
    batch, and `times` holds its occurrence count for each of `sources`. For each level,
    `n_shadowed` counts the term's documents in which an earlier term has the same prefix.
    """
    texts = docs.select("lang", "source", concat("text", lit(" ")).alias("text"))
    return materialize_to_parquet(
        texts.mapInArrow(_count_batch_terms, TERM_COUNTS_SCHEMA)
    )


def find_frequent_terms(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return the (`lang`, `term`) pairs that occur in at least `min_documents` documents."""
    complete_dfs = []
    candidates = term_counts.select("lang", "term", "n_docs", "n_shadowed")
    for level in count():
        n_bytes = min(INITIAL_PREFIX_BYTES << level, 2**31 - 1)
        prefixed = candidates.withColumn("prefix", substring("term", 1, n_bytes))
        prefix_counts = count_prefixes(prefixed, level)
        frequent = materialize_to_parquet(
            prefix_counts.filter(col("n_docs") >= min_documents).drop("n_docs")
        )

        is_complete = length("prefix") < n_bytes
        complete_dfs.append(
            frequent.filter(is_complete).withColumnRenamed("prefix", "term")
        )
        if frequent.filter(~is_complete).isEmpty():
            return reduce(DataFrame.union, complete_dfs)
        to_extend = broadcast_if_small(frequent.filter(~is_complete))
        remaining = prefixed.filter(~is_complete).join(
            to_extend, ["lang", "prefix"], "left_semi"
        )
        # The first level prunes few rows, so recompute its output instead of materializing it.
        candidates = (
            materialize_to_parquet(remaining.drop("prefix")) if level else remaining
        )


def count_prefixes(prefixed: DataFrame, level: int) -> DataFrame:
    """Count distinct documents per language and `prefix` at the given level, as `n_docs`."""
    deduplicated_count = col("n_docs") - zeroifnull(get("n_shadowed", level))
    return prefixed.groupBy("lang", "prefix").agg(
        F.sum(deduplicated_count).alias("n_docs")
    )


def _count_batch_terms(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in incoming:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for row_slice in batches.slice_by_bytes(lang_batch["text"], SLICE_BYTES):
                doc_indices, ranks, terms = _rank_terms(lang_batch["text"][row_slice])
                if len(terms):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(terms)),
                            "term": terms,
                            **_count_documents(doc_indices, ranks, terms),
                            **_count_occurrences(
                                lang_batch["source"][row_slice], doc_indices, ranks
                            ),
                        }
                    )


def _rank_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each occurrence's document index and term rank, and the distinct terms in byte order.

    Every text must end with a delimiter byte, i.e. one that cannot be part of a term.
    """
    content, text_offsets = batches.to_utf8_buffer(texts)
    folded = np.frombuffer(content.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = folded != 0
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(folded[in_term])]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(text_offsets))
    )
    return (
        doc_indices,
        np.argsort(order)[encoded.indices.to_numpy()],
        encoded.dictionary.take(order),
    )


def _count_documents(
    doc_indices: np.ndarray, ranks: np.ndarray, terms: pa.Array
) -> dict[str, pa.Array]:
    """Compute `n_docs` and `n_shadowed` per term. `n_shadowed` ends at the first all-zero level."""
    doc_indices, ranks = np.divmod(
        _count_unique_keys(doc_indices * len(terms) + ranks)[0], len(terms)
    )
    prev_ranks, next_ranks = (
        side[doc_indices[1:] == doc_indices[:-1]] for side in (ranks[:-1], ranks[1:])
    )
    shadowed_counts = []
    while len(next_ranks) or not shadowed_counts:
        n_bytes = INITIAL_PREFIX_BYTES << len(shadowed_counts)
        prefix_ids = (
            pc.binary_slice(terms, 0, n_bytes).dictionary_encode().indices.to_numpy()
        )
        same_prefix = prefix_ids[prev_ranks] == prefix_ids[next_ranks]
        prev_ranks = prev_ranks[same_prefix]
        next_ranks = next_ranks[same_prefix]
        shadowed_counts.append(np.bincount(next_ranks, minlength=len(terms)))
    return {
        "n_docs": pa.array(np.bincount(ranks), pa.int32()),
        "n_shadowed": batches.lists(np.column_stack(shadowed_counts).astype(np.int32)),
    }


def _count_occurrences(
    sources: pa.Array, doc_indices: np.ndarray, ranks: np.ndarray
) -> dict[str, pa.Array]:
    encoded = sources.dictionary_encode()
    source_names = encoded.dictionary
    source_ids = encoded.indices.to_numpy()
    composite_keys, counts = _count_unique_keys(
        ranks * len(source_names) + source_ids[doc_indices]
    )
    ranks, source_ids = np.divmod(composite_keys, len(source_names))
    offsets = ranks.searchsorted(np.arange(ranks[-1] + 2))
    return {
        "sources": pa.ListArray.from_arrays(offsets, source_names.take(source_ids)),
        "times": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts `keys` in place."""
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


register_pickle_by_value(__name__)
