"""Compare token counts with the unigram models of `tokenizers` and `sentencepiece`."""

import os
import struct
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from loanlens.llm import queries
from loanlens.llm.tokens import SPACE_MARKER, UnigramCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import sample_dir, sample_table, collect_sorted


@pytest.fixture(scope="module")
def counter():
    path = Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    return UnigramCounter.from_sentencepiece(str(path))


def reference_token_counter(counter):
    """Return a function that counts tokens by encoding text with the `tokenizers` library."""
    min_score = min(counter.scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    pieces = [("<unk>", min_score), *byte_pieces, *counter.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, counter.byte_fallback))
    normalize = str
    if counter.model_proto:
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=counter.model_proto
        ).normalize
    return lambda text: len(tokenizer.encode(normalize(text or "")).ids)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text(f"abé.{SPACE_MARKER}", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.text(f"abé.x{SPACE_MARKER}", max_size=30),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference(scores, text, byte_fallback):
    counter = UnigramCounter(scores, byte_fallback)
    assert counter.count(text) == reference_token_counter(counter)(text)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_per_line_token_counts_match_sentencepiece(counter, tmp_path):
    # Runs of spaces have a placeholder score whose magnitude is too large for SentencePiece's
    # float32 precision. The appended protobuf field overrides the stored model type with unigram.
    proto = counter.model_proto.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -40_000)
    )
    (tmp_path / "unigram.model").write_bytes(proto + b"\x12\x02\x18\x01")
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tmp_path}/unigram.model")
    count = UnigramCounter.from_sentencepiece(f"{tmp_path}/unigram.model").count
    texts = sample_table("sf0.001", "documents")["text"].to_pylist()
    lines = "\n".join(texts).splitlines() + EDGE_CASE_TEXTS[1:]
    assert list(map(count, lines)) == list(map(len, model.encode(lines, num_threads=1)))


def test_count_tokens_handles_edge_cases(spark, counter):
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, edge_case_rows())), counter
    )
    reference_count = reference_token_counter(counter)
    assert Counter(collect_sorted(counts_df)) == Counter(
        (row[0], reference_count(row[1])) for row in edge_case_rows()
    )
    assert counter.count("ab" * 50_000) == reference_count("ab" * 50_000)
    assert count_tokens(make_documents(spark, []), counter).collect() == []


def test_sample_corpus_token_counts_match_reference(spark, counter):
    reference_count = reference_token_counter(counter)
    rows = sample_table("sf0.01", "documents").to_pylist()
    expected = sorted((row["doc_id"], reference_count(row["text"])) for row in rows)
    assert collect_sorted(queries.token_counts(spark, sample_dir("sf0.01"))) == expected
