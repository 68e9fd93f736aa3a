"""Count unigram tokenizer tokens without materializing them.

A unigram tokenizer picks the segmentation whose pieces have the highest total score (Kudo, 2018).
An Aho-Corasick automaton finds all vocabulary matches in one pass, and the Viterbi recurrence
tracks a piece count alongside each best score, so no lattice or backtracking is needed.
"""

import heapq
import math
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from typing import Self

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loanlens.llm.frames import pack_carry_columns, unpack_carry_columns
from loanlens.runtime import broadcast_with_code, register_pickle_by_value

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

MAX_CACHED_SEGMENTS = 1 << 20
MAX_CACHED_SEGMENT_LENGTH = 48


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation under a unigram vocabulary.

    Follows the SentencePiece and Hugging Face unigram models. Ties go to the path with the longest
    final piece. Out-of-vocabulary characters count as one token per UTF-8 byte with
    `byte_fallback`, and as one token per consecutive run without it. Scores are summed in double
    precision. `model_proto` is a serialized SentencePiece model whose normalizer is applied first.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        model_proto: bytes | None = None,
    ) -> None:
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.model_proto = model_proto
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in self.scores if len(piece) == 1}

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the pieces, scores and normalizer from a SentencePiece model file on the driver.

        The pieces are always treated as a unigram vocabulary, so for a BPE model the segmentation
        may differ from that of the model's own encoder.
        """
        proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)), proto)

    def __reduce__(self) -> tuple:
        return type(self), (self.scores, self.byte_fallback, self.model_proto)

    def count(self, text: str | None) -> int:
        """Return the number of tokens in `text`, excluding BOS and EOS tokens."""
        if not text:
            return 0
        segments = self._segment.findall(
            self._model.normalize(text) if self.model_proto else text
        )
        return sum(map(self._known_counts.__getitem__, segments))

    def viterbi(self, segment: str) -> int:
        """Return the number of pieces on the Viterbi path through a normalized segment.

        Matches are ordered by end position, longest first, and ties keep the earlier match.
        """
        matches = self._automaton.iter(segment)
        if not self.characters.issuperset(segment):
            unknown_matches = (
                (
                    end,
                    (
                        1,
                        self.unknown_score,
                        len(character.encode()) * self.byte_fallback,
                    ),
                )
                for end, character in enumerate(segment)
                if character not in self.characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(segment) + [0.0]
        counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        for end, (length, score, n_pieces) in matches:
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end] = path_score
                counts[end] = counts[end - length] + (
                    n_pieces or not in_unknown_run[end - 1]
                )
                in_unknown_run[end] = not n_pieces
        return counts[len(segment) - 1]

    @cached_property
    def _segment(self) -> re.Pattern:
        """Pre-tokenization regex that splits only at boundaries no piece can span.

        If the vocabulary allows, it splits before a word's leading space and after its letters.
        """
        bigrams = {pair for piece in self.scores for pair in pairwise(piece)}
        letters = set(string.ascii_letters)
        while (
            new_letters := {second for first, second in bigrams if first in letters}
            - letters
        ):
            letters |= new_letters
        spans_words = any(first != SPACE_MARKER == second for first, second in bigrams)
        if spans_words or not (self.byte_fallback or SPACE_MARKER in self.characters):
            return re.compile("(?s).+")
        if not (self.byte_fallback or letters <= self.characters):
            return re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]*+")
        letter_class = re.escape("".join(sorted(letters)))
        return re.compile(
            f"{SPACE_MARKER}*+[^{SPACE_MARKER}{letter_class}]*+[{letter_class}]*+"
        )

    @cached_property
    def _known_counts(self) -> Mapping[str, int]:
        return _SegmentCache(self.viterbi)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model_proto)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton


class _SegmentCache(dict):
    """Bounded cache of token counts for short segments, cleared when full."""

    def __init__(self, count_fn: Callable[[str], int]) -> None:
        self.count = count_fn

    def __missing__(self, segment: str) -> int:
        if len(segment) > MAX_CACHED_SEGMENT_LENGTH:
            return self.count(segment)
        if len(self) >= MAX_CACHED_SEGMENTS:
            self.clear()
        return self.setdefault(segment, self.count(segment))


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, carry_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `carry_cols` and the full-text token count `n_tokens` per row, without a shuffle.

    Null or empty text has 0 tokens. Duplicate rows are kept, and empty input returns no rows. Time
    and memory are linear in text length. An `n_tokens` column in `carry_cols` is overwritten.
    """
    counter_bc = broadcast_with_code(docs.sparkSession, counter)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter_bc.value.count
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return unpack_carry_columns(
        pack_carry_columns(docs, carry_cols, n_tokens=count_tokens_udf("text")),
        "n_tokens",
    )


register_pickle_by_value(__name__)
