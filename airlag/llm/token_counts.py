"""Count unigram tokens without materializing them.

Aho-Corasick finds every vocabulary piece in a text, and the Viterbi recursion tracks only the best
score and the piece count up to each character.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.batches import (
    WordCache,
    map_chunks,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    segment_sums,
)
from airlag.llm.corpus import sanitized_text

# SentencePiece's space marker, and its unknown-token penalty relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Add `n_tokens`: the length of the text's best segmentation under a SentencePiece model.

    The model's pieces and scores are treated as a unigram model, applied after its normalisation.
    The count matches a double-precision unigram tokenizer: ties between paths go to the one with
    the longer last piece. If the model has byte fallback, an unknown character counts as one token
    per UTF-8 byte; otherwise consecutive unknown characters count as a single token.

    Null and empty texts have 0 tokens, and long texts are not truncated. Rows are counted
    independently, so ids, duplicates and other columns have no effect. An existing `n_tokens`
    column is overwritten. No shuffle is required.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(model)
        for texts in batches:
            yield map_chunks(counter.count_texts, texts)

    return documents.withColumn("n_tokens", count_tokens_udf(sanitized_text()))


class _TokenCounter:
    def __init__(self, model: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = model.is_byte(model.piece_to_id("<0x00>"))
        self._counts = WordCache()

        # A byte pair that occurs in no piece is always a token boundary. Only split before a known
        # ASCII character, to keep multi-byte characters and runs of unknown characters intact.
        self._breaks = np.zeros((256, 256), bool)
        self._breaks[:, [ord(char) for char in self._alphabet if char.isascii()]] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in scores), np.uint8
        )
        self._breaks[piece_bytes[:-1], piece_bytes[1:]] = False

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text, splitting at safe boundaries and counting unique segments once."""
        normalize = self._model.normalize
        normalized = [
            normalize(text).replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, text_offsets = to_bytes_and_offsets(
            pa.array(normalized, pa.large_string())
        )
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._breaks[byte_values[:-1], byte_values[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_bytes_and_offsets(
            data, segment_offsets, pa.large_string()
        ).dictionary_encode()
        counts = self._counts.lookup(
            segments.dictionary, lambda uncached: map(self._viterbi, uncached)
        )
        segment_counts = np.array(counts, np.int64)[segments.indices.to_numpy()]
        return pa.array(
            segment_sums(segment_counts, np.searchsorted(segment_offsets, text_offsets))
        )

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so ties go to the longest piece.
        matches = self._pieces.iter(text)
        if not self._alphabet.issuperset(text):
            matches = heapq.merge(
                matches, self._unknowns(text), key=lambda match: match[0]
            )
        # Entry i is the best path ending at character i. The extra entry at -1 is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        last_match_tokens = [1] * len(best_scores)
        for end, (length, score, match_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[prev_end] + (
                    match_tokens or last_match_tokens[prev_end]
                )
                last_match_tokens[end] = match_tokens
        return counts[len(text) - 1]

    def _unknowns(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield matches for unknown characters. A token count of 0 means one token per run."""
        for position, char in enumerate(text):
            if char not in self._alphabet:
                match_tokens = len(char.encode()) if self._has_bytes else 0
                yield position, (1, self._unknown_score, match_tokens)
