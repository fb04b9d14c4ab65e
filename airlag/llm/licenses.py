"""Detect license names and notices, including edited ones, with a generalized suffix automaton.

Each text is scanned with a single automaton built from all templates. The matching statistics give
the long word sequences that the text shares with a template. Matches that appear in the same order
in both are chained into a span covering a fraction of that template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.llm.batches import ALPHANUMERIC_BYTE_TABLE, map_chunks, split_words
from airlag.llm.license_templates import TEMPLATES, LicenseTemplate
from airlag.llm.suffix_automaton import SuffixAutomaton

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "license_spans": pa.list_(_SPAN_TYPE)}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add `n_words` and `license_spans` (`start`, exclusive `end`, `label`, `coverage`).

    Words are zero-indexed runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    Templates of up to `2 * min_match` words are treated as names, and each exact occurrence is a
    span. Longer templates are notices: matches of at least `min_match` words, at most `max_gap`
    words apart, must cover `min_coverage` of the template. Overlapping notices are resolved by
    highest coverage, then earliest position, then label order.

    Null and empty texts have no words, and long texts are not truncated. Rows are scanned
    independently, so ids, duplicates and other columns have no effect. Existing `n_words` and
    `license_spans` columns are overwritten. No shuffle is required.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return map_chunks(scanner.scan, texts)

    result = scan("text")
    return documents.withColumns(
        {field.name: result[field.name] for field in _SCAN_RESULT_TYPE}
    )


class _Match(NamedTuple):
    """A word sequence shared by a text and a template, with its end offset in each."""

    end: int
    template_end: int
    length: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        texts = pa.array([template.text for template in templates], pa.string())
        words = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
        self._sizes = np.diff(words.bounds).tolist()
        if not (self._sizes and all(self._sizes) and min_match > 0):
            raise ValueError("every template, and a match, needs at least one word")
        self._labels = [template.label for template in templates]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])]
        )
        # Minimum match length (seed length) for each template.
        self._seeds = [
            size if size <= 2 * min_match else min_match for size in self._sizes
        ]
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_BYTE_TABLE)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = tokens[words.codes]
        results = [
            (int(end - start), self._spans(tokens[start:end].tolist()))
            for start, end in zip(words.bounds[:-1], words.bounds[1:])
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _spans(self, tokens: list[int]) -> list[tuple]:
        name_spans, notice_spans = set(), []
        for template_id, matches in self._long_matches(tokens).items():
            label, size = self._labels[template_id], self._sizes[template_id]
            if self._seeds[template_id] == size:
                name_spans.update(
                    (match.end - size, match.end, label, 1.0) for match in matches
                )
                continue
            for start, end, covered in _chain_matches(matches, self._max_gap):
                if covered / size >= self._min_coverage:
                    notice_spans.append((start, end, label, covered / size))
        return sorted([*name_spans, *_drop_overlapping_spans(notice_spans)])

    def _long_matches(self, tokens: list[int]) -> dict[int, list[_Match]]:
        """Find each template's maximal matches by extending seed matches one word at a time."""
        seed_lengths = sorted(set(self._seeds))
        match_lengths: dict[tuple[int, int, int], int] = {}
        for end, (state, n_matched) in enumerate(
            self._automaton.matching_statistics(tokens), 1
        ):
            if n_matched < seed_lengths[0]:
                continue
            for seed_length in seed_lengths:
                if seed_length > n_matched:
                    break
                for template_id, template_end in self._automaton.occurrences(
                    state, seed_length
                ):
                    if self._seeds[template_id] == seed_length:
                        prev_length = match_lengths.pop(
                            (template_id, end - 1, template_end - 1), seed_length - 1
                        )
                        match_lengths[template_id, end, template_end] = prev_length + 1
        matches = defaultdict(list)
        for (template_id, end, template_end), length in sorted(match_lengths.items()):
            matches[template_id].append(_Match(end, template_end, length))
        return matches


def _chain_matches(matches: list[_Match], max_gap: int) -> list[tuple[int, int, int]]:
    """Return (start, end, covered word count) of the best chain ending at each match, in order."""
    chains = []
    for index, match in enumerate(matches):
        start = match.end - match.length
        covered = match.length
        for prev_index in reversed(range(index)):
            text_distance = match.end - matches[prev_index].end
            template_distance = match.template_end - matches[prev_index].template_end
            if text_distance > match.length + max_gap:
                break
            gain = min(match.length, text_distance, template_distance)
            prev_start, _, prev_covered = chains[prev_index]
            if (
                gain > 0
                and template_distance <= match.length + max_gap
                and prev_covered + gain > covered
            ):
                start, covered = prev_start, prev_covered + gain
        chains.append((start, match.end, covered))
    return chains


def _drop_overlapping_spans(spans: list[tuple]) -> Iterator[tuple]:
    covered_positions: set[int] = set()
    for span in sorted(spans, key=lambda span: (-span[3], span)):
        positions = range(span[0], span[1])
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield span
