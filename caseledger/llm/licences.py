"""Licence detection using a single suffix automaton built over the words of all templates.

Each text is streamed through the automaton, which reports at every word the length of the longest
suffix that occurs in a template. Long matches that appear in the same order in both the text and
the template are chained, so a licence is still detected when placeholders were filled in or words
were omitted.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from caseledger.llm.batches import sanitize_text, with_computed_columns
from caseledger.llm.licence_templates import PHRASES, TEMPLATES
from caseledger.llm.suffix_automaton import SuffixAutomaton

_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Minimum matched words per span. Shorter templates must match in full, since a single word may
# identify the licence version.
MIN_SPAN_WORDS = 12

_FINDINGS_SCHEMA = """n_words bigint, phrases array<struct<start: bigint, label: string>>,
    spans array<struct<start: bigint, stop: bigint, label: string, template_start: int,
        template_stop: int, coverage: double>>,
    labels array<string>, score double"""


class _MatchChain(NamedTuple):
    """A chain of matches that advance in both text and template, with its matched word count."""

    covered: int
    start: int
    stop: int
    template_start: int
    template_stop: int


class LicenceScanner:
    """Search index over licence templates (keyed by label) and exact phrases (mapped to labels).

    A match must be at least ``min_match`` words long. Matches at most ``max_gap`` words apart in
    the text are chained, and a chain must cover at least ``min_coverage`` of its template.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        *,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.7,
    ):
        labelled_texts = [
            (label, text) for label, texts in templates.items() for text in texts
        ]
        labelled_texts += [(label, phrase) for phrase, label in phrases.items()]
        self.templates = [(label, _words(text)) for label, text in labelled_texts]
        if min_match < 1 or any(len(words) < min_match for _, words in self.templates):
            raise ValueError(
                "min_match must lie between 1 and the words of the shortest template."
            )
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self._long_run = re.compile(b"\x01{%d,}" % min_match)

        self._automaton = SuffixAutomaton()
        prefixes = [self._automaton.add(words) for _, words in self.templates]
        # For each state, index the template positions where its substrings end and the phrases
        # that are suffixes of those substrings.
        self._ends = [[] for _ in self._automaton.moves]
        self._phrases = [[] for _ in self._automaton.moves]
        for template_id, states in enumerate(prefixes):
            for stop, prefix in enumerate(states, start=1):
                for state in self._automaton.suffixes(prefix):
                    self._ends[state].append((template_id, stop))
        phrase_paths = list(
            zip(prefixes[len(prefixes) - len(phrases) :], phrases.values())
        )
        for state, state_phrases in enumerate(self._phrases):
            suffixes = set(self._automaton.suffixes(state))
            state_phrases += [
                (len(states), label)
                for states, label in phrase_paths
                if states[-1] in suffixes
            ]

    def scan(self, text: str) -> tuple[int, list[tuple], list[tuple], list[str], float]:
        """Scan one text and return its word count, phrases, spans, labels and score."""
        words = _words(text)
        phrases, matches = [], defaultdict(list)
        # An unknown word resets the automaton, so only runs of known words can contain a match.
        known_mask = bytes(map(self._automaton.moves[0].__contains__, words))
        for run in self._long_run.finditer(known_mask):
            statistics = self._automaton.matching_statistics(
                words[run.start() : run.end()]
            )
            steps = enumerate(
                pairwise(chain(statistics, [(0, 0)])), start=run.start() + 1
            )
            for stop, ((state, length), (_, next_length)) in steps:
                if length < self.min_match:
                    continue
                phrases += [
                    (stop - n, label)
                    for n, label in self._phrases[state]
                    if n <= length
                ]
                if next_length <= length:
                    for template_id, end in self._ends[state]:
                        match = _MatchChain(
                            length, stop - length, stop, end - length, end
                        )
                        matches[template_id].append(match)
        spans = self._best_spans(matches, len(words))
        labels = {label for _, label in phrases} | {span[2] for span in spans}
        score = 1.0 if phrases else max((span[-1] for span in spans), default=0.0)
        return len(words), sorted(phrases), spans, sorted(labels), score

    def _best_spans(
        self, matches: dict[int, list[_MatchChain]], n_words: int
    ) -> list[tuple]:
        """Select non-overlapping spans, ranking chains by matched words minus missing words."""
        candidates = []
        for template_id, template_matches in matches.items():
            label, words = self.templates[template_id]
            min_covered = max(
                min(len(words), MIN_SPAN_WORDS), self.min_coverage * len(words)
            )
            candidates += [
                (
                    len(words) - 2 * match_chain.covered,
                    label,
                    match_chain,
                    match_chain.covered / len(words),
                )
                for match_chain in self._chains(template_matches)
                if match_chain.covered >= min_covered
            ]
        spans, occupied = [], bytearray(n_words)
        for _, label, (_, start, stop, *template_range), coverage in sorted(candidates):
            if not any(occupied[start:stop]):
                occupied[start:stop] = b"\x01" * (stop - start)
                spans.append((start, stop, label, *template_range, coverage))
        return sorted(spans)

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match. ``matches`` must be sorted by ``stop``."""
        chains: list[_MatchChain] = []
        for match in matches:
            chains.append(max([match, *self._extensions(chains, match)]))
        return chains

    def _extensions(
        self, chains: list[_MatchChain], match: _MatchChain
    ) -> Iterator[_MatchChain]:
        for prev in takewhile(
            lambda c: c.stop + self.max_gap >= match.start, reversed(chains)
        ):
            advance = min(
                match.stop - prev.stop, match.template_stop - prev.template_stop
            )
            if advance > 0:
                covered = prev.covered + min(advance, match.covered)
                yield match._replace(
                    covered=covered,
                    start=prev.start,
                    template_start=prev.template_start,
                )


def scan_licences(
    docs: DataFrame, scanner: LicenceScanner | None = None, *, text: str = "text"
) -> DataFrame:
    """Detect licences and add ``n_words``, ``phrases``, ``spans``, ``labels`` and ``score``.

    ``phrases`` lists every exact phrase occurrence and ``spans`` lists the template matches. Both
    use zero-based word offsets, with exclusive stops. Ties between overlapping spans go to the
    label that sorts first. ``labels`` holds the sorted, distinct labels from both. ``score`` is 1
    if any phrase matches, otherwise the highest span coverage.

    A null or empty text has no words, no findings and a score of 0. Each row is scanned in full
    and independently, without a shuffle.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        scanner or LicenceScanner()
    )

    def scan_batch(texts: pa.Array):
        return zip(*map(broadcast_scanner.value.scan, texts.to_pylist()))

    return with_computed_columns(
        docs, scan_batch, _FINDINGS_SCHEMA, sanitize_text(text)
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()
