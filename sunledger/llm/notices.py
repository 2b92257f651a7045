"""Fuzzy matching of short phrases in a text, within a bounded edit distance.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly (Wu and Manber,
1992). A single pass over the text finds the seeds of all phrases, and only the surrounding words are verified,
using the fuzzy matching of the `regex` library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_MIN_SEED_LENGTH = 4


def normalize_words(text: bytes) -> str:
    """Return the text's words with ASCII letters lowercased and a single space before, between and after them."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class Notice:
    """A phrase that maps to a label. Case and punctuation are ignored in both the phrase and the texts.

    Up to `max_edits` characters may be inserted, deleted or substituted. Numbers must appear unchanged, since a
    different version is a different license. So must `name`, which is so short that a few edits could turn it
    into any other name.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str = ""

    def __post_init__(self) -> None:
        if not self.wording or not 0 <= self.max_edits < max(
            len(self.wording) // _MIN_SEED_LENGTH, 1
        ):
            raise ValueError(
                f"{self.phrase!r} is too short to be found with {self.max_edits} edits"
            )
        if not all(part in self.wording for part in self.fixed_parts):
            raise ValueError(f"{self.name!r} is no part of {self.phrase!r}")

    @property
    def wording(self) -> str:
        return normalize_words(self.phrase.encode()).strip(" ")

    @property
    def fixed_parts(self) -> list[str]:
        return [
            *re.findall("[0-9]+", self.wording),
            *WORD_PATTERN.findall(normalize_words(self.name.encode())),
        ]


class NoticeMatch(NamedTuple):
    """A matching span of whole words: its offsets in the normalized text, edit distance and notice index."""

    start: int
    end: int
    edits: int
    notice_no: int


class NoticeFinder:
    """Searches for one or more notices in texts preprocessed by `normalize_words`."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._verifiers = [_Verifier(notice) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        for notice_no, notice in enumerate(notices):
            phrase, n_seeds = notice.wording, notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, ()), (notice_no, end - 1)]
                )
        self._seeds.make_automaton()

    def find(self, text: str) -> list[NoticeMatch]:
        """Return all exact matches and any fuzzy matches that overlap no better one, sorted by start offset."""
        candidates = {
            (notice_no, seed_end - offset)
            for seed_end, entries in self._seeds.iter(text)
            for notice_no, offset in entries
        }
        matches = {
            NoticeMatch(*span, notice_no)
            for notice_no, start in candidates
            for span in self._verifiers[notice_no].runs(text, start)
        }
        return sorted(_select_best_matches(matches))


class _Verifier:
    def __init__(self, notice: Notice) -> None:
        literal = regex.escape(notice.wording)
        self._length = len(notice.wording)
        self._slack = notice.max_edits
        self._fixed_parts = notice.fixed_parts
        self._within = [
            regex.compile(f"(?:{literal}){{e<={edits}}}")
            for edits in range(notice.max_edits + 1)
        ]

    def runs(self, text: str, expected_start: int) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, edit distance) for each matching span of words that begins near `expected_start`."""
        for leading_space in self._spaces_near(text, expected_start - 1):
            for end in self._spaces_near(text, leading_space + 1 + self._length):
                span = text[leading_space + 1 : end]
                if all(part in span for part in self._fixed_parts) and self._within[
                    -1
                ].fullmatch(span):
                    yield leading_space + 1, end, next(
                        n
                        for n, pattern in enumerate(self._within)
                        if pattern.fullmatch(span)
                    )

    def _spaces_near(self, text: str, position: int) -> list[int]:
        positions = range(
            max(position - self._slack, 0), min(position + self._slack + 1, len(text))
        )
        return [i for i in positions if text[i] == " "]


def _select_best_matches(matches: Iterable[NoticeMatch]) -> Iterator[NoticeMatch]:
    covered: set[int] = set()
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if not match.edits or covered.isdisjoint(range(match.start, match.end)):
            covered.update(range(match.start, match.end))
            yield match
