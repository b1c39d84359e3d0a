"""Fuzzy matching of short license notices in full documents.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
One Aho-Corasick automaton finds all seeds, and fuzzy matching then runs only on a small window around each hit.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from safetylake.llm.documents import apply_text_udf, id_column

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SCAN_TYPE = """struct<n_words: long, notices: array<struct<
    label: string, phrase: string, word: long, start: long, end: long, edits: int, score: double>>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# Common license notices. About one edit per eight characters is allowed; abbreviations must match exactly.
NOTICES = (
    Notice("agpl", "affero general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 3),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 3),
    Notice("public-domain", "into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
)


def _normalize_separators(text: str) -> str:
    """Return the ASCII-lowercased words of ``text`` with a single space before, between and after them."""
    return b" ".join([b"", *text.encode().translate(_FOLD_BYTES).split(), b""]).decode()


class _PhraseMatcher:
    """Generates the seeds for one notice and verifies its candidate matches."""

    def __init__(self, notice: Notice) -> None:
        self.notice = notice
        self.text = _normalize_separators(notice.phrase).strip(" ")
        if not 0 <= notice.max_edits < len(self.text):
            raise ValueError(
                f"the phrase {notice.phrase!r} cannot take {notice.max_edits} edits"
            )
        escaped = regex.escape(self.text)
        self._patterns = [
            regex.compile(rf"(?<= )(?! )(?:{escaped}){{e<={edits}}}(?<! )(?= )")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its offset in the phrase."""
        n_seeds = self.notice.max_edits + 1
        boundaries = (len(self.text) * i // n_seeds for i in range(n_seeds + 1))
        return ((self.text[start:end], start) for start, end in pairwise(boundaries))

    def verify(
        self, normalized: str, candidate_starts: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, edits)`` for each match, dropping fuzzy matches that overlap a better one."""
        candidates = {
            match
            for candidate_start in candidate_starts
            for match in self._closest(normalized, candidate_start)
        }
        matches: list[tuple[int, int, int]] = []
        for start, end, edits in sorted(candidates):
            if not matches or start >= matches[-1][1] or edits == matches[-1][2] == 0:
                matches.append((start, end, edits))
            elif edits < matches[-1][2]:
                matches[-1] = (start, end, edits)
        return matches

    def _closest(
        self, normalized: str, candidate_start: int
    ) -> Iterator[tuple[int, int, int]]:
        margin = self.notice.max_edits + 1
        window = (
            max(0, candidate_start - margin),
            candidate_start + len(self.text) + margin,
        )
        if self._patterns[-1].search(normalized, *window):
            attempts = (
                (pattern.search(normalized, *window), edits)
                for edits, pattern in enumerate(self._patterns)
            )
            yield next((*match.span(), edits) for match, edits in attempts if match)


class NoticeFinder:
    """Scans one text at a time for a list of notices."""

    def __init__(self, notices: Sequence[Notice] = NOTICES) -> None:
        if not notices:
            raise ValueError("there are no notices to look for")
        self._phrases = [_PhraseMatcher(notice) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        for phrase_idx, phrase in enumerate(self._phrases):
            for seed, offset in phrase.seeds():
                self._seeds.add_word(
                    seed,
                    (*self._seeds.get(seed, ()), (phrase_idx, offset + len(seed) - 1)),
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        normalized = _normalize_separators(text)
        candidate_starts: dict[int, set[int]] = {}
        for seed_end, phrase_offsets in self._seeds.iter(normalized):
            for idx, end_offset in phrase_offsets:
                candidate_starts.setdefault(idx, set()).add(seed_end - end_offset)
        matches = sorted(
            (*match, idx)
            for idx in candidate_starts
            for match in self._phrases[idx].verify(normalized, candidate_starts[idx])
        )
        return {
            "n_words": normalized.count(" ") - 1,
            "notices": list(self._describe(text, normalized, matches)),
        }

    def _describe(
        self, text: str, normalized: str, matches: list[tuple[int, int, int, int]]
    ) -> Iterator[dict]:
        """Map sorted matches in the normalized text to word indices and code point offsets in the original."""
        word_spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        word_idx, prev_start = -1, 0
        for start, end, edits, phrase_idx in matches:
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            phrase = self._phrases[phrase_idx]
            yield {
                "label": phrase.notice.label,
                "phrase": phrase.text,
                "word": word_idx,
                "start": word_spans[word_idx][0],
                "end": word_spans[word_idx + normalized.count(" ", start, end)][1],
                "edits": edits,
                "score": 1 - edits / len(phrase.text),
            }


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices`` for each row, in one pass without a shuffle.

    Matches align to word boundaries; differences in case and separators do not count as edits. Each match has
    a ``label`` and ``phrase``, the zero-based index of its first ``word``, ``start`` and ``end`` in code points,
    the minimum ``edits`` needed at that position, and a ``score`` of ``1 - edits / len(phrase)``.

    Null and empty texts have no words and no notices. Rows with null or duplicate ids are preserved.
    """
    finder = NoticeFinder(notices)
    scan = apply_text_udf(lambda texts: map(finder.scan, texts), _SCAN_TYPE)
    return docs.select(id_column(), scan.alias("scan")).select("doc_id", "scan.*")
