"""Match lexicon terms in potentially obfuscated text in a single pass using Aho-Corasick."""

import bisect
import re
import unicodedata
from collections.abc import Collection, Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick

# Cyrillic, Greek and small-capital homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑᴀ",
    "b": "вВβΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "$": "s",
    "@": "a",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_LEETSPEAK_PATTERN = re.compile(r"[0-9$@!]+")


class Hit(NamedTuple):
    """A match of `term` in folded text. `start` and `end` are the offsets of the surrounding spaces."""

    term: str
    start: int
    end: int


def fold(text: str) -> str:
    """Normalize text to lowercase words, with a single space before, between and after them.

    Homoglyphs, full-width and styled letters are mapped to Latin letters, and invisible characters are removed.
    Leetspeak is decoded only next to a letter, so standalone numbers are preserved. Accents are also preserved,
    since they distinguish words.
    """
    normalized = f" {unicodedata.normalize('NFC', text).translate(_FOLDING_TABLE)} "
    return " ".join(
        ["", *_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split(), ""]
    )


class Matcher:
    """Matches `terms` of one or more whole words, ignoring matches contained in one of the `exceptions`."""

    def __init__(self, terms: Collection[str], exceptions: Collection[str] = ()):
        folded_terms = {fold(term): term for term in terms}
        variants = {
            variant: term
            for pattern, term in folded_terms.items()
            for variant in _expand_l_variants(pattern)
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, term in (
            variants | folded_terms | dict.fromkeys(map(fold, exceptions))
        ).items():
            if pattern.strip():
                self._automaton.add_word(pattern, (term, len(pattern) - 1))
        self._automaton.make_automaton()

    def hits(self, folded_text: str) -> list[Hit]:
        matches = self._automaton.iter(folded_text) if len(self._automaton) else ()
        all_hits = [Hit(term, end - length, end) for end, (term, length) in matches]
        exception_spans = sorted(
            (hit.start, hit.end) for hit in all_hits if hit.term is None
        )
        running_max_end = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return [
            hit
            for hit in all_hits
            if running_max_end[bisect.bisect(exception_spans, (hit.start + 1,))]
            < hit.end
        ]


class _CharacterFoldingTable(dict):
    """A `str.translate` table that lazily computes and caches the mapping for each character."""

    def __missing__(self, code_point: int) -> str:
        char = _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        self[code_point] = "".join(
            map(self._plain, unicodedata.normalize("NFKC", char).casefold())
        )
        return self[code_point]

    @staticmethod
    def _plain(char: str) -> str:
        category = unicodedata.category(char)
        if category in ("Cf", "Me") or unicodedata.name(char, "").startswith(
            ("COMBINING", "VARIATION")
        ):
            return ""
        return (
            _HOMOGLYPH_TO_LATIN.get(char, char)
            if category[0] in "LMN" or char in SUBSTITUTIONS
            else " "
        )


_FOLDING_TABLE = _CharacterFoldingTable()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode a run of leetspeak next to a letter, stripping `!` and `@` at word boundaries as punctuation."""
    follows_letter = match.string[match.start() - 1] != " "
    precedes_letter = match.string[match.end()] != " "
    run = match[0] if follows_letter else match[0].lstrip("!@")
    run = run if precedes_letter else run.rstrip("!@")
    return (
        run.translate(_SUBSTITUTION_TABLE) if follows_letter or precedes_letter else run
    )


def _expand_l_variants(pattern: str) -> Iterator[str]:
    """Yield variants with one or every "l" replaced by "i", since "1" folds to "i" but may also stand for "l"."""
    yield pattern.replace("l", "i")
    yield from (
        f"{pattern[:idx]}i{pattern[idx + 1 :]}"
        for idx, letter in enumerate(pattern)
        if letter == "l"
    )
