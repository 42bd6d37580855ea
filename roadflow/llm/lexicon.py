"""Weighted lexicon of abusive terms, with matching that handles obfuscated text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = {"h": "Η", "n": "Ν", "y": "Υ", "z": "Ζ"}
_FINAL_SIGMA = {"ς": "σ"}
# Leetspeak substitutions. The digit 1 is handled separately, as it may be either i or l.
_LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
# Replace a symbol only if it precedes a word character and does not follow another such symbol.
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?<![@$!]{2})(?=\w)")


class Lexicon(NamedTuple):
    """Terms weighted from 0 to 1, and exception phrases within which matches are ignored.

    A term is one or more whole words. A trailing ``*`` is a wildcard that matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Common English insults. Ambiguous terms have lower weights, with benign uses listed as exceptions.
ENGLISH_LEXICON = Lexicon(
    weights={
        "asshole*": 1.0,
        "bastard": 0.8,
        "clown": 0.6,
        "cretin*": 1.0,
        "disgusting": 0.6,
        "dumb": 0.6,
        "dumbass*": 1.0,
        "go to hell": 1.0,
        "idiot*": 1.0,
        "imbecil*": 1.0,
        "jerk": 0.6,
        "kill yourself": 1.0,
        "loser*": 0.8,
        "moron*": 1.0,
        "pathetic": 0.8,
        "scum": 1.0,
        "scumbag*": 1.0,
        "shut up": 0.6,
        "stupid*": 0.8,
        "trash": 0.6,
        "worthless": 0.8,
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "dumb luck",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
        "winners and losers",
    ),
)


def _invert_homoglyphs(homoglyphs: Mapping[str, str]) -> dict[str, str]:
    return {glyph: letter for letter, glyphs in homoglyphs.items() for glyph in glyphs}


class _CharacterFolding(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if character.lower() != character:
            self[code_point] = character.lower().translate(self)
        else:
            self[code_point] = (
                None if category == "Cf" else character if category[0] in "LMN" else " "
            )
        return self[code_point]


_FOLDING_TABLE = _CharacterFolding(
    str.maketrans(
        _LEET_DIGITS
        | _FINAL_SIGMA
        | _invert_homoglyphs(_HOMOGLYPHS)
        | _invert_homoglyphs(_CAPITAL_HOMOGLYPHS)
    )
)


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with plain letters.

    Uppercase letters are mapped by their own shape, which may differ from the lowercase form.
    Accents are preserved because they distinguish words in most languages that use them. The digit
    1 is also preserved, since :func:`find_terms` matches it as either i or l.
    """
    text = unicodedata.normalize("NFKC", text)
    return (
        _LEET_SYMBOL_PATTERN.sub(lambda match: _LEET_SYMBOLS[match[0]], text)
        .translate(_FOLDING_TABLE)
        .split()
    )


def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build a single Aho-Corasick automaton of terms and exceptions for :func:`find_terms`."""
    entries_by_key = defaultdict(list)
    for term, weight in chain(
        lexicon.weights.items(), zip(lexicon.exceptions, repeat(None))
    ):
        if words := normalize_words(term):
            pattern = (
                " "
                + " ".join(words).replace("1", "i")
                + ("" if term.endswith("*") else " ")
            )
            entries_by_key[_fold_ambiguous_chars(pattern)].append(
                (pattern, term, weight)
            )
    automaton = ahocorasick.Automaton()
    for key, entries in entries_by_key.items():
        automaton.add_word(key, entries)
    automaton.make_automaton()
    return automaton


def find_terms(
    automaton: ahocorasick.Automaton, words: list[str]
) -> list[tuple[float, str]]:
    """Return (weight, term) for the highest-weighted match starting at each word.

    Matches are returned in text order, excluding those inside exception phrases. Ties go to the
    term that sorts last by code point. Each digit 1 independently matches either i or l.
    """
    if not len(automaton):
        return []
    text = f" {' '.join(words)} "
    matches = []
    exception_ends = {}
    for last_index, entries in automaton.iter(_fold_ambiguous_chars(text)):
        for pattern, term, weight in entries:
            start, end = last_index + 1 - len(pattern), last_index + 1
            if not _matches_pattern(text[start:end], pattern):
                continue
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                matches.append((start, weight, term, end))
    valid_matches = (
        match
        for match in sorted(matches)
        if match[-1] > exception_ends.get(match[0], 0)
    )
    return list(
        {start: (weight, term) for start, weight, term, _ in valid_matches}.values()
    )


def _fold_ambiguous_chars(text: str) -> str:
    """Replace l and 1 with i, so the automaton treats all three as equivalent."""
    return text.replace("l", "i").replace("1", "i")


def _matches_pattern(text: str, pattern: str) -> bool:
    return text == pattern or all(
        actual in (expected, "1") for actual, expected in zip(text, pattern)
    )
