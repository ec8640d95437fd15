"""Weighted lexicon matching for text that may be obfuscated to evade word filters."""

import math
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_WILDCARD = "*"

# Maps each letter to the digits and Cyrillic and Greek homoglyphs used in its place.
# Since "1" can replace either "i" or "l", those two letters are treated as equivalent.
_HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕΕ",
    "h": "һНΗ",
    "i": "1lіІӏιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Symbols treated as letters when followed by a letter, and as punctuation otherwise.
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# Added to each text's word count so that a single hit in a short text is not overweighted.
_PADDING_WORDS = 200

_BLANK, _INVISIBLE = ord(" "), 0


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with the log-odds each adds to ``bias``. Entries ending in ``*`` match as prefixes.

    Hits contained in a match of one of the ``exceptions`` are ignored. Exceptions use the same syntax.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


class LexiconMatcher:
    """Aho-Corasick matcher that finds all lexicon entries in a single pass over a text."""

    def __init__(self, lexicon: Lexicon, char_map: np.ndarray) -> None:
        self._weights = list(lexicon.weights.values())
        self._bias = lexicon.bias
        self._folding = char_map
        self._automaton = ahocorasick.Automaton()
        for entry_index, entry in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            pattern = (
                normalize_text(entry, char_map).rstrip()
                if entry.endswith(STEM_WILDCARD)
                else normalize_text(entry, char_map)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (entry_index, len(pattern)))
        self._automaton.make_automaton()

    def evidence(self, text: str) -> dict[int, float]:
        """Map the index of each matched entry to the square root of its length-normalized hit count."""
        normalized = normalize_text(text, self._folding)
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        # Scan by start offset, exceptions first. Skip a hit if a preceding exception ends at or after its end.
        hits, exception_end = Counter(), -1
        for _, is_hit, end, entry_index in sorted(
            (end - size, i is not None, end, i) for end, (i, size) in matches
        ):
            if not is_hit:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[entry_index] += 1
        length_factor = 1 + (normalized.count(" ") - 1) / _PADDING_WORDS
        return {
            entry_index: math.sqrt(count / length_factor)
            for entry_index, count in hits.items()
        }

    def score(self, text: str) -> float:
        """Return the sigmoid of the bias plus the weighted evidence."""
        log_odds = self._bias + sum(
            self._weights[entry_index] * value
            for entry_index, value in self.evidence(text).items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def normalize_text(text: str, char_map: np.ndarray) -> str:
    """Return the words of ``text`` in canonical form, separated and surrounded by single spaces."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < len(char_map),
        char_map.take(code_points, mode="clip"),
        code_points,
    )
    code_points = code_points[code_points != _INVISIBLE]
    for symbol, letter in _SYMBOL_SUBSTITUTIONS.items():
        positions = np.flatnonzero(code_points == ord(symbol))
        code_points[positions] = np.where(
            code_points[positions + 1] >= ord("a"), ord(letter), _BLANK
        )
    is_letter = code_points != _BLANK
    return " " + code_points[1:][is_letter[1:] | is_letter[:-1]].tobytes().decode(
        "utf-32-le"
    )


@cache
def folding_table() -> np.ndarray:
    """Build the character folding table for the first two Unicode planes. Accents are kept as they distinguish words."""
    homoglyph_to_letter = {
        homoglyph: letter
        for letter, homoglyphs in _HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def fold_character(character: str) -> int:
        if unicodedata.category(character) == "Cf":
            return _INVISIBLE
        character = unicodedata.normalize("NFKC", character)[0]
        lower = character.lower()[0]
        if (
            character in _SYMBOL_SUBSTITUTIONS
            or unicodedata.category(character)[0] in "LMN"
        ):
            return ord(
                homoglyph_to_letter.get(character)
                or homoglyph_to_letter.get(lower, lower)
            )
        return _BLANK

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(2 << 16)], np.uint32
    )
