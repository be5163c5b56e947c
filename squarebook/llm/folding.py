"""Text normalization for words obfuscated with homoglyphs, invisible characters or leetspeak."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols used in place of letters in leetspeak.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
_LEET_TRANSLATION_TABLE = str.maketrans(_LEET_SUBSTITUTIONS)
_LEET_PATTERN = re.compile(f"[{''.join(_LEET_SUBSTITUTIONS)}]")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalized = (
            _HOMOGLYPH_TO_LATIN.get(chr(code_point))
            or unicodedata.normalize("NFKC", chr(code_point)).lower()
        )
        self[code_point] = "".join(map(_normalize_character, normalized))
        return self[code_point]


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character)
        if category[0] in "LMN" or character in _LEET_SUBSTITUTIONS
        else " "
    )


_NORMALIZATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Split ``text`` into lowercase words, mapping homoglyphs to Latin letters and removing invisible characters.

    Leetspeak is decoded only in words that contain a letter, so numbers are preserved.
    """
    normalized = text.translate(_NORMALIZATION_TABLE)
    if not _LEET_PATTERN.search(normalized):
        return normalized.split()
    return [
        word if word.isalpha() else _decode_leetspeak(word)
        for word in normalized.split()
    ]


def _decode_leetspeak(word: str) -> str:
    return (
        word.translate(_LEET_TRANSLATION_TABLE) if any(map(str.isalpha, word)) else word
    )
