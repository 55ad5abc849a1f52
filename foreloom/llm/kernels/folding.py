"""Normalize leetspeak and homoglyphs to a canonical skeleton, so "1d10t" and "ÍDІОТ" both become "idiot"."""

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and extended Latin homoglyphs of ASCII letters. "l" maps to "i" because "1" can represent either.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβЬь",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнΗһ",
    "i": "ІіΙιıӏLlł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νηп",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "q": "ԛ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Leetspeak digits and symbols that substitute for letters.
_LEET_SYMBOLS = "@$!|"
_LEET_TABLE = str.maketrans("01345789@$!|", "oieastbgasii")
_LEET_PATTERN = re.compile(r"[0-9@$!|]+")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule

    def __missing__(self, code: int) -> str | None:
        self[code] = self._rule(chr(code)) or None
        return self[code]


def _to_skeleton(character: str) -> str:
    parts = []
    for part in unicodedata.normalize(
        "NFKD", _HOMOGLYPH_TO_LATIN.get(character, character)
    ):
        category = unicodedata.category(part)
        if part.isalnum() or part in _LEET_SYMBOLS or category == "Mc":
            parts += [
                _HOMOGLYPH_TO_LATIN.get(char, char)
                for char in _HOMOGLYPH_TO_LATIN.get(part, part).casefold()
            ]
        elif category not in ("Mn", "Me", "Cf"):
            parts.append(" ")
    return "".join(parts)


def _is_accented(letter: str) -> bool:
    is_composed = letter.isalpha() and len(unicodedata.normalize("NFD", letter)) > 1
    return is_composed and len(_to_skeleton(letter)) == len(letter.lower()) == 1


_ACCENTED_SKELETONS = _LazyTranslationTable(
    lambda letter: letter.lower() if _is_accented(letter) else _to_skeleton(letter)
)
_STRIP_ACCENTS_TABLE = _LazyTranslationTable(
    lambda letter: _to_skeleton(letter) if _is_accented(letter) else letter
)


def fold(text: str, keep_accents: bool = False) -> str:
    """Normalize a text to words in skeleton form, separated by single spaces.

    Folds case, removes invisible characters, font variants and (by default) accents, and maps homoglyphs to Latin.
    Leetspeak digits and symbols are decoded only as part of a word, so standalone numbers are preserved.
    """
    skeletons = unicodedata.normalize("NFC", text).translate(_ACCENTED_SKELETONS)
    folded = " ".join(_LEET_PATTERN.sub(_decode_leetspeak, skeletons).split())
    return folded if keep_accents else strip_accents(folded)


def strip_accents(folded: str) -> str:
    """Remove accents from a text folded with ``keep_accents=True``, preserving character offsets."""
    return folded if folded.isascii() else folded.translate(_STRIP_ACCENTS_TABLE)


def spellings(text: str) -> list[str]:
    """Return the folded text without accents, followed by the accented form if it differs."""
    accented = fold(text, keep_accents=True)
    return list(dict.fromkeys([strip_accents(accented), accented]))


def _decode_leetspeak(run: re.Match) -> str:
    start, end = run.span()
    follows_letter = run.string[start - 1 : start].strip()
    precedes_letter = run.string[end : end + 1].strip()
    if not follows_letter and not precedes_letter:
        return run[0].strip(_LEET_SYMBOLS)
    trimmed = run[0] if precedes_letter else run[0].rstrip(_LEET_SYMBOLS)
    return (trimmed if follows_letter else trimmed.lstrip("!|")).translate(_LEET_TABLE)
