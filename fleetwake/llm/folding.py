"""Normalization of obfuscated text for word list matching."""

import unicodedata

import regex

# Maps Cyrillic, Greek and phonetic homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһԁԛԝ" + "αβεικνορτυχω" + "ıłøɑɡ",
    "abekmhopctyxsijhdqw" + "abeikvoptuxw" + "iloag",
)
# Leetspeak substitutions. The digit 1 is ambiguous (i or l), so it is left to the matcher.
SUBSTITUTIONS = str.maketrans("0345789@$!", "oeastbgasi")

_INVISIBLE = regex.compile(r"\p{Cf}+")
# Symbols are part of a word only where they could replace a letter, not as trailing punctuation.
_WORD = regex.compile(
    r"\$?[\p{L}\p{M}\p{N}]++(?:[@$!]{1,2}[\p{L}\p{M}\p{N}]++)*+(?:\${1,2}+(?!\$))?"
)
_LETTER = regex.compile(r"\p{L}")


def fold(token: str) -> str:
    """Normalize a whitespace-delimited token into lowercase words, each followed by a space.

    Removes invisible characters, applies NFKC, and replaces homoglyphs and leetspeak. Numbers and
    accents are preserved.
    """
    if not token.isascii():
        token = unicodedata.normalize("NFKC", _INVISIBLE.sub("", token))
        token = token.lower().translate(HOMOGLYPHS)
    if token.isalpha():
        return token.lower() + " "
    words = _WORD.findall(token.lower())
    return "".join(
        f"{w.translate(SUBSTITUTIONS) if _LETTER.search(w) else w} " for w in words
    )


def skeleton(character: str) -> str:
    """Canonicalize a confusable character by stripping accents and mapping l and 1 to i."""
    return "i" if _strip_accents(character) in "l1" else _strip_accents(character)


def matches_spelling(candidate: str, term: str) -> bool:
    """Check whether ``candidate`` spells ``term``, allowing extra accents and 1 for i or l.

    ``candidate`` must already be folded and have the same skeleton as ``term``.
    """
    return all(
        expected in (actual, _strip_accents(actual))
        or actual == "1"
        and expected in "il"
        for actual, expected in zip(candidate, term, strict=True)
    )


def _strip_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, marks)) else character
