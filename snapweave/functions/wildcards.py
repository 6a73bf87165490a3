"""``LIKE``-style wildcard patterns and the trigrams used to prefilter candidate matches.

Text is padded with one leading and two trailing sentinel characters, so every character starts a
trigram. A pattern literal shorter than three characters can then be looked up as a trigram prefix.
Text that itself contains a sentinel is at worst a false-positive candidate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

_START, _END = "\x02", "\x03"

# Each text also gets one gram that encodes its length. This prefix cannot collide with a trigram.
_LENGTH_GRAM_PREFIX = f"{_END}length "

_TOKEN = re.compile(r"\\.|.", re.DOTALL)


def padded_characters(text: ColumnOrName) -> Column:
    """Pad and split text into code points for ``grams``. Using ``substring`` would be quadratic."""
    return F.split(F.concat(F.lit(_START), text, F.lit(_END * 2)), "")


def grams(characters: ColumnOrName) -> Column:
    """Return the distinct trigrams and the length gram of a ``padded_characters`` column."""
    characters = as_column(characters)
    length = F.size(characters) - 3

    def get_trigram(index: Column) -> Column:
        return F.concat(*(F.get(characters, index + offset) for offset in range(3)))

    trigrams = F.array_distinct(F.transform(F.sequence(F.lit(0), length), get_trigram))
    return F.array_append(
        trigrams,
        F.concat(F.lit(_LENGTH_GRAM_PREFIX), length.cast("string"), F.lit(_END)),
    )


@dataclass(frozen=True)
class Wildcard:
    """A full-string pattern that is sensitive to case, accents and whitespace.

    ``%`` matches zero or more characters, ``_`` matches one code point, and a backslash escapes
    the next character.
    """

    text: str

    def __post_init__(self):
        if "\\" in self._tokens:
            raise ValueError(
                f"the pattern {self.text!r} ends in a backslash that escapes nothing"
            )

    @property
    def _tokens(self) -> list[str]:
        return _TOKEN.findall(self.text)

    def clues(self) -> set[str]:
        """Return the gram prefixes that every matching text must have. The set may be empty."""
        tokens, literals = self._tokens, [_START]
        for token in tokens:
            if token in ("%", "_"):
                literals.append("")
            else:
                literals[-1] += token[-1]
        literals[-1] += _END
        prefixes = {
            literal[i : i + 3]
            for literal in literals
            for i in range(max(1, len(literal) - 2))
        }
        if "%" not in tokens:
            prefixes.add(f"{_LENGTH_GRAM_PREFIX}{len(tokens)}{_END}")
        return prefixes - {"", _START, _END}

    def matches(self, text: ColumnOrName) -> Column:
        """Return whether the entire text matches the pattern.

        Each part between two ``%`` is an atomic group that matches its first occurrence, which
        prevents catastrophic backtracking on long text.
        """
        parts = [""]
        for token in self._tokens:
            if token == "%":
                parts.append("")
            else:
                parts[-1] += "." if token == "_" else rf"\x{{{ord(token[-1]):x}}}"
        middle = "".join(f"(?>.*?{part})" for part in parts[1:-1])
        suffix = f".*{parts[-1]}" if len(parts) > 1 else ""
        return as_column(text).rlike(rf"(?s)\A{parts[0]}{middle}{suffix}\z")
