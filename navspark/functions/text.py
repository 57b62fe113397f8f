"""Text cleaning expressions (all JVM-side, no Python UDFs).

Spark's ``trim`` removes only the ASCII space and ``initcap`` splits words
only at spaces; the extracts contain tabs, no-break and em spaces and words
joined by ``-`` or ``/``.  Stripping is ``btrim`` over the set of Unicode
white-space characters, and title-casing marks every other word start with
a private-use sentinel and a space so that ``initcap`` sees it, then removes
the marks.  Both stay inside whole-stage code generation, with no per-row
regular-expression compilation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters as a literal set, for btrim.
WHITE_SPACE_CHARS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# Characters that start a new word for title-casing, besides white space.
WORD_DELIMITERS = r"\-/._"
# Private-use character marking an inserted word break.
_BREAK = "\uE000 "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; inner text untouched."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c) -> Column:
    """An empty string becomes NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def title_case(c) -> Column:
    """Lower-case everything, then capitalise the first letter of each word.

    Words are split at white space and at ``-``, ``/``, ``.`` and ``_``, so
    ``health-care/it`` gives ``Health-Care/It`` and ``n/a`` gives ``N/A``."""
    # A space already starts a word for initcap; every other break gets a mark.
    others = WHITE_SPACE_CLASS.replace(" ", "")
    marked = F.regexp_replace(_col(c), f"([{others}{WORD_DELIMITERS}])", "$1" + _BREAK)
    return F.replace(F.initcap(marked), F.lit(_BREAK), F.lit(""))


def clean_category(c) -> Column:
    """Staging rule for type, sector and region: strip, title-case, '' -> NULL."""
    return blank_to_null(title_case(strip_ws(c)))


def is_na_sentinel(c) -> Column:
    """True when the stripped value is ``n/a`` in any case."""
    return F.lower(strip_ws(c)) == F.lit("n/a")


def scrub_na(c, cleaned: Column) -> Column:
    """``cleaned`` unless the raw value is an ``n/a`` sentinel (then NULL)."""
    return F.when(is_na_sentinel(c), F.lit(None).cast("string")).otherwise(cleaned)


def letters_key(c) -> Column:
    """Lookup key of a country spelling: lower-cased, every character outside
    ``a-z`` removed (digits, punctuation, spaces and accented letters)."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z]+", "")


def alnum_key(c) -> Column:
    """Matching key of a company name: lower-cased, only Unicode letters and
    decimal digits kept (accented letters survive)."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", "")


def spacing_key(c) -> Column:
    """Matching key of a fund name: stripped, inner white-space runs made one
    space, lower-cased."""
    ws = f"[{WHITE_SPACE_CLASS}]+"
    return F.lower(F.regexp_replace(strip_ws(c), ws, " "))
