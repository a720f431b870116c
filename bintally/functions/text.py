"""Unicode-aware text normalisation for comparing names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, nullif, replace, translate, when

# Spark's trim removes only ASCII spaces by default. U+3000 is the highest whitespace code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Latin-1 letters that fold to a single other letter, and a pattern for non-Latin-1 cased letters.
_LATIN1_FOLDABLE_CHARS = "".join(
    c for c in map(chr, range(0x100)) if c.casefold() not in (c, "ss")
)
_NON_LATIN1_CASED_PATTERN = (
    r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}\p{Cn}&&[^\x00-\xff]]"
)

# Letters that lower(upper(x)) does not case-fold correctly.
_CAPITAL_SHARP_S = "\u1e9e"
_DOTLESS_I = "\u0131"
_FINAL_SIGMA = "\u03c2"
_SMALL_CHEROKEE = "".join(map(chr, [*range(0x13F8, 0x13FE), *range(0xAB70, 0xABC0)]))

# A Unicode noncharacter, reserved for internal use.
_PLACEHOLDER = "\ufdd0"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def casefold(text: Column) -> Column:
    """Apply Unicode case folding, so that ``Große`` and ``GROSSE`` compare equal.

    Spark's case-mapping tables take seconds to load in each JVM, so text whose cased letters are
    all Latin-1 uses a fast path that avoids them.
    """
    latin1_folded = translate(
        replace(text, lit("ß"), lit("ss")),
        _LATIN1_FOLDABLE_CHARS,
        _LATIN1_FOLDABLE_CHARS.casefold(),
    )
    return when(
        text.rlike(_NON_LATIN1_CASED_PATTERN), _casefold_unicode(text)
    ).otherwise(latin1_folded)


def _casefold_unicode(text: Column) -> Column:
    upper = F.upper(replace(text, lit(_DOTLESS_I), lit(_PLACEHOLDER)))
    # The intermediate replace also stops the optimizer from rewriting lower(upper(x)) as lower(x).
    lower = F.lower(replace(upper, lit(_CAPITAL_SHARP_S), lit("SS")))
    unfolded_chars = _FINAL_SIGMA + _SMALL_CHEROKEE
    return translate(
        lower, _PLACEHOLDER + unfolded_chars, _DOTLESS_I + unfolded_chars.casefold()
    )


def normalise_name(name: Column | str) -> Column:
    """Strip and case-fold a type name for matching, treating null as an empty string."""
    return casefold(strip_whitespace(coalesce(name, lit(""))))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
