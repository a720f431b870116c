"""Text column expressions and word lists shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
)

# In Java regex, this matches a run of any characters except space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

# The most common function words in each language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all also an and any are as at be because been but by can could did do
        for from had has have he her his how i if in into is it its more no not of on one or our
        out she so some than that the their them then there these they this to up was we were what
        when which who will with would you your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem
        einen einer er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind über um
        und von vor war werden wie wir wird zu zum zur""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur
        mais ne nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se si sin sobre son su sus un una y ya""",
}
STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())


def clean_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
