"""Text expressions of the comment tokenizer, score parser and labeller.

All of them are Spark column expressions, so they run inside the JVM and
compose into whatever plan calls them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that cut a comment into words: space, full stop, comma,
# exclamation mark and question mark. Nothing else separates words.
SEPARATOR_PATTERN = "[ .,!?]"

# A score field must be an optional sign followed by ASCII digits only.
INTEGER_FIELD_PATTERN = r"\A[+-]?[0-9]+\z"

# The lower-case letter pairs that substitute for each other at no cost in the
# lower-case matcher: i with j and u with w. Folding j to i and w to u makes the
# weighted distance a plain Levenshtein distance.
FREE_SUBSTITUTION_FROM = "jw"
FREE_SUBSTITUTION_TO = "iu"


def empty_string_array() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Control characters U+0000..U+001F, the trimmed characters other than space
# (space is itself a separator, so it never sits inside a piece).
_CONTROL = r"[\x00-\x1F]"


def _pieces(text: Column) -> Column:
    """The non-empty pieces of a text between separators."""
    return F.array_remove(F.split(text, SEPARATOR_PATTERN, -1), "")


def tokenize(text: Column | str) -> Column:
    """Upper-case a text and cut it into word tokens.

    The text is upper-cased with full Unicode case mapping and cut at each of
    the five separators. Every piece is trimmed of characters up to U+0020;
    empty pieces are dropped, except the piece after the last separator, which
    is kept (possibly empty after trimming) whenever it was non-empty before.
    Order and repeats are kept. An empty text gives ``[]``; null gives null.

    Only code-generated built-ins are used: control characters next to a
    separator or at either end are removed from the whole string first, so the
    pieces come out of the split already trimmed. Most texts hold no control
    characters and are only split.
    """
    upper = F.upper(_col(text))
    tight = F.regexp_replace(upper, f"{_CONTROL}*({SEPARATOR_PATTERN}){_CONTROL}*", "$1")
    tight = F.regexp_replace(tight, rf"\A{_CONTROL}+|{_CONTROL}+\z", "")
    # A last piece of nothing but control characters was not empty before it was trimmed.
    keep_empty_last = _col(text).rlike(rf"(\A|{SEPARATOR_PATTERN}){_CONTROL}+\z")
    trimmed = F.concat(_pieces(tight), F.when(keep_empty_last, F.array(F.lit(""))).otherwise(empty_string_array()))
    return F.when(_col(text).rlike(_CONTROL), trimmed).otherwise(_pieces(upper))


def explode_tokens(tokens: Column | str) -> Column:
    """One row per token, for use with a following ``where(col.isNotNull())``.

    ``explode_outer`` is used instead of ``explode`` so that Spark does not add
    an inferred ``size(tokens) > 0`` filter below the projection that computes
    the tokens, which would run the tokenizer twice per row. Tokens are never
    null, so the null rows it adds for empty arrays are exactly the ones to drop.
    """
    return F.explode_outer(_col(tokens))


def label_from_score(score: Column | str) -> Column:
    """Class of a scored comment: 0 when the score is negative, else 1; null stays null."""
    s = _col(score)
    return F.when(s < 0, F.lit(0)).when(s.isNotNull(), F.lit(1)).cast("int")


def parse_integer_field(field: Column | str) -> Column:
    """The field as a 32-bit integer, or null when it is not a plain signed integer.

    Only an optional sign and ASCII digits are accepted ('+5', '-0', '007');
    spaces, decimal points, other digits and values outside the signed 32-bit
    range give null.
    """
    f = _col(field)
    return F.when(f.rlike(INTEGER_FIELD_PATTERN), f.try_cast("int"))


def fold_free_substitutions(word: Column | str) -> Column:
    """Map j to i and w to u (lower case only) so those substitutions cost nothing."""
    return F.translate(_col(word), FREE_SUBSTITUTION_FROM, FREE_SUBSTITUTION_TO)


def clean_tokens(tokens: Column | str, min_length: int = 3) -> Column:
    """Tokens of at least ``min_length`` characters joined by single spaces."""
    kept = F.filter(_col(tokens), lambda t: F.length(t) >= min_length)
    return F.array_join(kept, " ")
