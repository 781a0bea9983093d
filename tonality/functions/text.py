"""Column expressions for review text: cleaning, tokens, stop words, words.

All of these are built-in Spark SQL expressions, so they run in the JVM and
stay inside whole-stage code generation (higher-order array functions are
interpreted, but never leave the JVM).
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonality.functions.columns import as_col

# ASCII whitespace as Java's \s defines it: space, tab, LF, VT, FF, CR.
ASCII_WS = " \\t\\n\\x0B\\f\\r"
# Everything that is not an ASCII letter, digit or ASCII whitespace. Java looks up a list of
# single characters in one step, while it tries ranges such as A-Z one after another.
SPECIAL_CHARS = f"[^{ascii_letters}{digits}{ASCII_WS}]"
WS_RUN = f"[{ASCII_WS}]+"
WS_ONE = f"[{ASCII_WS}]"


def strip_special(c) -> Column:
    """Delete (not replace) every character other than ASCII letters, digits and whitespace.

    ``well-made`` becomes ``wellmade`` and ``café`` becomes ``caf``; null stays null.
    """
    return F.regexp_replace(as_col(c), SPECIAL_CHARS, "")


def space_tokens(c) -> Column:
    """Lowercase and split at each single space, dropping empty strings.

    Other whitespace does not split, so ``the\\tend`` stays one token. A null
    input gives a null array.
    """
    return F.array_remove(F.split(F.lower(as_col(c)), " "), "")


def clean_tokens(c) -> Column:
    """Strip special characters, then lowercase and split at spaces."""
    return space_tokens(strip_special(c))


def drop_stop_words(tokens, stop_words: Iterable[str]) -> Column:
    """Remove tokens equal to a stop word, keeping order and repeats.

    The list becomes an ``InSet`` hash lookup inside the array filter. The
    comparison is exact, so the caller passes lower-case tokens. A null array
    stays null.
    """
    words = sorted(set(stop_words))
    if not words:
        return as_col(tokens)
    return F.filter(as_col(tokens), lambda t: ~t.isin(words))


def kept_tokens(c, stop_words: Iterable[str]) -> Column:
    """Cleaned, space-split tokens of a text column with stop words removed."""
    return drop_stop_words(clean_tokens(c), stop_words)


def split_words(tokens) -> Column:
    """Split every token of an array further at runs of ASCII whitespace, dropping empties.

    A null array becomes an empty array.
    """
    pieces = F.flatten(F.transform(F.coalesce(as_col(tokens), F.array().cast("array<string>")),
                                   lambda t: F.split(t, WS_RUN)))
    return F.array_remove(pieces, "")


def text_words(title_tokens, body_tokens) -> Column:
    """Words of a review: kept title tokens then kept body tokens, split at whitespace runs."""
    return F.concat(split_words(title_tokens), split_words(body_tokens))


def join_tokens(*arrays) -> Column:
    """All tokens of the given arrays joined by single spaces, nulls treated as empty."""
    empty = F.array().cast("array<string>")
    return F.array_join(F.concat(*[F.coalesce(as_col(a), empty) for a in arrays]), " ")


def ml_terms(text) -> Column:
    """Lowercase a text and cut it at every single whitespace character.

    This is what Spark ML's ``Tokenizer`` does: empty terms from a leading or
    doubled separator are kept, trailing empty terms are dropped, an empty
    text gives one empty term and an all-whitespace text gives none.
    """
    t = F.lower(as_col(text))
    trimmed = F.regexp_replace(t, f"{WS_RUN}$", "")
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WS_ONE)))
