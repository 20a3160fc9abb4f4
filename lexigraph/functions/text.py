"""Column expressions for words, lines, sentences and identifiers.

All of them are native Spark expressions, so they stay inside whole-stage
code generation (higher-order functions excepted, which are interpreted but
still run in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace in sentence and line handling: space, TAB, LF, VT, FF, CR.
WHITESPACE = " \t\n\u000b\f\r"
# Java regex class for the same six characters.
WS_CLASS = r"[ \t\n\x0B\f\r]"
# A token: a maximal run of Unicode letters and digits, or one other
# character that is not whitespace.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd} \t\n\x0B\f\r]"
# Corpus vocabulary for lexicon lookups: runs of ASCII letters, `_` and `-`.
LEXICON_WORD_PATTERN = r"[A-Za-z_-]+"
# The 16 punctuation characters that identifier cleaning turns into `_`.
IDENTIFIER_PUNCTUATION = "#$%&*)(+/!@~:}{|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text) -> Column:
    """Split on the single space U+0020, as Java's ``split(" ")`` does.

    Leading and inner empty strings are words, trailing ones are dropped,
    an all-space text has no word and an empty text has one empty word.
    Tabs and newlines stay inside words.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(text) -> Column:
    """Split on LF; a CR before it stays and a final LF leaves an empty line."""
    return F.split(_col(text), "\n", -1)


def split_sentences(text) -> Column:
    """Ordered sentences of a text.

    The text is cut at every LF and right after each `.`, `!` or `?` that is
    followed by whitespace; pieces are trimmed of whitespace and empty pieces
    dropped.
    """
    marked = F.regexp_replace(_col(text), r"([.!?])(?=[ \t\n\x0B\f\r])", "$1\n")
    pieces = F.split(marked, "\n", -1)
    trimmed = F.transform(pieces, lambda p: F.trim(p, F.lit(WHITESPACE)))
    return F.filter(trimmed, lambda p: p != "")


def sentence_pieces(text) -> Column:
    """The text cut at the places where :func:`split_sentences` cuts, nothing removed or trimmed."""
    return F.split(_col(text), r"(?<=\n)|(?<=[.!?])(?=[ \t\n\x0B\f\r])", -1)


def tokens(text) -> Column:
    """Word and punctuation tokens of a sentence, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def lexicon_words(text) -> Column:
    """Lower-cased runs of ASCII letters, `_` and `-` (the lookup vocabulary)."""
    runs = F.regexp_extract_all(_col(text), F.lit(LEXICON_WORD_PATTERN), 0)
    return F.transform(runs, lambda w: F.lower(w))


def ascii_letter_words(text) -> Column:
    """Lower-cased runs of ASCII letters only."""
    runs = F.regexp_extract_all(_col(text), F.lit(r"[A-Za-z]+"), 0)
    return F.transform(runs, lambda w: F.lower(w))


def base_name(path) -> Column:
    """Text after the last `/`."""
    return F.substring_index(_col(path), "/", -1)


def camel_case(phrase) -> Column:
    """Join a phrase into one identifier.

    A value without a space is unchanged.  Otherwise it is split on spaces,
    the first piece kept, every later piece longer than one character gets
    an upper-case first character, the pieces are concatenated and every `.`
    is deleted.  ``has a top score`` becomes ``hasaTopScore``.
    """
    p = _col(phrase)
    parts = F.split(p, " ", -1)
    cased = F.transform(
        parts,
        lambda w, i: F.when(
            (i > 0) & (F.length(w) > 1),
            F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)),
        ).otherwise(w),
    )
    joined = F.replace(F.array_join(cased, ""), F.lit("."), F.lit(""))
    return F.when(F.instr(p, " ") > 0, joined).otherwise(p)


def substitute_name(value, name, placeholder: str = "model") -> Column:
    """Replace each case-sensitive occurrence of the placeholder by ``name``."""
    return F.replace(_col(value), F.lit(placeholder), _col(name))


def strip_extension(value, extension: str = ".txt") -> Column:
    """Delete every literal occurrence of the extension."""
    return F.replace(_col(value), F.lit(extension), F.lit(""))


def sanitize_identifier(value) -> Column:
    """Turn each of ``# $ % & * ) ( + / ! @ ~ : } { |`` into ``_``."""
    return F.translate(_col(value), IDENTIFIER_PUNCTUATION, "_" * len(IDENTIFIER_PUNCTUATION))


def contains_any(value, needles) -> Column:
    """Case-sensitive substring test against several needles."""
    v = _col(value)
    cond = F.lit(False)
    for n in needles:
        cond = cond | v.contains(n)
    return cond


def characters(c) -> Column:
    """The code points of a string as an array."""
    return F.split(_col(c), "")


def substring_at(chars: Column, start: Column, length: Column) -> Column:
    """Characters of an array from ``start`` (from 1) as a string, without walking the text from its beginning."""
    return F.array_join(F.slice(chars, start, length), "")
