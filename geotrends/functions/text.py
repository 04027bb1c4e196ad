"""Text cleaning, tokenizing and token counting as native column expressions.

Whitespace follows Python's no-argument ``str.split``: the 29 characters
U+0009-000D, 001C-0020, 0085, 00A0, 1680, 2000-200A, 2028, 2029, 202F, 205F and 3000.
Java's ``\\s`` covers fewer, so the class is spelled out.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split() whitespace, as a Java regex character class.
WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A piece of cleaned text starts at the beginning of the text or after a space.
_PIECE_START = r"(?<![^ ])"

# Line breaks of a relayed text: CR LF, LF or CR.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """A regex that matches ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def full_text(truncated: Column | str = "truncated", text: Column | str = "text",
              extended: Column | str = "extended_tweet.full_text") -> Column:
    """The extended text when the status is truncated and has one, else the plain text."""
    ext = _col(extended)
    return F.when(_col(truncated) & ext.isNotNull(), ext).otherwise(_col(text))


def normalize_whitespace(c: Column | str) -> Column:
    """Lowercase, split on whitespace dropping empty pieces, and join with one space."""
    collapsed = F.regexp_replace(F.lower(_col(c)), WS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | \z", "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete every ``.`` and ``,``, also inside links and numbers."""
    return F.regexp_replace(_col(c), "[.,]", "")


def clean_text(c: Column | str) -> Column:
    """Normalized text with ``.`` and ``,`` deleted; null stays null.

    One regex pass does the trimming and the deletion, which gives the same result as
    trimming first, since neither a space nor a line break is a ``.`` or ``,``.
    """
    collapsed = F.regexp_replace(F.lower(_col(c)), WS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | \z|[.,]", "")


def whitespace_tokens(c: Column | str) -> Column:
    """Pieces of the text split on whitespace, empty pieces dropped, case kept."""
    return F.filter(F.split(_col(c), WS + "+"), lambda w: w != "")


def tokenize(c: Column | str, keep_empty: bool = False) -> Column:
    """Lowercase and split on every whitespace character.

    By default empty pieces are dropped. With ``keep_empty`` each whitespace character
    separates, so inner runs and leading blanks give empty tokens while trailing blanks
    do not, as with MLlib's ``Tokenizer``.
    """
    lowered = F.lower(_col(c))
    if not keep_empty:
        return F.filter(F.split(lowered, WS, -1), lambda w: w != "")
    return F.split(F.regexp_replace(lowered, WS + r"+\z", ""), WS, -1)


def cleaned_words(cleaned: Column | str) -> Column:
    """Words of already cleaned text (single spaces between pieces), empty pieces dropped."""
    return F.filter(F.split(_col(cleaned), " "), lambda w: w != "")


def count_prefixed(cleaned: Column | str, prefix: str) -> Column:
    """Number of pieces of cleaned text that start with ``prefix``; a bare prefix counts."""
    return F.regexp_count(_col(cleaned), F.lit(_PIECE_START + quote_regex(prefix)))


def count_hashtags(cleaned: Column | str) -> Column:
    """Number of pieces of cleaned text starting with ``#``, including a bare ``#``."""
    return count_prefixed(cleaned, "#")


def extract_prefixed(cleaned: Column | str, prefix: str) -> Column:
    """Pieces of cleaned text that start with ``prefix`` and are longer than it."""
    pattern = _PIECE_START + "(" + quote_regex(prefix) + "[^ ]+)"
    return F.regexp_extract_all(_col(cleaned), F.lit(pattern), 1)


def hashtags(cleaned: Column | str) -> Column:
    """Hashtags of cleaned text: pieces starting with ``#`` and longer than one character."""
    return extract_prefixed(cleaned, "#")


def mentions(cleaned: Column | str) -> Column:
    """Mentions of cleaned text: pieces starting with ``@`` and longer than one character."""
    return extract_prefixed(cleaned, "@")


def line_tokens(text: Column | str) -> Column:
    """Cut text at line breaks, then split each line on single spaces, keeping empty
    tokens and case. Splitting once on either separator gives the same tokens."""
    return F.split(_col(text), " |" + LINE_BREAK, -1)


def not_stop_word(word: Column | str, stop_words: list[str]) -> Column:
    """True when ``word`` equals no stop word (exact, case-sensitive comparison)."""
    if not stop_words:
        return F.lit(True)
    return ~_col(word).isin(stop_words)


# Longer lists of terms are looked up instead of searched for one by one.
SEARCHED_TERMS = 100


def contains_any(text: Column | str, terms: list[str]) -> Column:
    """True when some term is a literal substring of ``text``; false for null text.

    An empty term matches any non-null text. No terms match nothing. Thousands of terms are fine:
    of a long list, the terms of each length form a set, in which every piece of the text that
    is as long is looked up.
    """
    t = _col(text)
    distinct = sorted(set(terms))
    if not distinct:
        return F.lit(False)
    if "" in distinct:
        return t.isNotNull()
    if len(distinct) <= SEARCHED_TERMS:
        # One literal array instead of a chain of conditions, whose depth would follow the list.
        return F.coalesce(F.exists(F.array(*map(F.lit, distinct)), lambda term: F.contains(t, term)), F.lit(False))
    return F.coalesce(F.exists(F.array(*_looked_up(t, distinct, "exists")), lambda hit: hit), F.lit(False))


def _looked_up(text: Column, terms: list[str], function: str) -> list[Column]:
    """``exists`` or ``filter`` over the pieces of ``text`` that are terms, for each length of a term."""
    by_length: dict[int, list[str]] = {}
    for term in terms:
        by_length.setdefault(len(term), []).append(term)
    # The condition is SQL text, as thousands of single literals take long to make.
    return [F.call_function(function, _pieces(text, length), F.expr(f"piece -> piece in ({', '.join(map(_literal, same))})"))
            for length, same in sorted(by_length.items())]


def _pieces(text: Column, length: int) -> Column:
    """All parts of ``text`` with this many characters; a shorter text is its own only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - length + 1))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(length)))


def _literal(value: str) -> str:
    """``value`` as a SQL string literal."""
    # A dollar sign could begin a variable.
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def matching_terms(text: Column | str, terms: list[str]) -> Column:
    """The distinct terms that are substrings of ``text``, sorted by code point."""
    t = _col(text)
    distinct = sorted(set(terms))
    if not distinct:
        return F.array().cast("array<string>")
    if len(distinct) > SEARCHED_TERMS:
        empty = F.array(F.when(t.isNotNull() & F.lit("" in distinct), F.lit("")))
        found = F.flatten(F.array(*_looked_up(t, [term for term in distinct if term], "filter")))
        return F.array_sort(F.array_distinct(F.array_compact(F.concat(empty, F.coalesce(found, F.array().cast("array<string>"))))))
    return F.array_compact(F.array(*[F.when(t.contains(F.lit(term)), F.lit(term)) for term in distinct]))
