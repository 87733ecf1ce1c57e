"""Column expressions for the text side of the scorer.

Everything here is a built-in Spark expression, so it stays inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the scorer understands it: space, tab, carriage return, newline.
WHITESPACE = " \t\r\n"

# A sentence runs from its first non-blank character to a run of '.', '!' or
# '?', optional closing quotes or brackets, then white space or the end.
SENTENCE_PATTERN = r"(?s)[^ \t\r\n].*?(?:[.!?]+[\"')\]]*(?:[ \t\r\n]+|\z)|\z)"

# Treebank-like tokens: words (with inner apostrophes or hyphens), runs of
# '!'/'?', ellipses, or any single other visible character.
# Possessive repeats keep the regex engine from recursing on long chains.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+|[!?]+|\.{3,}|[^ \t\r\n]"

# Clitics split off the end of a word token, as treebank tokenizers do.
CLITICS = ["n't", "'s", "'m", "'d", "'re", "'ve", "'ll"]

_W = r"[\p{L}\p{N}]"
_CLITIC = "(?i:" + "|".join(CLITICS) + ")"
_WORD_END = rf"(?!{_W}|['-]{_W})"

# The token pattern with clitics and "cannot" split inside the regex, so that
# one regexp_extract_all gives the final tokens: "isn't" -> "is", "n't";
# "cannot" -> "can", "not"; "can't-stand" stays whole.
SCORER_TOKEN_PATTERN = "|".join([
    rf"(?<!{_W}|{_W}['-])(?i:can)(?=(?i:not){_WORD_END})",
    rf"{_W}[\p{{L}}\p{{N}}'-]*?(?<={_W})(?={_CLITIC}{_WORD_END})",
    rf"(?<={_W}){_CLITIC}{_WORD_END}",
    TOKEN_PATTERN,
])

# A letter that is not upper case (lower, title, modifier and other letters).
NON_UPPER_LETTER = r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]"

# The 27 single-character punctuation tokens the scorer drops
# ('!', '?' and quotes are kept).
PUNCTUATION_MARKS = [
    ",", ":", ";", "-", "_", "=", "^", "$", "%", "&", "/", "(", ")", "|", "£",
    "+", "<", ">", "#", "§", "[", "]", "{", "}", "°", "*", ".",
]

# Stand-in token for a masked emoticon: upper case, in no word list.
EMOTICON_PLACEHOLDER = "EMOTICON"


def strip_ws(c: Column) -> Column:
    """Trim spaces, tabs, carriage returns and newlines from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def has_content(c: Column) -> Column:
    """True when the string holds a character other than white space.

    Null for a null input, so use it inside ``coalesce`` where a boolean is
    required.
    """
    return c.rlike(r"[^ \t\r\n]")


def split_on_spaces(c: Column) -> Column:
    """Split on single spaces, dropping trailing empty pieces.

    A string without a space is its own single piece (even when empty); a
    string of spaces only gives no pieces.
    """
    return (
        F.when(c.rlike(r"^ +$"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(c, r" +$", ""), " "))
    )


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of one character in a string."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def is_upper_word(c: Column) -> Column:
    """True when no letter of the token is lower case; tokens without letters count."""
    return ~c.rlike(NON_UPPER_LETTER)


def word_tokens(piece: Column) -> Column:
    """Tokens of one space-free piece of text, clitics split.

    Inner marks that follow each other end a word. A space between them says
    so, which lets the pattern take a word as one flat run of characters.
    """
    apart = F.regexp_replace(piece, "(?<=['-])(?=['-])", " ")
    return F.regexp_extract_all(apart, F.lit(SCORER_TOKEN_PATTERN), 0)
