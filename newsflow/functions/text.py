"""Column expressions over article text.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
codegen on the executors and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 181 English stop words of the classifier's saved stop-word stage, in the
# order stored there.  They are matched against whole tokens, ignoring case.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
]

# The six single characters a token boundary may be: space, tab, newline,
# vertical tab, form feed and carriage return (Java's \s).
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A heading is the leading phrase of a text: one letter, number or underscore,
# then letters, numbers, underscores, spaces, apostrophes, $, + and ?.
HEADING_PATTERN = "([\\p{L}\\p{N}_][\\p{L}\\p{N}_ '$+?]*)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Lower-case and split at every single whitespace character.

    Each separator counts alone, so a run of two yields an empty token between
    them.  Leading and inner empty tokens stay, trailing ones are dropped (the
    semantics of MLlib's ``Tokenizer``): the empty string gives ``[""]`` and text
    made only of whitespace gives ``[]``.  Null stays null.
    """
    lowered = F.lower(col_of(text))
    # Dropping trailing separators first leaves no trailing empty tokens to remove.
    trimmed = F.regexp_replace(lowered, WHITESPACE_CLASS + "+\\z", "")
    only_whitespace = (trimmed == "") & (lowered != "")
    return F.when(only_whitespace, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_CLASS, -1)
    )


def _lowered(stop_words: list[str] | None) -> list[str]:
    return [w.lower() for w in (STOP_WORDS if stop_words is None else stop_words)]


def is_stop_word(token: str | Column, stop_words: list[str] | None = None) -> Column:
    """Whether a single token is a stop word, ignoring case (a hash-set lookup)."""
    return F.lower(col_of(token)).isin(_lowered(stop_words))


def drop_stop_words(words: str | Column, stop_words: list[str] | None = None) -> Column:
    """Remove whole tokens equal, ignoring case, to a stop word; order is kept."""
    stop = F.array(*[F.lit(w) for w in _lowered(stop_words)]).cast("array<string>")
    return F.filter(col_of(words), lambda t: ~F.array_contains(stop, F.lower(t)))


def compose_text(headline: str | Column, body: str | Column, sep: str = " ") -> Column:
    """Headline, separator, body; a null part is left out with its separator."""
    return F.concat_ws(sep, col_of(headline), col_of(body))


def strip_non_ascii(text: str | Column) -> Column:
    """Delete every character above U+007F, without transliteration."""
    return F.regexp_replace(col_of(text), "[^\\x00-\\x7F]", "")


def heading(text: str | Column) -> Column:
    """Leading phrase of the text with trailing spaces removed, or ``NA``."""
    found = F.rtrim(F.regexp_extract(col_of(text), HEADING_PATTERN, 1))
    return F.coalesce(F.nullif(found, F.lit("")), F.lit("NA"))


def normalise(text: str | Column) -> Column:
    """Lower-case, collapse whitespace runs to one space, trim the ends."""
    return F.trim(F.regexp_replace(F.lower(col_of(text)), WHITESPACE_CLASS + "+", " "))


def cut(text: str | Column, width: int) -> Column:
    """First ``width`` characters (code points); null stays null."""
    return F.substring(col_of(text), 1, width)
