"""Text expressions: tokens, split words, chunks and UTF-16 length.

Two tokenizer dialects are supported, matching the two usual ways JVM word
counts split text:

* ``tokens``: maximal runs of characters other than space, tab, line feed,
  carriage return and form feed (the classic Java ``StringTokenizer`` set).
  Vertical tab, no-break and other Unicode spaces belong to tokens.
* ``split_words``: Java ``String.split("\\s+")``. White space is space, tab,
  line feed, vertical tab, form feed and carriage return. An empty line gives
  one empty word, leading white space gives an empty first word, and trailing
  white space or a white-space-only line gives nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens in the default dialect (Java regex class).
TOKEN_SEPARATORS = " \\t\\n\\r\\f"
TOKEN_PATTERN = f"[^{TOKEN_SEPARATORS}]+"

# White space of the split dialect: Java's \s, spelled out.
SPLIT_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"
SPLIT_WORD_CHAR = "[^ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def split_words(text) -> Column:
    """Array of words as Java ``line.split("\\s+")`` returns them."""
    t = _col(text)
    parts = F.split(t, SPLIT_WHITESPACE, -1)
    has_word = t.rlike(SPLIT_WORD_CHAR)
    kept = F.filter(parts, lambda x, i: (x != F.lit("")) | ((i == 0) & has_word))
    return F.when(t == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def chunk_pattern(every: int) -> str:
    """Regex whose successive matches are the chunks of a text.

    A chunk ends right after its ``every``-th U+0020 space; runs of spaces
    count each space. The text after the last full chunk is a final, shorter
    chunk. Newlines and other characters are ordinary.
    """
    if every < 1:
        raise ValueError("every must be at least 1")
    return f"(?s)(?:[^ ]*+ ){{{every}}}|.+"


def chunks(text, every: int = 40) -> Column:
    """Array of the chunks of ``text``; joined they give ``text`` exactly."""
    return F.regexp_extract_all(_col(text), F.lit(chunk_pattern(every)), 0)


def utf16_length(text) -> Column:
    """Length in UTF-16 code units (Java ``String.length``), as a double.

    A character outside the Basic Multilingual Plane counts 2; a decomposed
    accent counts its combining mark. Null text gives null.
    """
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / F.lit(2)).cast("double")
