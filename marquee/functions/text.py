"""Word splitting and overlapping word chunks, as Spark Column expressions.

Words are maximal runs of characters that are neither Unicode White_Space
(space, tab, line breaks, no-break, em and ideographic spaces and the rest)
nor the information separators U+001C-U+001F.  Java's ``\\s`` only covers
White_Space under the Unicode character-class flag ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"

# Chunks hold up to CHUNK_SIZE words and start every CHUNK_SIZE - CHUNK_OVERLAP words.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50


def words(text: Column | str) -> Column:
    """Array of the words of ``text``; empty for blank text, NULL for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_chunks(word_array: Column, size: int = CHUNK_SIZE,
                overlap: int = CHUNK_OVERLAP) -> Column:
    """Array of word arrays: chunk ``i`` holds words ``i*step`` up to ``i*step+size-1``.

    There are ``ceil(n / step)`` chunks for ``n`` words (none for zero), so
    the last chunk may lie wholly inside the previous one's overlap.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below the chunk size")
    step = size - overlap
    n = F.size(word_array)
    count = F.ceil(n / F.lit(step)).cast("int")
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.slice(word_array, i * step + 1, F.lit(size))))


def chunk_count(word_array: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    return F.ceil(F.size(word_array) / F.lit(size - overlap)).cast("int")
