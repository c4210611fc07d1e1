"""Splitting text into words the way the word count does.

A word boundary is any run of ASCII white space: space, tab, line feed,
carriage return, form feed and vertical tab. The pieces between runs are the
words, including an empty piece before a leading run and after a trailing
one, so an empty line is one empty word. Nothing is trimmed, lower-cased or
normalised; other white space (such as a no-break space) belongs to a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of ASCII white space: space, tab, LF, CR, form feed, vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def split_words(c: Column) -> Column:
    """Array of the words of text ``c``, empty edge pieces kept."""
    return F.split(c, WHITESPACE_RUN, -1)
