"""Column expressions used across the library; all run inside the JVM."""

from larder.functions.numbers import nan_text, numeric_value, reads_as_number
from larder.functions.text import WHITESPACE_RUN, split_words
from larder.functions.codes import code_status, trimmed_code

__all__ = [
    "nan_text",
    "numeric_value",
    "reads_as_number",
    "WHITESPACE_RUN",
    "split_words",
    "code_status",
    "trimmed_code",
]
