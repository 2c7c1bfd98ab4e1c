"""Column expressions for processing review text.

Whitespace means the six ASCII characters space, tab, LF, VT, FF and CR. Other spaces, such as the
no-break space, are treated as ordinary characters.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` would depend on each executor's JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def tokens(text: Column) -> Column:
    """Lowercase text and split it on each whitespace character, matching MLlib's ``Tokenizer``.

    Punctuation stays attached. Leading and interior empty tokens are kept and trailing ones are dropped.
    An empty string yields one empty token, and whitespace-only text yields none.
    """
    # Splitting on a literal space avoids compiling a regex per row in the JVM; few texts have other whitespace.
    normalized = when(text.rlike(r"\A[^\t-\r]*+\z"), text).otherwise(
        regexp_replace(text, r"[\t-\r]", " ")
    )
    token_array = split(rtrim(lower_case(normalized)), " ")
    return when(text.rlike(r"\A\s++\z"), array().cast("array<string>")).otherwise(
        token_array
    )


def bare_words(text: Column) -> Column:
    """Extract lowercase words without surrounding punctuation, normalizing inner apostrophes to ASCII."""
    normalized = replace(lower_case(text), lit("’"), lit("'"))
    return regexp_extract_all(
        regexp_replace(normalized, r"<br ?/?>", " "), lit(r"\p{L}++(?:'\p{L}++)?"), 0
    )


def word_count(text: Column) -> Column:
    """Return the number of whitespace runs plus one, so empty text gives 1 and ``" a b "`` gives 4."""
    return array_size(split(text, r"\s+"))


def extract_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return all case-insensitive matches of ``keywords`` not adjacent to an ASCII letter, lowercased."""
    alternation = "|".join(re.escape(keyword) for keyword in keywords)
    matches = regexp_extract_all(
        text, lit(f"(?<![A-Za-z])(?i:{alternation})(?![A-Za-z])"), 0
    )
    return transform(matches, lower_case)
