"""Tokenizing and e-mail validation as Spark column expressions."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address token, as the validating tokenizer accepts it:
#   ^\w+([-+.]\w+)*@\w+([-.]\w+)*\.\w+([-.]\w+)*$   with ASCII \w, whole token.
# The nested repetition of that form recurses per character in java.util.regex
# and overflows the stack on very long tokens, so the same language is written
# flat: word characters separated by single [-+.] (local part) or [-.] (domain,
# at least one '.'), no two separators or '@' adjacent, first and last
# characters word characters, and \z so no trailing line break is accepted.
EMAIL_PATTERN = r"\A(?![-+.])(?!.*[-+.@][-+.@])[\w+.-]+@[\w-]+\.[\w.-]*\w\z"


def split_tokens(line: Column) -> Column:
    """Pieces of ``line`` between single spaces, as an array.

    Leading and inner empty pieces are kept and trailing empty pieces dropped;
    an empty line gives one empty token and a line of spaces gives none. Only
    U+0020 separates: tabs and carriage returns stay inside tokens. A null line
    gives a null array, which explodes to no rows.
    """
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def is_email(token: Column) -> Column:
    """True when the whole token is a syntactically valid e-mail address."""
    return token.rlike(EMAIL_PATTERN)


def count_emails(tokens: Column, line: Column) -> Column:
    """Number of valid e-mail tokens in an array; lines without '@' skip the regex."""
    return F.when(F.instr(line, "@") > 0,
                  F.size(F.filter(tokens, is_email))).otherwise(F.lit(0))


@lru_cache(maxsize=1)
def _word_pattern() -> re.Pattern:
    """Longest runs of letters, marks and decimal digits (Unicode categories L, M and Nd)."""
    inside = (code for code in range(sys.maxunicode + 1)
              if (kind := unicodedata.category(chr(code)))[0] in "LM" or kind == "Nd")
    runs = [[code for _, code in run] for _, run in groupby(enumerate(inside), lambda pair: pair[1] - pair[0])]
    return re.compile("[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]+")


def plain_words(line: str) -> Iterator[tuple[str, int]]:
    """Words of a line whatever their case and the punctuation around them, each with weight 1.

    Compatibility forms and case are folded first, so ``ﬁne`` is ``fine`` and ``Straße`` is ``strasse``.
    """
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", line).casefold())
    return ((word, 1) for word in _word_pattern().findall(folded))
