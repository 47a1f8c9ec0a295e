"""Column expressions for cleaning and tokenising text.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation on the JVM and works
unchanged on batch and streaming DataFrames; :func:`computed_once` applies
such columns to a DataFrame so that each is evaluated once per row.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading and trailing characters U+0000 to U+0020 (space, tab, CR and the
# other C0 controls): what the workforce and film jobs strip from text fields.
_CONTROL_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# White space that separates words: the characters Python's str.split()
# treats as white space, as Java regex class members.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_TOKEN = "[^" + WHITESPACE_CLASS + "]+"
_WHITESPACE_TRIM = r"\A[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"

# Characters that separate tokens in the clean word count: space, double quote,
# comma, parentheses, asterisk, carriage return and line feed.
CLEAN_SEPARATOR_TOKEN = r'[^ ",()*\r\n]+'
# A clean word: ASCII letters, ASCII digits and underscore only.
ASCII_WORD = r"[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Strip leading and trailing U+0000..U+0020; inner text is untouched.

    Spark's ``trim`` removes only spaces, so tabs and carriage returns padding a
    value would survive it.
    """
    return F.regexp_replace(_col(c), _CONTROL_TRIM, "")


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space (see ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(_col(c), _WHITESPACE_TRIM, "")


def whitespace_tokens(c: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), F.lit(0))


def clean_word_tokens(c: Column | str) -> Column:
    """Tokens between separators, keeping only those made of word characters.

    A token holding any other character is dropped whole rather than cut.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(CLEAN_SEPARATOR_TOKEN), F.lit(0))
    return F.filter(pieces, lambda t: t.rlike(r"\A" + ASCII_WORD + r"\z"))


def stream_word_tokens(c: Column | str) -> Column:
    """Tokens of a record value for the running word count.

    The value is lower-cased by Unicode rules and split on every run of
    characters other than ASCII letters, digits and underscore. As with a
    Java ``split("\\W+")``, an empty first token is kept when the value is
    empty, or when it starts with a separator and still holds a word. NULL
    values give no token.
    """
    low = F.lower(_col(c))
    runs = F.regexp_extract_all(low, F.lit(ASCII_WORD), F.lit(0))
    leading_empty = (low == F.lit("")) | (
        low.rlike(r"\A[^A-Za-z0-9_]") & (F.size(runs) > 0)
    )
    return (
        F.when(low.isNull(), F.array().cast("array<string>"))
        .when(leading_empty, F.concat(F.array(F.lit("")), runs))
        .otherwise(runs)
    )


def genre_tokens(c: Column | str) -> Column:
    """Split a pipe-separated list, drop empty pieces, then trim each piece.

    A piece made only of spaces survives as ''. ``split`` takes a regex, so the
    pipe is written as a character class.
    """
    pieces = F.filter(F.split(_col(c), "[|]"), lambda p: p != F.lit(""))
    return F.transform(pieces, trim_controls)


def last_group(c: Column | str, pattern: str) -> Column:
    """Capture group 1 of the last place ``pattern`` matches, NULL if none.

    A leading greedy ``.*`` (dot matching line breaks too) makes the regex
    engine settle on the last match; ``regexp_extract`` returns '' for no match,
    which becomes NULL here.
    """
    return F.nullif(F.regexp_extract(_col(c), "(?s).*" + pattern, 1), F.lit(""))


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """All Unicode decimal digits and their ASCII equivalents, built by rule."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def parse_integer(c: Column | str) -> Column:
    """Text to BIGINT: optional sign and decimal digits of any script.

    Surrounding white space is ignored; anything else, or a value outside the
    64-bit range, gives NULL.
    """
    s = trim_whitespace(c)
    src, dst = decimal_digit_table()
    ascii_digits = F.translate(s, src, dst)
    return F.when(s.rlike(r"\A[+-]?\p{Nd}+\z"), ascii_digits.try_cast("bigint"))


def parse_number(c: Column | str, type_name: str) -> Column:
    """Text to a numeric type after removing surrounding white space.

    Malformed or out-of-range text gives NULL instead of failing the job.
    """
    return trim_whitespace(c).try_cast(type_name)


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-m-d`` text (one- or two-digit month and day) to DATE.

    Surrounding spaces and controls are ignored. Any other shape, and
    impossible dates such as 2024-02-30, give NULL; Spark's own cast would also
    accept forms like '2024' or '2024-05-01T10:00'.
    """
    s = trim_controls(c)
    return F.when(
        s.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), s.try_cast("date")
    )


def computed_once(df: DataFrame, columns: dict[str, Column], keep: Iterable[str] = ()) -> DataFrame:
    """``df``'s ``keep`` columns plus ``columns``, each evaluated once per row.

    A filter on a computed column is normally pushed below the projection
    that computes it, with the column's expression copied into the filter,
    so a costly expression (a JSON parse, a regex) runs once for the filter
    and again for the output, and once more for every other reference.
    Emitting the computed values through ``inline`` (a generator, which a
    filter on its output cannot pass) keeps later filters above them.

    Every column in ``columns`` is then computed even if a later step drops
    it, so column pruning stops here: use it where the computed columns come
    from the same few input columns (one raw text line), not to wrap
    independent columns of a wide table.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(values)))
