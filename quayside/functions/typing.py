"""Safe typing of raw feed text.

Raw feeds keep every field as the text received. Staging types it with these expressions;
none of them raises: a value that does not have the expected shape becomes NULL. All are
built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ISO date-time: 'T' or space, optional fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIRST_DATE_IN_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Boolean spellings, compared case-insensitively after trimming.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces; an empty result becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def parse_money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text rounded half up to ``decimal(precision, scale)``.

    Thousands separators, words and values too large for the type give NULL.
    """
    text = clean_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(c: str | Column) -> Column:
    """Plain decimal text rounded half up to a whole number (``2.5`` gives 3) as bigint."""
    text = clean_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_bool(c: str | Column) -> Column:
    """Boolean from the accepted spellings, ignoring case; anything else is NULL."""
    word = F.lower(clean_text(c))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def parse_utc_time(c: str | Column) -> Column:
    """ISO date-time text as a UTC wall-clock ``timestamp_ntz``.

    An offset converts the time to UTC; no offset means UTC already. Impossible dates and
    any other shape give NULL. The session time zone must be UTC (see ``quayside.session``).
    """
    text = clean_text(c)
    instant = text.try_cast("timestamp")
    return F.when(text.rlike(ISO_DATE_TIME), instant.cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text that is a real calendar date, else NULL."""
    text = clean_text(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def delivery_date_from_name(c: str | Column = "_source_file_name") -> Column:
    """The first ``yyyy-MM-dd`` in a file name as a date; NULL if absent or not a real date."""
    found = F.regexp_extract(_col(c), FIRST_DATE_IN_TEXT, 0)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def record_hash(*cols: str | Column) -> Column:
    """MD5 of the columns as text, each behind its length; NULL is a mark without a length.

    So two rows hash the same text exactly when all the columns are equal, NULL equal to NULL.
    """
    texts = [_col(c).cast("string") for c in cols]
    return F.md5(F.concat(*[
        F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]))
