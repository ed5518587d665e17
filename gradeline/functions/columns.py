"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder date of an establishment that has not been inspected yet.
PLACEHOLDER_DATE = "01/01/1900"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_CODE_TEXT = r"^[0-9]{2}[A-Z]\z"

# One CSV field after a separator: plain characters, or a double-quoted
# stretch that may hold commas; a quote left open runs to the end of the line.
# Possessive repeats keep the matcher from going one level deeper per character.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_flag(c: str | Column, critical_value: str = "Y") -> Column:
    """1 when the flag is exactly the critical value (case-sensitive, untrimmed), else 0."""
    return F.when(col(c) == F.lit(critical_value), F.lit(1)).otherwise(F.lit(0))


def encode_flag_keep_null(c: str | Column, critical_value: str = "Y") -> Column:
    """As :func:`encode_flag`, but a null flag stays null."""
    return F.when(col(c).isNull(), F.lit(None).cast("int")).otherwise(encode_flag(c, critical_value))



def inspection_day(c: str | Column) -> Column:
    """The date of an ``MM/dd/yyyy`` text, or null for anything that is not a
    real calendar date in that form, and for the not-yet-inspected placeholder."""
    c = col(c)
    parsed = F.try_to_date(c, "MM/dd/yyyy")
    return F.when(c.rlike(_DATE_TEXT) & (c != F.lit(PLACEHOLDER_DATE)), parsed)


def is_real_date_text(c: str | Column) -> Column:
    """True when the text is a real calendar date written ``MM/dd/yyyy``."""
    c = col(c)
    return c.rlike(_DATE_TEXT) & F.try_to_date(c, "MM/dd/yyyy").isNotNull()


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def is_code_text(c: str | Column) -> Column:
    """Two ASCII digits followed by one capital letter A-Z."""
    return col(c).rlike(_CODE_TEXT)


def integer_text(c: str | Column) -> Column:
    """The integer value of a text made only of an optional sign and digits, else null."""
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def decimal_text(c: str | Column) -> Column:
    """The float value of a decimal text (sign, digits, optional fraction), else null."""
    c = col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("float"))


def csv_fields(line: str | Column) -> Column:
    """Split a CSV line at the commas that lie outside double quotes.

    Returns the raw fields; a line with no comma gives one field and an empty
    line one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(_CSV_FIELD), 1)


def clean_field(raw: Column) -> Column:
    """Trim spaces around a field, then remove its opening double quote and,
    if present, its closing one. An empty result is null."""
    return F.nullif(F.regexp_replace(F.trim(raw), r'^"(.*?)"?$', "$1"), F.lit(""))


def csv_field(fields: Column, position: int) -> Column:
    """The cleaned field at a 1-based position, or null when the line is shorter."""
    return clean_field(F.try_element_at(fields, F.lit(position)))


def shortest_number_text(c: str | Column) -> Column:
    """A float written in shortest decimal form without a trailing ``.0``
    (12.0 as ``12``, 12.5 as ``12.5``)."""
    c = col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))


def hash_bucket(parts: list[Column], salt: str, buckets: int = 10000) -> Column:
    """A stable bucket: the first 8 hex digits of the MD5 of
    ``salt|part1|part2|...`` read as an unsigned number, modulo ``buckets``."""
    text = F.concat_ws("|", F.lit(salt), *parts)
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def log_loss_term(p_true: Column, eps: float = 1e-15) -> Column:
    """One row's log loss: ``-ln(max(p, eps))`` for the probability given to the true label."""
    return -F.log(F.greatest(p_true.cast("double"), F.lit(eps)))


def code_array(codes: str | Column) -> Column:
    """Distinct violation codes of a comma-joined text: split at ',', trimmed,
    empty pieces ignored, case kept."""
    pieces = F.transform(F.split(col(codes), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))
