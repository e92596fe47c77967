"""Column expressions that turn raw text into typed fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation and works the same with ANSI mode on or off
(``try_cast`` / ``try_to_timestamp`` instead of casts that raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer and nothing else.  Unlike $, \z does
# not match before a final line break.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"

# Runs of spaces or tabs separate adjacency tokens.
ADJACENCY_SEPARATOR = r"[ \t]+"

# White space trimmed from rating lines and their fields.
RATING_SPACE = r"[ \t\r]"

# One Common Log Format line, optionally followed by the combined format's
# referrer and agent: host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm]
# "request" status size [anything].  Groups: 1 host, 2 timestamp with its
# offset, 3 offset, 4 request, 5 status, 6 size.
ACCESS_LOG_PATTERN = (
    r"(?s)^(\S+) \S+ \S+ "
    r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} ([+-]?[0-9]{4}))\] "
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)(?: .*)?\z'
)

# Layout of the logged time once the offset carries an explicit sign.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def integer_or_null(token: Column, kind: str = "bigint") -> Column:
    """The token as an integer when it is one and fits the type, else NULL."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast(kind))


def strip_ends(text: Column, space: str) -> Column:
    """Remove the characters of the class ``space`` at both ends of ``text``."""
    return F.regexp_replace(text, rf"^{space}+|{space}+\z", "")


def log_event_time(timestamp: Column) -> Column:
    """Instant of a logged ``dd/Mon/yyyy:HH:mm:ss +hhmm`` text.

    The wall time is read at its own offset; an unsigned offset counts as
    positive.  Impossible dates give NULL.
    """
    signed = F.regexp_replace(timestamp, r" ([0-9]{4})$", " +$1")
    return F.try_to_timestamp(signed, F.lit(LOG_TIME_FORMAT))


def md5_number(key: Column, salt: str) -> Column:
    """The first eight hex digits of the md5 of ``salt`` followed by the key, as
    an unsigned integer.  It depends only on the key, never on row order or
    partitioning."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_percent_bucket(key: Column, salt: str) -> Column:
    """A stable bucket in 0..99: ``md5_number`` modulo 100."""
    return F.pmod(md5_number(key, salt), F.lit(100))
