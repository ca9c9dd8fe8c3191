"""Publication-time parsing for the three feed formats.

Each format is recognised by a strict pattern first, then parsed with a
``try_`` function, so junk, empty text and impossible dates give null under
ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601: date, 'T', time, optional fraction, optional Z or +hh:mm offset.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
# Compact UTC form used by one feed: 20260815T113000Z.
COMPACT_PATTERN = r"^\d{8}T\d{6}Z$"
# RFC-822 as sent by RSS: 'Sat, 05 Sep 2026 19:08:30 GMT' or a +hhmm offset.
RFC822_PATTERN = r"^[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UT|UTC|Z|[+-]\d{4})$"


def _iso(text: Column) -> Column:
    return F.try_to_timestamp(text)


def _compact(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss'Z'"))


def _rfc822(text: Column) -> Column:
    body = F.regexp_extract(text, r"^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) ", 1)
    local = F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss"))
    zone = F.regexp_extract(text, r" ([+-]\d{4})$", 1)
    offset_s = F.when(zone == "", F.lit(0)).otherwise(
        (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 4, 2).cast("int") * 60)
        * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
    return F.timestamp_seconds(F.unix_micros(local) / F.lit(1_000_000) - offset_s)


def publication_format(col: Column | str) -> Column:
    """'iso', 'compact', 'rfc822' or null for the text's format (before date validity)."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(text.rlike(ISO_PATTERN), F.lit("iso"))
            .when(text.rlike(COMPACT_PATTERN), F.lit("compact"))
            .when(text.rlike(RFC822_PATTERN), F.lit("rfc822")))


def parse_publication_time(col: Column | str) -> Column:
    """UTC timestamp of a publication text; null for null, empty or unrecognised text."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(text.rlike(ISO_PATTERN), _iso(text))
            .when(text.rlike(COMPACT_PATTERN), _compact(text))
            .when(text.rlike(RFC822_PATTERN), _rfc822(text)))


def utc_iso_text(ts: Column) -> Column:
    """Timestamp as UTC text yyyy-MM-ddTHH:mm:ssZ (the bronze article time format)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
