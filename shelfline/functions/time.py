"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import col_of

# Vendor change times: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ', both UTC.
_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_Z_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def parse_utc_text(c: Column | str) -> Column:
    """Read a UTC change time in either accepted form; other text gives null."""
    t = col_of(c)
    base = F.when(t.rlike(_SPACE_FORM), t).when(t.rlike(_ISO_Z_FORM), F.replace(F.replace(t, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit("")))
    return F.try_to_timestamp(F.concat(base, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
