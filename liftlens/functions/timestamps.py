"""Parsing of the exports' text timestamps into whole epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parsed_datetime(ts: Column) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text as a date-time without a time zone, or NULL for any other text."""
    return F.when(ts.rlike(_FORMAT), ts.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column, on_error: str = "fail") -> Column:
    """Whole UTC epoch seconds of a ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text; a fraction of a second is dropped.

    The arithmetic runs on the wall-clock fields, so the result does not depend on the session time zone.
    ``on_error='fail'`` stops the job on text that does not parse; ``'null'`` returns NULL instead.
    """
    parsed = parsed_datetime(ts)
    seconds = (
        F.unix_date(parsed.cast("date")).cast("long") * F.lit(86400)
        + F.hour(parsed).cast("long") * F.lit(3600)
        + F.minute(parsed).cast("long") * F.lit(60)
        + F.second(parsed).cast("long")
    )
    if on_error == "null":
        return seconds
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    return F.when(ts.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable ts: "), ts))).otherwise(
        seconds
    )


def utc_date(epoch: Column) -> Column:
    """The UTC calendar date of whole epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))
