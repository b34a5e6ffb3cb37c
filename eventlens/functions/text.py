"""Readable text for durations and histogram bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of a period text, largest first: a year is 365 days and a month 30 days.
PERIOD_UNITS = (
    ("y", 365 * 86400),
    ("m", 30 * 86400),
    ("d", 86400),
    ("h", 3600),
    ("min", 60),
    ("sec", 1),
)


def period_text(seconds: Column | str, zero_text: str = "0 sec") -> Column:
    """Two largest non-zero units of a duration, e.g. 7209 -> ``2 h, 9 sec``.

    The duration is cut to whole seconds first.  Units may be skipped
    (``2 h, 9 sec``); a zero duration gives ``zero_text`` and null gives null.
    """
    s = (F.col(seconds) if isinstance(seconds, str) else seconds).cast("long")
    parts = []
    rest = s
    for name, size in PERIOD_UNITS:
        parts.append(F.struct((rest / F.lit(size)).cast("long").alias("n"), F.lit(name).alias("u")))
        rest = rest % F.lit(size)
    non_zero = F.filter(F.array(*parts), lambda p: p["n"] != 0)
    words = F.transform(F.slice(non_zero, 1, 2),
                        lambda p: F.concat(p["n"].cast("string"), F.lit(" "), p["u"]))
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .when(s == 0, F.lit(zero_text)) \
        .otherwise(F.array_join(words, ", "))


def range_label(lower: Column, upper: Column) -> Column:
    """Bin label ``text(lower) - text(upper)``, e.g. ``1 h - 1 d``."""
    return F.concat(period_text(lower), F.lit(" - "), period_text(upper))
