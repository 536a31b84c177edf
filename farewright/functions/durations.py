"""Parse ISO 8601 travel durations such as ``PT5H20M`` or ``P1DT2H``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported duration format: P[nD][T[nH][nM]], anchored at the start of the string.
DURATION_PREFIX = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?"

# Minutes per unit, in capture group order: days, hours, minutes.
MINUTES_PER_UNIT = (1440, 60, 1)


def is_duration(name: str) -> Column:
    """Return true if the string starts with an uppercase ``P``; never null."""
    return F.col(name).isNotNull() & F.col(name).startswith("P")


def is_full_duration_match(name: str) -> Column:
    """Return true if the entire string matches the supported format; never null."""
    return F.col(name).isNotNull() & F.col(name).rlike(DURATION_PREFIX + r"\z")


def _parse_general_duration(name: str) -> Column:
    total = F.lit(0.0)
    for group, minutes in enumerate(MINUTES_PER_UNIT, start=1):
        digits = F.concat(F.lit("0"), F.regexp_extract(name, DURATION_PREFIX, group))
        total += digits.cast("double") * minutes
    return total


def _parse_hours_and_minutes(name: str) -> Column:
    """Parse the common ``PTnHnM`` format with substrings, much faster than regex extraction."""
    hours = F.substring(F.substring_index(name, "H", 1), 3, 6).cast("int")
    minutes = F.substring_index(F.substring_index(name, "M", 1), "H", -1).cast("int")
    return F.when(F.col(name).rlike("^PT[0-9]{1,6}H[0-9]{1,6}M"), hours * 60 + minutes)


def parse_duration_minutes(
    name: str, *, strict: bool = False, fail: bool = False
) -> Column:
    """Parse a duration into total minutes, as a double.

    Missing components default to zero, and no component is range-checked. Text after the supported
    prefix is ignored (``PT1H30M45S`` is 90, ``P2W`` is 0) unless ``strict`` is set. Unparseable
    values return null, or raise an error if ``fail`` is set.
    """
    total = F.coalesce(_parse_hours_and_minutes(name), _parse_general_duration(name))
    parsed = F.when(
        is_full_duration_match(name) if strict else is_duration(name), total
    )
    if not fail:
        return parsed
    raw_value = F.coalesce(F.col(name), F.lit("null"))
    return parsed.otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not a duration: "), raw_value))
    )
