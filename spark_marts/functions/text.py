"""String helpers for campaign names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A country code embedded in a campaign name: an underscore, two upper-case
#: ASCII letters and an underscore, as in ``Grow_iOS_CA_All_Exact_CPT``.
COUNTRY_TOKEN = r"_([A-Z]{2})_"

#: The six underscore-separated parts of a conforming network 2 campaign name.
NAME_PARTS = ("prefix", "platform", "country_code", "audience", "match_type", "bid_type")


def country_from_name(name: Column | str, no_match: str | None = "") -> Column:
    """First ``_XX_`` code in a campaign name.

    Matching is case-sensitive and the name is not trimmed.  A name without a
    code gives ``no_match`` ('' by default); a null name gives null.
    """
    c = F.col(name) if isinstance(name, str) else name
    code = F.regexp_extract(c, COUNTRY_TOKEN, 1)
    if no_match == "":
        return code
    return F.when(code == "", F.lit(no_match)).otherwise(code)


def split_campaign_name(name: Column | str) -> Column:
    """The name split at every underscore, empty parts kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.split(c, "_", -1)


def is_upper_code(part: Column) -> Column:
    """True when ``part`` is exactly two upper-case ASCII letters."""
    return (F.length(part) == 2) & part.rlike("^[A-Z][A-Z]$")
