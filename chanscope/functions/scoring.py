"""Collection priority of a channel; lower values are collected sooner.

::

    weight   = 1e-3 for the project languages, else 1 (unknown or null too)
    degree   = forwarding + recommending + linking in-degree
    lifespan = max(age in seconds / 86400, 1) days, 1 when the creation date is unknown
    rate     = messages / lifespan
    priority = weight * ((1 + distance) / (2 + distance + degree))
                      * (1000 / (1000 + participants))
                      * (acty_slope / (acty_slope + rate))

Null counts and distance count as 0.  The value is computed in doubles in that
order and rounded to nine decimals as ``floor(x * 1e9 + 0.5) / 1e9``, so it fits
``DECIMAL(10,9)``.  Each factor lies between 0 and 1, and so does their product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight project languages (ISO 639-1 codes, upper case).
PROJECT_LANGUAGES = ["EN", "FR", "ES", "DE", "EL", "IT", "PL", "RO"]

PRIORITY_TYPE = "decimal(10,9)"


def language_weight(language_code: Column, project_weight: float = 1e-3) -> Column:
    return F.when(language_code.isin(PROJECT_LANGUAGES), F.lit(project_weight)).otherwise(F.lit(1.0))


def priority(
    language_code: Column,
    nr_messages: Column,
    nr_participants: Column,
    created_at: Column,
    distance: Column,
    nr_forwarding: Column,
    nr_recommending: Column,
    nr_linking: Column,
    now: Column,
    acty_slope: float = 5.0,
) -> Column:
    def zero(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    d = zero(distance)
    degree = zero(nr_forwarding) + zero(nr_recommending) + zero(nr_linking)
    age_seconds = (F.unix_micros(now) - F.unix_micros(created_at)).cast("double") / 1e6
    lifespan = F.coalesce(F.greatest(age_seconds / 86400.0, F.lit(1.0)), F.lit(1.0))
    rate = zero(nr_messages) / lifespan
    x = (
        language_weight(language_code)
        * ((F.lit(1.0) + d) / (F.lit(2.0) + d + degree))
        * (F.lit(1000.0) / (F.lit(1000.0) + zero(nr_participants)))
        * (F.lit(acty_slope) / (F.lit(acty_slope) + rate))
    )
    return (F.floor(x * 1e9 + 0.5) / 1e9).cast(PRIORITY_TYPE)
