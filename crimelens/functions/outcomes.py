"""Arrest outcome labels derived from the resolution text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.presets import ARRESTED, NO_ARREST_RESOLUTIONS, NOT_ARRESTED


def is_arrested(resolution: str | Column = "resolution",
                negatives: Sequence[str] = NO_ARREST_RESOLUTIONS) -> Column:
    """True unless the resolution is exactly one of `negatives`; a null resolution is an arrest."""
    r = F.col(resolution) if isinstance(resolution, str) else resolution
    return F.coalesce(~r.isin(*negatives), F.lit(True))


def arrest_status(resolution: str | Column = "resolution",
                  negatives: Sequence[str] = NO_ARREST_RESOLUTIONS) -> Column:
    """ARRESTED or NOT ARRESTED; case and spaces count, null counts as ARRESTED."""
    return F.when(is_arrested(resolution, negatives), F.lit(ARRESTED)).otherwise(F.lit(NOT_ARRESTED))
