"""Binning of numeric columns into numbered bands, including the operator's four age bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower bounds of bands 2, 3 and 4. The bands are: up to 25, 26-40, 41-65, 66 and over.
AGE_BAND_BOUNDARIES = (26, 41, 66)
# Plausible age range for a contract holder, inclusive.
ADULT_AGE_RANGE = (18, 120)


def assign_band(
    value: Column, boundaries: Sequence[float], null_band: int | None = None
) -> Column:
    """Return the 1-based band number. ``boundaries`` are the ascending, inclusive lower bounds of bands 2 and up.

    Nulls are assigned to ``null_band`` if given, otherwise to the last band.
    """
    band_cases = [
        F.when(value < boundary, band)
        for band, boundary in enumerate(boundaries, start=1)
    ]
    band = F.coalesce(*band_cases, F.lit(len(boundaries) + 1))
    return (
        band if null_band is None else F.when(value.isNull(), null_band).otherwise(band)
    )


def with_age_band(
    clients: DataFrame, boundaries: Sequence[int] = AGE_BAND_BOUNDARIES
) -> DataFrame:
    """Add the age band column ``grupo_edad``, derived from ``edad``."""
    return clients.withColumn("grupo_edad", assign_band(F.col("edad"), boundaries))


def is_adult_age(age: Column) -> Column:
    """Return whether the age is in the plausible range for a contract holder."""
    return age.between(*ADULT_AGE_RANGE)
