"""Filter predicates and metric expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.functions.times import floor_div
from dockcast.schemas import BIKES, COMMUNE, DOCKS

# The feed's boolean flag values, and the sky conditions classified as wet.
YES, NO = "OUI", "NON"
WET_CONDITIONS = ("rain", "snow")

# Default bin widths in degrees Celsius, km/h and percent.
BIN_WIDTHS = {"temperature": 5, "wind": 10, "humidity": 10}


def in_municipality(name: str) -> Column:
    """Match the municipality exactly, without normalising case, whitespace or Unicode form."""
    return F.col(COMMUNE) == name


def is_installed() -> Column:
    """Return whether the feed reports the station as installed."""
    return F.col("is_installed") == YES


def has_plausible_bikes() -> Column:
    """Return whether the bike count is between zero and the station's capacity, inclusive."""
    return F.col(BIKES).between(0, F.col("capacity"))


def occupancy() -> Column:
    """Return bikes divided by capacity, or null if capacity is zero or the count is out of range."""
    return F.when(has_plausible_bikes(), F.try_divide(BIKES, "capacity"))


def station_state() -> Column:
    """Classify a station as ``empty`` (no bikes), ``full`` (no free docks) or ``ok``, in that order."""
    return (
        F.when(F.col(BIKES) == 0, "empty")
        .when(F.col(DOCKS) == 0, "full")
        .otherwise("ok")
    )


def sky_condition() -> Column:
    """Return the trimmed, lowercase sky condition, or ``unknown`` if it is null or blank."""
    sky = F.lower(F.trim("sky"))
    return F.when(sky != "", sky).otherwise("unknown")


def is_wet() -> Column:
    """Return whether the sky condition is rain or snow. Unknown conditions count as dry."""
    return sky_condition().isin(*WET_CONDITIONS)


def bin_start(factor: str, width: int) -> Column:
    """Return the bin's lower bound: the factor's value rounded down to a multiple of ``width``."""
    return floor_div(F.col(factor), width) * width


def empty_fraction() -> Column:
    """Return an aggregate expression for the fraction of rows with zero bikes."""
    return F.avg((F.col(BIKES) == 0).cast("int"))
