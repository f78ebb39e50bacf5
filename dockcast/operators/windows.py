"""Sliding-window bike totals and weather averages for batch and streaming DataFrames.

Results are grouped by window and event date, so a window that spans midnight can produce two rows.
Aggregates ignore nulls, and a measure with no non-null values is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE, MUNICIPALITY
from dockcast.functions.measures import in_municipality
from dockcast.functions.times import (
    format_local_timestamp,
    to_interval_string,
    local_day,
    to_micros,
    micros_between,
    period_index,
    utc_day,
)
from dockcast.schemas import BIKES, COMMUNE

WATERMARK_CLOCK = "watermark_clock"


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows of duration ``length`` that start every ``slide``."""

    length: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError(
                f"a slide of {self.slide} does not fit windows of {self.length}"
            )

    def watermarked(
        self, df: DataFrame, time: str, watermark_delay: timedelta
    ) -> DataFrame:
        """Add a watermark that closes a window once ``time`` is ``watermark_delay`` past its end.

        Spark's watermark starts at the epoch, so earlier timestamps would be treated as late even
        in the first batch. The watermark is therefore set on a copy of ``time`` in which they are
        shifted just past the epoch by whole slides; :meth:`aggregate` shifts their windows back.
        """
        epoch_micros = F.unix_micros(time)
        slide = F.lit(to_micros(self.slide))
        shifted_micros = F.when(epoch_micros > 0, epoch_micros).otherwise(
            F.pmod(epoch_micros, slide) + slide
        )
        return df.withColumn(
            WATERMARK_CLOCK, F.timestamp_micros(shifted_micros)
        ).withWatermark(WATERMARK_CLOCK, to_interval_string(watermark_delay))

    def around(self, df: DataFrame, other_df: DataFrame, time: str) -> DataFrame:
        """Filter ``df`` to rows close enough in time to share a window with an ``other_df`` row."""
        slides_per_window = -(-self.length // self.slide)
        slide_index = period_index(time, self.slide)
        other_slides = other_df.select(slide_index.alias("slide")).distinct()
        nearby_slides = other_slides.select(
            F.explode(
                F.sequence(
                    F.col("slide") - slides_per_window,
                    F.col("slide") + slides_per_window,
                )
            )
        )
        return df.join(
            nearby_slides.toDF("near"), slide_index == F.col("near"), "left_semi"
        )

    def aggregate(
        self,
        df: DataFrame,
        time: str,
        keys: Sequence[Column],
        measures: Sequence[Column],
    ) -> DataFrame:
        """Aggregate by ``window`` and ``keys``, omitting empty windows and null timestamps."""
        length = to_interval_string(self.length)
        slide = to_interval_string(self.slide)
        if WATERMARK_CLOCK not in df.columns:
            return df.groupBy(F.window(time, length, slide), *keys).agg(*measures)
        offset_micros = micros_between(time, WATERMARK_CLOCK).alias("moved")
        shifted_windows = F.window(WATERMARK_CLOCK, length, slide)
        return restore_window_bounds(
            df.groupBy(shifted_windows, offset_micros, *keys).agg(*measures)
        )


def restore_window_bounds(df: DataFrame) -> DataFrame:
    """Shift each ``window`` back by ``moved`` microseconds to restore its event-time bounds."""

    def restore_bound(name: str) -> Column:
        return F.timestamp_micros(
            F.unix_micros(f"window.{name}") - F.col("moved")
        ).alias(name)

    return df.withColumn(
        "window", F.struct(restore_bound("start"), restore_bound("end"))
    ).drop("moved")


DEFAULT_WINDOWS = SlidingWindows()


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *(name for name in df.columns if name != "window"),
    )


def bike_totals(
    readings: DataFrame,
    municipality: str | None = MUNICIPALITY,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    watermark_delay: timedelta | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``num_bikes_available`` per window and UTC ``date``.

    Extra aggregates in ``also`` precede the total in the output. The total sums readings, so a
    station that reports twice in a window is counted twice. For the number of bikes actually
    docked, see :func:`dockcast.operators.series.compute_network_stock`.

    If ``municipality`` is None, all readings are included. If ``watermark_delay`` is set, streaming
    queries drop late readings; only the municipality's readings advance the watermark.
    """
    readings = readings.filter(F.isnotnull("duedate"))
    if municipality is not None:
        readings = readings.filter(in_municipality(municipality))
    if watermark_delay is not None:
        readings = windows.watermarked(readings, "duedate", watermark_delay)
    measures = [*also, F.sum(BIKES).alias("num_bikes_available")]
    totals = windows.aggregate(
        readings, "duedate", [utc_day("duedate").alias("date")], measures
    )
    return totals.withColumn("date", F.col("date").cast("string"))


def compute_municipal_bike_totals(
    readings: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute windowed bike totals per municipality, labelled in local time.

    Windows are defined in absolute time, so daylight saving transitions affect only the labels.
    """
    totals = windows.aggregate(
        readings.filter(F.isnotnull(COMMUNE)),
        "duedate",
        [F.col(COMMUNE).alias("municipality"), local_day("duedate", zone).alias("day")],
        [F.count("*").alias("readings"), F.sum(BIKES).alias("num_bikes_available")],
    )
    return with_window_bounds(totals).select(
        "municipality",
        "window_start",
        "window_end",
        F.col("day").cast("string").alias("local_date"),
        format_local_timestamp("window_start", zone).alias("local_start"),
        "readings",
        "num_bikes_available",
    )


def weather_averages(
    readings: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    time: str = "date",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute mean temperature and wind per window and ``meteo_date``, the UTC day of ``time``."""
    means = [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("wind").alias("avg_wind"),
    ]
    return windows.aggregate(
        readings, time, [utc_day(time).alias("meteo_date")], [*also, *means]
    )


def with_text_labels(averages: DataFrame) -> DataFrame:
    """Format weather averages for storage, with the date and window bounds as UTC strings."""
    return averages.select(
        "window",
        F.col("meteo_date").cast("string").alias("date_only"),
        "avg_temperature",
        "avg_wind",
        format_local_timestamp("window.start").alias("window_start"),
        format_local_timestamp("window.end").alias("window_end"),
    )
