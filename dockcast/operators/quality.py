"""Data quality metrics for the feeds: invalid readings, out-of-order messages and forecast error."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import PUBLISHED_POSITION, WEATHER_FACTORS
from dockcast.functions.measures import NO, YES
from dockcast.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    hour_start,
    to_micros,
    micros_between,
    utc_day,
)
from dockcast.operators.joins import with_hourly_weather
from dockcast.operators.messages import STATION_FEED, WEATHER_FEED, Feed, decode
from dockcast.operators.ordered import with_preceding_extreme
from dockcast.operators.updates import (
    COUNT_COLUMNS,
    UPDATE_KEY,
    deduplicate_station_readings,
)
from dockcast.schemas import BIKES, DOCKS, FLAGS
from dockcast.storage.scratch import materialize

# Report column -> the lateness in seconds that a message must exceed to be counted in it.
LATENESS_THRESHOLDS = {
    "out_of_order": 0,
    "over_5_minutes": 300,
    "over_10_minutes": 600,
    "over_1_hour": 3600,
}


def build_quality_rules() -> dict[str, Column]:
    """Return named predicates that flag invalid station readings. Null is not a violation."""
    bikes = F.col(BIKES).cast("long")
    return {
        "no_key": F.isnull("stationcode") | F.isnull("duedate"),
        "missing_count": reduce(or_, (F.isnull(name) for name in COUNT_COLUMNS)),
        "negative_count": reduce(or_, (F.col(name) < 0 for name in COUNT_COLUMNS)),
        "over_capacity": bikes + F.col(DOCKS) > F.col("capacity"),
        "kind_mismatch": F.col("mechanical").cast("long") + F.col("ebike") != bikes,
        "bad_flag": reduce(or_, (~F.col(name).isin(YES, NO) for name in FLAGS)),
        "from_future": F.col("duedate") > F.col("received_at"),
    }


def count_daily_rule_violations(readings_df: DataFrame) -> DataFrame:
    """Count readings, duplicate writes and violations of each rule per UTC arrival day."""
    return readings_df.groupBy(utc_day("received_at").alias("day")).agg(
        F.count("*").alias("readings"),
        (F.count("*") - F.count_distinct("reading_id")).alias("replayed"),
        *(
            F.count_if(is_violated).alias(name)
            for name, is_violated in build_quality_rules().items()
        ),
    )


def compute_daily_lateness(messages_df: DataFrame) -> DataFrame:
    """Summarize message lateness against the latest ``duedate`` already seen, per UTC arrival day.

    Watermarks measure lateness the same way, so the counts show how many messages each watermark
    delay would drop. The running maximum is computed within seconds, then within hours, then
    across hours, so no single task processes the whole topic.
    """
    arrivals_df = materialize(
        messages_df.filter(F.isnotnull("duedate"))
        .groupBy("received_at", "duedate")
        .agg(F.count("*").alias("copies"))
    )
    slice_widths = [to_micros(SECOND), HOUR // SECOND]
    running_max_df = with_preceding_extreme(
        arrivals_df, [], F.unix_micros("received_at"), "duedate", "max", slice_widths
    )
    lag_seconds = floor_div(
        micros_between("duedate", "duedate_before"), to_micros(SECOND)
    )
    lateness = F.col("lateness")
    return (
        running_max_df.withColumn("lateness", F.greatest(lag_seconds, F.lit(0)))
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.sum("copies").alias("messages"),
            *(
                F.sum(F.when(lateness > seconds, F.col("copies")).otherwise(0)).alias(
                    name
                )
                for name, seconds in LATENESS_THRESHOLDS.items()
            ),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def reconcile(readings_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Count updates found only in stored history, only on the topic, or in both, per UTC day.

    An update in both is ``agreeing`` if its latest version on each side has the same three counts.
    """

    def get_latest_counts(
        df: DataFrame, id_column: str, output_column: str
    ) -> DataFrame:
        updates_df = deduplicate_station_readings(df, id_column=id_column)
        return updates_df.select(
            *UPDATE_KEY, F.struct(*COUNT_COLUMNS).alias(output_column)
        )

    stored, sent = F.col("stored"), F.col("sent")
    return (
        get_latest_counts(readings_df, "reading_id", "stored")
        .join(
            get_latest_counts(messages_df, "message_id", "sent"),
            list(UPDATE_KEY),
            "full",
        )
        .groupBy(utc_day("duedate").alias("day"))
        .agg(
            F.count_if(sent.isNull()).alias("only_stored"),
            F.count_if(stored.isNull()).alias("only_sent"),
            F.count_if(stored == sent).alias("agreeing"),
            F.count_if(stored != sent).alias("differing"),
        )
    )


def compute_publishing_loss(
    records_df: DataFrame, position: int = PUBLISHED_POSITION
) -> DataFrame:
    """Compare all landed records with those published (at ``position``), per UTC update day."""

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        return [
            F.count_if(condition).alias(f"{prefix}_records"),
            F.count_distinct(F.when(condition, F.col("stationcode"))).alias(
                f"{prefix}_stations"
            ),
            F.avg(F.when(condition, F.col(BIKES))).alias(f"{prefix}_avg_bikes"),
        ]

    is_published = F.col("record_index") == position - 1
    return (
        records_df.dropna(subset=UPDATE_KEY)
        .groupBy(utc_day("duedate").alias("day"))
        .agg(
            *build_aggregates("landed", F.lit(True)),
            *build_aggregates("published", is_published),
        )
    )


def compute_hourly_traffic(
    station_records_df: DataFrame, weather_records_df: DataFrame
) -> DataFrame:
    """Compute volume, invalid message counts and freshness for both topics per UTC arrival hour."""

    def extract_message_metadata(records_df: DataFrame, feed: Feed) -> DataFrame:
        return decode(records_df, feed.only()).select(
            F.lit(feed.name).alias("feed"),
            hour_start("received_at").alias("hour_start"),
            F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"),
            F.col(feed.time).alias("time"),
        )

    return (
        extract_message_metadata(station_records_df, STATION_FEED)
        .unionByName(extract_message_metadata(weather_records_df, WEATHER_FEED))
        .groupBy("feed", "hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.sum("size").alias("payload_bytes"),
            F.count_if(F.isnull("time")).alias("without_time"),
            F.max("time").alias("newest_time"),
        )
    )


def compute_forecast_errors(
    forecasts_df: DataFrame,
    weather_df: DataFrame,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Compute forecast bias, MAE and RMSE against hourly weather, per lead time and factor."""
    observed_df = weather_df.select("hour_start", F.struct(*factors).alias("observed"))
    error_columns = [
        (F.col(name).cast("double") - F.col("observed")[name]).alias(name)
        for name in factors
    ]
    error = F.col("error")
    return (
        with_hourly_weather(forecasts_df, observed_df, time="event_time")
        .select("hour_index", *error_columns)
        .unpivot("hour_index", list(factors), "factor", "error")
        .filter(error.isNotNull())
        .groupBy("hour_index", "factor")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
