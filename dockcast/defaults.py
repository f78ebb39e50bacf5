"""Default settings for the bike-share network and its jobs. Each can be overridden by a parameter."""

from datetime import datetime, timedelta, timezone

MUNICIPALITY = "Paris"
LOCAL_ZONE = "Europe/Paris"

# 1-based position of the record that producers publish from each response.
PUBLISHED_POSITION = 11

# Number of records requested per call to the station feed.
FEED_PAGE_SIZE = 500

# Bytes of response backlog that a producer processes between checkpoints.
RESPONSE_BYTES_PER_BATCH = 256 << 30

# Watermark delays for out-of-order messages.
TOTALS_LATENESS = timedelta(minutes=10)
JOIN_LATENESS = timedelta(minutes=5)

WEATHER_FACTORS = ("temperature", "wind", "humidity")

# Values outside these ranges (degrees Celsius, km/h, percent) are treated as sensor faults.
VALID_WEATHER_RANGES = {
    "temperature": (-60, 60),
    "wind": (0, 250),
    "humidity": (0, 105),
}

# Number of partitions used to train randomised models. Changing it changes the fitted model.
MODEL_PARTITIONS = 8

# End of finalised history: forecasts train on earlier data, and backfills apply data since then.
STUDY_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)
