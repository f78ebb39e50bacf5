"""Builders for small test inputs. All stations, readings and payloads are synthetic."""

import json
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast import schemas
from dockcast.operators.updates import get_hourly_weather, deduplicate_station_readings
from dockcast.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "station_readings": schemas.STATION_READING,
    "weather_readings": schemas.WEATHER_READING,
    "station_messages": schemas.TOPIC_RECORD,
    "weather_messages": schemas.TOPIC_RECORD,
    "station_snapshots": schemas.RESPONSE,
    "weather_snapshots": schemas.RESPONSE,
}

_ids = count(1)


def parse_timestamp(text: str) -> datetime:
    """Parse a naive UTC timestamp. The date defaults to 1 January 2024."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def as_utc(time: datetime) -> datetime:
    """Attach the UTC time zone to a naive timestamp, as needed for Spark literals."""
    return time.replace(tzinfo=timezone.utc)


def make_reading(
    duedate: datetime | None, station: str | None = "A", bikes: int | None = 5, **more
):
    """Build a station history row, valid and in Paris unless overridden by ``more``."""
    return {
        "reading_id": next(_ids),
        "received_at": duedate or parse_timestamp("00:00"),
        "duedate": duedate,
        "stationcode": station,
        "numbikesavailable": bikes,
        "numdocksavailable": 3,
        "capacity": 20,
        "nom_arrondissement_communes": "Paris",
        "name": f"Station {station}",
        "is_installed": "OUI",
    } | more


def make_observation(
    date: datetime | None, temperature=10, wind=10, humidity=70, sky="clear", **more
):
    """Build a weather history row."""
    return {
        "observation_id": next(_ids),
        "received_at": date or parse_timestamp("00:00"),
        "date": date,
        "temperature": temperature,
        "wind": wind,
        "humidity": humidity,
        "sky": sky,
    } | more


def make_topic_record(
    payload: dict | str | bytes | None, received_at: datetime | None = None, **more
) -> dict:
    """Build a topic record. Message IDs increase in creation order."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    value = payload.encode() if isinstance(payload, str) else payload
    received_at = received_at or parse_timestamp("00:00")
    return {"message_id": next(_ids), "received_at": received_at, "value": value} | more


def build_station_fields(
    time: str, station: str | None = "A", bikes=5, docks=3, town="Paris"
) -> dict:
    """Build the payload fields of a station message."""
    return {
        "duedate": as_utc(parse_timestamp(time)).isoformat(),
        "stationcode": station,
        "numbikesavailable": bikes,
        "numdocksavailable": docks,
        "capacity": 20,
        "nom_arrondissement_communes": town,
    }


def build_weather_fields(time: str, temperature=10, wind=10) -> dict:
    """Build the payload fields of a weather message."""
    timestamp = parse_timestamp(time)
    return {
        "date": as_utc(timestamp).isoformat(),
        "hour_data": f"{timestamp.hour}:{timestamp.minute:02d}",
        "temperature": temperature,
        "wind": wind,
    }


def build_station_message(*fields, received: str | None = None, **more) -> dict:
    """Build a station topic record from the arguments of :func:`build_station_fields`."""
    return make_topic_record(
        build_station_fields(*fields, **more), received and parse_timestamp(received)
    )


def weather_message(*fields, received: str | None = None, **more) -> dict:
    """Build a weather topic record from the arguments of :func:`build_weather_fields`."""
    return make_topic_record(
        build_weather_fields(*fields, **more), received and parse_timestamp(received)
    )


def response(body: dict | str | None, **more) -> dict:
    """Build a snapshot row holding a raw API response."""
    text = json.dumps(body, indent=1) if isinstance(body, dict) else body
    return {
        "snapshot_id": next(_ids),
        "fetched_at": parse_timestamp("00:00"),
        "body": text,
    } | more


def build_station_response(*fields: dict, **more) -> dict:
    """Build a station API response with one record per dict in ``fields``."""
    return response(
        {"records": [{"fields": record_fields} for record_fields in fields]}, **more
    )


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(_to_arrow_table(row_dicts, schema), schema)


def create_station_updates_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    """Create a DataFrame of deduplicated station updates from ``readings``."""
    return deduplicate_station_readings(
        create_df(spark, readings, schemas.STATION_READING)
    )


def create_hourly_weather_df(
    spark: SparkSession, observations: list[dict]
) -> DataFrame:
    """Create a DataFrame of hourly weather from ``observations``."""
    return get_hourly_weather(create_df(spark, observations, schemas.WEATHER_READING))


def write_parquet_atomically(
    folder: Path, rows: list[dict], schema: StructType
) -> None:
    """Atomically add a Parquet file to ``folder``, so that a stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{next(_ids):08d}.parquet"
    pq.write_table(_to_arrow_table(rows, schema), folder / f"_{filename}")
    (folder / f"_{filename}").rename(folder / filename)


def publish_records(topic: FolderTopic, *records: dict) -> None:
    """Publish ``records`` to a folder topic as a single file."""
    write_parquet_atomically(Path(topic.path), list(records), schemas.TOPIC_RECORD)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
