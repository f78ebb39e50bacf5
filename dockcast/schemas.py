"""Schemas for the responses, messages and stored history of the station and weather feeds."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Station feed column names used by most jobs.
BIKES = "numbikesavailable"
DOCKS = "numdocksavailable"
COMMUNE = "nom_arrondissement_communes"
FLAGS = ("is_installed", "is_renting", "is_returning")

_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()


def struct_of(**field_types: DataType) -> StructType:
    """Build a struct with one nullable field per keyword argument, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


STATION_MESSAGE = struct_of(
    duedate=_TIME,
    stationcode=_TEXT,
    numbikesavailable=_INT,
    numdocksavailable=_INT,
    capacity=_INT,
    nom_arrondissement_communes=_TEXT,
)
WEATHER_MESSAGE = struct_of(date=_TIME, hour_data=_TEXT, temperature=_INT, wind=_INT)

# Station and hourly weather records in a response have more fields than the derived messages.
STATION_RECORD = _concat_schemas(
    STATION_MESSAGE,
    struct_of(
        name=_TEXT,
        is_installed=_TEXT,
        is_renting=_TEXT,
        is_returning=_TEXT,
        mechanical=_INT,
        ebike=_INT,
    ),
)
WEATHER_ENTRY = _concat_schemas(WEATHER_MESSAGE, struct_of(humidity=_INT, sky=_TEXT))

RESPONSE = struct_of(snapshot_id=LongType(), fetched_at=_TIME, body=_TEXT)
TOPIC_RECORD = struct_of(message_id=LongType(), received_at=_TIME, value=BinaryType())
STATION_READING = _concat_schemas(
    struct_of(reading_id=LongType(), received_at=_TIME), STATION_RECORD
)
WEATHER_READING = _concat_schemas(
    struct_of(observation_id=LongType(), received_at=_TIME), WEATHER_ENTRY
)
