"""Schemas and fixed values shared by all jobs."""

from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField,
                               StructType)

# The station record, bound by position: id,name,address,lon,lat,elevation.
STATION_SCHEMA = StructType([
    StructField("id", IntegerType()),
    StructField("name", StringType()),
    StructField("address", StringType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("elevation", IntegerType()),
])
STATION_FIELDS = tuple(f.name for f in STATION_SCHEMA.fields)

# The header line of a station file.
STATION_HEADER = "id,name,address,lon,lat,elevation"

# Columns that tell which delivered file a row came from.
FILE_KEYS = ("feed_id", "source_file")

# One CSV file per ten-minute slot, six slots per batch hour.
SLOT_MINUTES = 10

# Station rows with the file they came from, as the CSV scans return them.
STATION_ROW_COLUMNS = FILE_KEYS + STATION_FIELDS

# A delivery counts as late when it arrives this long after its slot ended.
LATE_AFTER_SECONDS = 3600
