"""The declared schemas of the raw inputs.

MDT is the mean number of vehicles per day in one month. A point is a roadside counter.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def schema(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def find_schema_errors(declared: StructType, actual: StructType) -> list[str]:
    """Return an error message for each missing column or type mismatch. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in declared:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors


# Natural keys of traffic and index records. Deduplication keeps the latest fetch per key.
TRAFFIC_KEY = ("point_id", "year", "month")
INDEX_KEY = (*TRAFFIC_KEY, "day_type", "period")

INDEX_MEASURES = {
    "index_total": DOUBLE,
    "index_total_p": DOUBLE,
    "base_volume": LONG,
    "calculation_volume": LONG,
}

INPUT_SCHEMAS = {
    "points": schema(
        source_order=LONG,
        point_id=STRING,
        name=STRING,
        road_reference=STRING,
        county_geono=INT,
        county_name=STRING,
        municipality_name=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        road_network_position=DOUBLE,
        link_id=LONG,
        road_link_position=STRING,
    ),
    "point_spans": schema(
        point_id=STRING, first_data_with_quality_metrics=TIMESTAMP_NTZ
    ),
    "routes": schema(route_id=LONG, route_name=STRING, geometry=BINARY),
    "route_links": schema(
        link_order=LONG, link_id=LONG, route_id=LONG, route_name=STRING, length_m=DOUBLE
    ),
    "monthly_traffic": schema(
        point_id=STRING,
        year=INT,
        month=INT,
        mdt=LONG,
        coverage=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "point_indices": schema(
        point_id=STRING,
        year=INT,
        month=INT,
        day_type=STRING,
        period=STRING,
        **INDEX_MEASURES,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "watchlist": schema(point_id=STRING, area=STRING),
    "point_pins": schema(point_id=STRING),
    "traffic_extracts": schema(
        extract_id=LONG, line_no=INT, fetched_at=TIMESTAMP_NTZ, line_text=STRING
    ),
    "index_responses": schema(
        response_id=LONG,
        point_id=STRING,
        year=INT,
        fetched_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
}
