"""Ingest landed files into typed tables. Invalid records are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import network
from roadflow.operators.execution import materialize, run_concurrently
from roadflow.sources import extracts, responses, storage
from roadflow.sources.inputs import InputReader
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS, save_output


def ingest_traffic_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the valid lines of the traffic extracts, quarantine the rest, and return every line."""
    output_dir = storage.resolve_output_dir(spark, output_dir)
    parsed_df = materialize(
        extracts.parse_extracts(InputReader(spark, data_dir)["traffic_extracts"])
    )
    save_output(
        extracts.get_valid_lines(parsed_df),
        output_dir,
        "extracted_traffic",
        YEAR_PARTITION_COLUMNS,
    )
    save_output(extracts.get_rejected_lines(parsed_df), output_dir, "quarantined_lines")
    return parsed_df.drop("line_text")


def ingest_index_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the entries of valid index responses, quarantine invalid ones, and return all results."""
    output_dir = storage.resolve_output_dir(spark, output_dir)
    deduplicated_df = responses.deduplicate_responses(
        InputReader(spark, data_dir)["index_responses"]
    )
    parsed_df = materialize(responses.parse_responses(deduplicated_df))
    save_output(
        responses.get_accepted_entries(parsed_df),
        output_dir,
        "response_entries",
        YEAR_PARTITION_COLUMNS,
    )
    save_output(
        responses.get_rejected_responses(parsed_df), output_dir, "quarantined_responses"
    )
    return responses.explode_entries(parsed_df)


def load_point_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every row of the landed register with the start time of its counter's data.

    Either input may be CSV, JSON Lines or Parquet. Files missing a schema column are rejected.
    """
    inputs = InputReader(spark, data_dir)
    inputs.check(["points", "point_spans"])
    points_df = inputs["points"]
    register_df = points_df.join(inputs["point_spans"], "point_id", "left")
    register_df = register_df.select(
        *points_df.columns, "first_data_with_quality_metrics"
    )
    return save_output(register_df, output_dir, "point_register")


def ingest_route_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save route geometry, names and links as separate tables, and summarize their contents."""
    output_dir = storage.resolve_output_dir(spark, output_dir)
    inputs = InputReader(spark, data_dir)
    inputs.check(["routes", "route_links"])
    tables = {
        "route_geometry": inputs["routes"].select("route_id", "geometry"),
        "route_names": inputs["routes"].select("route_id", "route_name"),
        "route_links": inputs["route_links"],
    }
    saved_dfs = run_concurrently(
        spark, lambda name: save_output(tables[name], output_dir, name), tables
    )
    return network.build_route_inventory(*saved_dfs)
