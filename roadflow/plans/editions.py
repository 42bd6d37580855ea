"""Publish the yearly edition and prune the fetch history to the rows the editions depend on."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from roadflow.analysis import figures
from roadflow.analysis.statistics import compute_control_totals
from roadflow.operators.execution import run_concurrently
from roadflow.operators.reshape import union_by_name, union_with_source_tag
from roadflow.plans import maintenance, preparation, report
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import extracts, responses, storage
from roadflow.sources.generations import GenerationStore
from roadflow.sources.inputs import InputReader
from roadflow.sources.schemas import INDEX_KEY, INPUT_SCHEMAS, TRAFFIC_KEY
from roadflow.sources.tables import (
    YEAR_PARTITION_COLUMNS,
    compute_content_digest,
    load_table,
    save_output,
    write_table,
)

NEXT_EDITION = Settings(report_year=DEFAULT_SETTINGS.report_year + 1)
PUBLISHED_CUT_OFFS = tuple(
    Settings(report_year=year).published_at for year in (2020, 2021, 2022)
)

_MERGES = {
    "monthly_traffic": maintenance.monthly_traffic_upsert,
    "point_indices": maintenance.point_index_upsert,
}
_REJECTS = {
    "traffic_extracts": lambda raw_df: extracts.get_rejected_lines(
        extracts.parse_extracts(raw_df)
    ),
    "index_responses": lambda raw_df: responses.get_rejected_responses(
        responses.parse_responses(responses.deduplicate_responses(raw_df))
    ),
}
# Per history: table name, key columns and the measure summed as a control total.
_HISTORIES = {
    "traffic": ("monthly_traffic", TRAFFIC_KEY, "mdt"),
    "index": ("point_indices", INDEX_KEY, "calculation_volume"),
}


def publish_next_edition(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = NEXT_EDITION,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the landed files into the stored data and publish a complete edition atomically.

    The edition is the next generation of the :class:`GenerationStore` in the output directory. It
    contains the merged ``inputs`` it was built from, the ``quarantine``, the ``prepared`` tables
    and exports, and the ``report``. Returns control totals for every output, read back from storage.
    """
    inputs = InputReader(spark, data_dir)
    inputs.check([*preparation.NEEDED_INPUTS, *_REJECTS])
    with GenerationStore(
        spark, storage.resolve_output_dir(spark, output_dir)
    ).next() as edition_dir:
        merged_dir, quarantine_dir, prepared_dir, report_dir = (
            storage.join(edition_dir, name)
            for name in ("inputs", "quarantine", "prepared", "report")
        )

        def stage_input(name: str) -> DataFrame:
            if name in _REJECTS:
                return save_output(_REJECTS[name](inputs[name]), quarantine_dir, name)
            if name in _MERGES:
                merged_df = _MERGES[name](
                    spark, data_dir, storage.create_scratch_dir(spark)
                )
                merged_df = merged_df.select(*INPUT_SCHEMAS[name].names)
                # Not partitioned by year, which would make every task sort its entire input.
                return save_output(merged_df, merged_dir, f"{name}.parquet")
            return save_output(inputs[name], merged_dir, f"{name}.parquet")

        input_names = [*preparation.NEEDED_INPUTS, *_REJECTS]
        staged_dfs = dict(
            zip(input_names, run_concurrently(spark, stage_input, input_names))
        )
        prepared = preparation.prepare(spark, merged_dir, prepared_dir, settings)
        report_dfs = report.write_report(
            spark, prepared_dir, report_dir, settings.edition_date
        )

    outputs = {
        **{output: prepared.read(output) for output in preparation.OUTPUTS},
        **{("report", name): df for name, df in report_dfs.items()},
        **{("merged", name): staged_dfs[name] for name in _MERGES},
        **{("quarantine", name): staged_dfs[name] for name in _REJECTS},
    }
    index_cols = ("index", f"index_{settings.report_year}", "index_total_p", "summer")
    return union_by_name(
        compute_control_totals(df, index_cols).selectExpr(
            f"'{kind}' kind", f"'{name}' output_name", "*"
        )
        for (kind, name), df in outputs.items()
    )


def prune_fetch_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[datetime] = PUBLISHED_CUT_OFFS,
) -> DataFrame:
    """Save both fetch histories, then prune them to the rows current now or as of a cut-off.

    Each history is kept in a :class:`GenerationStore` in the output directory. The full copy is
    deleted only after the pruned one becomes current, and the inputs are never modified. Returns
    the original row count and statistics on the retained rows, per counter and year.

    A rerun resumes from the stored generation: it prunes a full copy left by an interrupted run,
    and writes nothing if the inputs and cut-offs match the pruned generation. A run deletes only
    the generations it created. Those left by earlier runs are logged, and
    :func:`superseded_histories` lists them.
    """
    inputs = InputReader(spark, data_dir)
    base_dir = storage.resolve_output_dir(spark, output_dir)
    inputs.check(name for name, _, _ in _HISTORIES.values())

    def prune(source: str) -> DataFrame:
        name, keys, measure = _HISTORIES[source]
        store = GenerationStore(spark, storage.join(base_dir, name))
        pruned_df = _save_and_prune_history(inputs[name], store, keys, cut_offs)
        input_counts_df = (
            inputs[name].groupBy("point_id", "year").agg(count("*").alias("n_before"))
        )
        pruned_stats_df = pruned_df.groupBy("point_id", "year").agg(
            count("*").alias("n_kept"),
            F.min("fetched_at").alias("oldest_kept"),
            coalesce(F.sum(measure), lit(0)).alias("kept_sum"),
        )
        return input_counts_df.join(pruned_stats_df, ["point_id", "year"])

    return union_with_source_tag(
        dict(zip(_HISTORIES, run_concurrently(spark, prune, _HISTORIES))), "source"
    )


def superseded_histories(spark: SparkSession, output_dir: str) -> list[str]:
    """List the superseded directories of :func:`prune_fetch_history` for a retention job."""
    history_dirs = (
        storage.join(output_dir, name) for name, _, _ in _HISTORIES.values()
    )
    return [
        folder
        for path in history_dirs
        for folder in GenerationStore(spark, path).superseded_folders()
    ]


def _save_and_prune_history(
    fetches: DataFrame,
    store: GenerationStore,
    keys: Sequence[str],
    cut_offs: Sequence[datetime],
) -> DataFrame:
    """Save and prune the history, skipping completed steps, and read back the result."""

    def load_current() -> DataFrame:
        return load_table(store.spark, store.current(), fetches.schema)

    full_note = f"fetches {compute_content_digest(fetches)}"
    pruned_note = f"{full_note}, pruned to {sorted({cut_off.isoformat() for cut_off in cut_offs})}"
    if store.note() not in (full_note, pruned_note):
        with store.next(full_note) as path:
            # This copy is always read in full, and partitioning it by year would sort all of it.
            write_table(fetches, path)
    if store.note() != pruned_note:
        with store.next(pruned_note) as path:
            write_table(
                figures.current_at(load_current(), keys, cut_offs),
                path,
                YEAR_PARTITION_COLUMNS,
            )
    store.remove_own_superseded()
    for folder in store.superseded_folders():
        logging.getLogger(__name__).warning(
            "%s is no longer read and can be removed", folder
        )
    return load_current()
