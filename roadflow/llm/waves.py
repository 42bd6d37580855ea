"""Match passages against broadcast suffix automata built from all candidate duplicate text.

Passages from :mod:`roadflow.llm.repeats` are written once and hash-partitioned by route into
*reference shards*, whose count grows with the amount of duplicate text. A *wave* is a batch of
consecutive shards that fits a word budget. For each wave, automata are built on the executors and
broadcast, and the wave's passages are streamed through them. Each wave reads only its own
passages, so the work scales linearly. The driver forwards the automata without decompressing them.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.arrays import from_binary, release_memory
from roadflow.llm.relay import MessageRouter
from roadflow.llm.repeats import SPAN_SCHEMA, build_span_table
from roadflow.llm.suffix_automaton import (
    Automata,
    build_automaton,
    matched_windows,
    concat_automata,
)
from roadflow.operators.execution import run_concurrently
from roadflow.sources import storage
from roadflow.sources.tables import save_table

_SHARDS_PER_WAVE, _WAVES_AT_ONCE = 16, 2
_WORD_BYTES = 8
_CODEC = "zstd"


def match_in_waves(
    sent: DataFrame, relay: MessageRouter, width: int, wave_words: int
) -> DataFrame:
    """Find duplicate spans in ``sent``: runs of ``width`` words that occur in an earlier document.

    Each wave's spans are written to storage before its broadcast is destroyed.
    """
    spark = sent.sparkSession
    staging_dir = storage.create_scratch_dir(spark)
    spans_dir = storage.create_scratch_dir(spark)
    by_shard = sent.repartitionById(relay.n_tasks, "shard")
    staged = save_table(by_shard, storage.join(staging_dir, "rows"), ["shard"])
    passages = staged.where("route IS NOT NULL")

    n_words = F.sum(length("content")) / _WORD_BYTES
    words_per_shard = (passages.agg(n_words).first()[0] or 1) / relay.n_nodes
    n_splits = math.ceil(words_per_shard * _SHARDS_PER_WAVE / wave_words)
    reference_id = col("shard").cast("long") * n_splits + pmod(
        xxhash64("route"), n_splits
    )
    passages = passages.withColumn("reference", reference_id)
    shard_sizes = (
        passages.groupBy("reference")
        .agg(n_words)
        .orderBy("reference")
        .toLocalIterator()
    )
    waves = list(_plan_shard_batches(shard_sizes, wave_words))

    def process_waves(assigned_waves: list[range]) -> None:
        for wave in assigned_waves:
            wave_passages = passages.where(
                col("shard").between(wave[0] // n_splits, wave[-1] // n_splits)
                & col("reference").between(wave[0], wave[-1])
            )
            broadcast = spark.sparkContext.broadcast(_automata_of(wave_passages))
            spans = wave_passages.mapInArrow(
                partial(_match_broadcast_automata, broadcast, width),
                from_arrow_schema(SPAN_SCHEMA),
            )
            spans.write.parquet(storage.join(spans_dir, str(wave[0])))
            broadcast.destroy()

    run_concurrently(
        spark, process_waves, [waves[i::_WAVES_AT_ONCE] for i in range(_WAVES_AT_ONCE)]
    )
    resolved_spans = staged.where("route IS NULL").select(*SPAN_SCHEMA.names)
    matched_spans = spark.read.schema(resolved_spans.schema).parquet(
        spans_dir, recursiveFileLookup=True
    )
    return matched_spans.union(resolved_spans)


def _plan_shard_batches(
    shard_sizes: Iterable[tuple[int, float]], wave_words: int
) -> Iterator[range]:
    """Yield shard ranges of at most ``wave_words`` words. An oversized shard gets its own range."""
    wave, n_words = range(0), 0
    for reference_id, size in shard_sizes:
        if wave and n_words + size > wave_words:
            yield wave
            wave, n_words = range(0), 0
        wave = range(wave.start if wave else reference_id, reference_id + 1)
        n_words = n_words + size
    if wave:
        yield wave


def _automata_of(passages: DataFrame) -> list[tuple[int, bytes, int]]:
    """Build a wave's automata as sorted (shard ID, compressed bytes, uncompressed size) tuples."""
    partition_id = (col("reference") % _SHARDS_PER_WAVE).cast("int")
    automata = (
        passages.withColumn("task", partition_id)
        .repartitionById(_SHARDS_PER_WAVE, "task")
        .groupBy("task", "reference")
        .applyInArrow(
            _build_shard_automaton, "reference long, packed binary, n_bytes long"
        )
    )
    return sorted(map(tuple, automata.collect()))


def _serialize_automaton(automaton: Automata) -> dict[str, list]:
    pickled = pickle.dumps(tuple(automaton))
    return {
        "packed": [pa.compress(pickled, _CODEC, asbytes=True)],
        "n_bytes": [len(pickled)],
    }


def _deserialize_automaton(packed: bytes, n_bytes: int) -> Automata:
    return Automata(*pickle.loads(pa.decompress(packed, n_bytes, _CODEC, asbytes=True)))


def _build_shard_automaton(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build an automaton from a shard's distinct passages that a later document could repeat."""
    deduplicated = None
    for batch in batches:
        rows = pa.table(batch).select(["route", "content", "seniority", "seniority"])
        rows = rows.rename_columns(["route", "content", "first", "last"])
        rows = rows if deduplicated is None else pa.concat_tables([deduplicated, rows])
        grouped = rows.group_by(["route", "content"], use_threads=False)
        aggregated = grouped.aggregate([("first", "min"), ("last", "max")])
        deduplicated = aggregated.rename_columns(rows.schema.names)
    first_seen = np.asarray(deduplicated["first"])
    _, route_indices = np.unique(deduplicated["route"], return_inverse=True)
    last_seen_by_route = np.full(route_indices.max() + 1, first_seen.min())
    np.maximum.at(last_seen_by_route, route_indices, np.asarray(deduplicated["last"]))
    has_later_passage = first_seen < last_seen_by_route[route_indices]
    words = from_binary(deduplicated["content"].filter(has_later_passage), np.uint64)
    serialized = _serialize_automaton(
        build_automaton(words, first_seen[has_later_passage])
    )
    release_memory()
    yield pa.record_batch({"reference": batch["reference"][:1], **serialized})


def _match_broadcast_automata(
    shared: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automata = None
    for batch in batches:
        reference_ids, packed, n_bytes = zip(*shared.value)
        automata = automata or concat_automata(
            list(map(_deserialize_automaton, packed, n_bytes))
        )
        automaton_indices = np.searchsorted(reference_ids, batch["reference"])
        words = from_binary(batch["content"], np.uint64)
        seniority = np.asarray(batch["seniority"])
        is_duplicate = matched_windows(
            automata, automaton_indices, words, seniority, width
        )
        yield from build_span_table(
            batch, words._replace(values=is_duplicate)
        ).to_batches()
