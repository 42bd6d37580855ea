"""Single-scan cosine similarity search for benchmark items across all passages of a corpus.

Words surrounding a leak dilute its cosine similarity, so the corpus is split into query-sized
passages, once per :class:`PassageSpec` that any item needs. Each item yields two kinds of queries:

* A *paraphrase* query covers the whole item and matches a reworded copy of similar length.
* *Quote* queries are the item's short n-grams. They are short enough that any quotation counting
  as a leak contains a whole corpus passage whose cosine with one of them is 1.

The latent space is partitioned into *cells*, one per signed axis. A passage is assigned to its
nearest cell and compared only with the queries there; a paraphrase query probes several cells. A
spec's queries are broadcast if their measured size allows. Otherwise they are sharded by cell and
the passages are shuffled to the matching shards. Both strategies give the same results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.arrays import Ragged, from_binary, group_offsets, lengths_to_offsets
from roadflow.llm.corpus import broadcast_with_code
from roadflow.llm.evidence import MIN_REWORDED, VERBATIM_WORDS
from roadflow.llm.latent import (
    N_TERMS,
    Passages,
    LatentSpace,
    words_to_terms,
    split_into_passages,
    packed,
)
from roadflow.llm.words import hash_bare_words, text_slices
from roadflow.operators.execution import materialize_sized


class PassageSpec(NamedTuple):
    """Passage ``size`` and ``stride``, in words, for items with at least ``min_words`` words."""

    size: int
    stride: int
    min_words: int


QUOTE_SPECS = (
    *(PassageSpec(size, 1, size) for size in range(1, 6)),
    PassageSpec(6, 3, 8),
    PassageSpec(8, 6, VERBATIM_WORDS),
)
PARAPHRASE_SPECS = (
    PassageSpec(6, 3, MIN_REWORDED),
    PassageSpec(16, 8, 12),
    PassageSpec(32, 16, 28),
    PassageSpec(64, 32, 64),
)
PASSAGE_SPECS = QUOTE_SPECS + PARAPHRASE_SPECS
MIN_QUOTE_COSINE = 0.95

# Vectors are quantised to int8, so their dot products are exact regardless of batching.
_VECTOR_SCALE = 127
# Batch sizes for splitting, projecting, scoring and rescoring within a task.
_SEARCHED_BYTES = 2**20
_PROJECTED_PASSAGES = 2**15
_SCORED_PAIRS = 2**20
_RESCORED_PAIRS = 2**13
# Number of corpus words whose passages are routed to each shard task.
_WORDS_PER_TASK = 2**23

_QUERY_SCHEMA = pa.schema(
    {
        "cut": pa.int32(),
        "item": pa.int64(),
        "terms": pa.binary(),
        "vector": pa.binary(),
        "cells": pa.list_(pa.int32()),
    }
)
_PASSAGE_KEY_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "start": pa.int64(),
    "cut": pa.int32(),
}
_CANDIDATE_SCHEMA = pa.schema(
    {**_PASSAGE_KEY_FIELDS, "item": pa.int64(), "cosine": pa.float32()}
)
# Each scan output row is either a candidate or a passage still to be routed to its cell.
_SCAN_SCHEMA = pa.schema(
    [*_CANDIDATE_SCHEMA, ("cell", pa.int32()), ("terms", pa.binary())]
)


def build_term_spec_masks(items_df: DataFrame) -> np.ndarray:
    """Return a bitmask per term, marking the specs whose items contain it in their ``words``."""

    def build_partial_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        masks = np.zeros(N_TERMS, np.int32)
        for batch in batches:
            terms = words_to_terms(from_binary(batch["words"], np.uint64))
            for spec_id in range(len(PASSAGE_SPECS)):
                masks[
                    terms.values[terms.spread(_spec_applies(spec_id, terms.lengths))]
                ] |= (1 << spec_id)
        yield pa.record_batch({"term": np.flatnonzero(masks), "cuts": masks[masks > 0]})

    partial_masks_df = items_df.select("words").mapInArrow(
        build_partial_masks, "term long, cuts int"
    )
    merged = (
        partial_masks_df.groupBy("term").agg(bit_or("cuts").alias("cuts")).toArrow()
    )
    masks = np.zeros(N_TERMS, np.uint16)
    masks[np.asarray(merged["term"])] = merged["cuts"]
    return masks


@dataclass(frozen=True)
class SearchContext:
    """The latent space, term masks and settings for a search.

    ``term_cuts`` comes from :func:`build_term_spec_masks`. ``min_cosine`` and ``probes`` are the
    similarity threshold and number of cells for a paraphrase query.
    """

    space: LatentSpace
    term_cuts: np.ndarray
    min_cosine: float
    probes: int

    @property
    def n_cells(self) -> int:
        return 2 * self.space.vectors.shape[1]

    def threshold(self, spec_id: int) -> float:
        return (
            max(self.min_cosine, MIN_QUOTE_COSINE)
            if spec_id < len(QUOTE_SPECS)
            else self.min_cosine
        )

    def queries(self, items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the items' quote and paraphrase queries with their cell assignments."""
        item_terms = words_to_terms(from_binary(items["words"], np.uint64))
        for spec_id, (size, _, _) in enumerate(PASSAGE_SPECS):
            # Items over twice the largest passage size get several overlapping paraphrase queries.
            quote_params = (size, 1, 1)
            paraphrase_params = (2 * size, size, self.probes)
            width, stride, probes = (
                quote_params if spec_id < len(QUOTE_SPECS) else paraphrase_params
            )
            spans = split_into_passages(
                item_terms.lengths * _spec_applies(spec_id, item_terms.lengths),
                width,
                stride,
            )
            for passages, terms in _batch_passage_terms(spans, item_terms, width):
                vectors = self.space.project(terms)
                cells = self.cells(spec_id, vectors, probes)
                yield pa.record_batch(
                    [
                        np.full(len(terms), spec_id),
                        items["item"].take(passages.text),
                        Ragged(
                            terms[terms > 0],
                            lengths_to_offsets((terms > 0).sum(axis=1)),
                        ).to_binary(),
                        packed(np.rint(vectors * _VECTOR_SCALE).astype(np.int8)),
                        Ragged(
                            cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                        ).to_lists(),
                    ],
                    schema=_QUERY_SCHEMA,
                )

    def passages(
        self, texts: Ragged, spec_id: int
    ) -> Iterator[tuple[Passages, np.ndarray]]:
        """Return batches of passages and their terms for a spec.

        Cosine similarity is bounded by the fraction of a passage's norm that comes from the spec's
        query terms. Passages whose bound is below the threshold are pruned before projection.
        """
        passages = split_into_passages(texts.lengths, *PASSAGE_SPECS[spec_id][:2])
        starts, ends = (
            texts.offsets[passages.text] + boundary for boundary in passages[1:]
        )
        squared_idf = np.square(self.space.idf[texts.values], dtype=np.float64)
        total_cumsum, query_cumsum = (
            np.append(0, np.cumsum(weights))
            for weights in (
                squared_idf,
                squared_idf * (self.term_cuts[texts.values] >> spec_id & 1),
            )
        )
        min_weights = self.threshold(spec_id) ** 2 * (
            total_cumsum[ends] - total_cumsum[starts]
        )
        eligible = passages.take(
            query_cumsum[ends] - query_cumsum[starts] >= min_weights
        )
        return _batch_passage_terms(eligible, texts, PASSAGE_SPECS[spec_id].size)

    def cells(self, spec_id: int, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells for a spec."""
        magnitudes = np.abs(vectors)
        axes = (
            magnitudes.argmax(axis=1, keepdims=True)
            if n_probes == 1
            else np.argsort(-magnitudes)[:, :n_probes]
        )
        is_negative = np.take_along_axis(vectors, axes, axis=1) < 0
        return (spec_id * self.n_cells + 2 * axes + is_negative).astype(np.int32)


class CellIndex:
    """In-memory index of queries by cell."""

    def __init__(self, queries: pa.Table, context: SearchContext):
        self._search = context
        self._items = np.asarray(queries["item"])
        vectors = from_binary(queries["vector"], np.int8).values
        self._vectors = vectors.reshape(-1, context.n_cells // 2)
        terms = from_binary(queries["terms"], np.int32)
        query_ids = terms.spread(np.arange(len(queries)))
        self._terms = query_ids * N_TERMS + terms.values
        self._energy = np.bincount(
            query_ids, np.square(context.space.idf[terms.values]), len(queries)
        )
        cells = np.asarray(pc.list_flatten(queries["cells"]))
        order = np.argsort(cells, kind="stable")
        self._cells = cells[order]
        self._members = np.asarray(pc.list_parent_indices(queries["cells"]))[order]

    def candidates(
        self, spec_id: int, passage_keys: pa.RecordBatch, terms: np.ndarray
    ) -> pa.RecordBatch:
        """Return the best match per passage and item, for passages given as rows of ``terms``.

        Latent cosines are approximate, so each match is verified against the exact TF-IDF cosine.
        """
        matches = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        for rows, query_ids, cosines in _rebatch(
            self._close_pairs(spec_id, terms), _RESCORED_PAIRS
        ):
            is_match = self._exact_cosines(
                terms[rows], query_ids
            ) >= self._search.threshold(spec_id)
            matches.append(
                (rows[is_match], self._items[query_ids[is_match]], cosines[is_match])
            )
        rows, item_ids, cosines = map(np.concatenate, zip(*matches))
        order = np.lexsort((-cosines, item_ids, rows))
        best = order[group_offsets(rows[order], item_ids[order])[:-1]]
        columns = [
            *passage_keys.take(rows[best]).columns,
            item_ids[best],
            np.minimum(cosines[best], 1),
        ]
        return pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)

    def _close_pairs(
        self, spec_id: int, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, query, latent cosine) arrays of same-cell pairs meeting the threshold."""
        vectors = self._search.space.project(terms)
        cells = self._search.cells(spec_id, vectors)[:, 0]
        order = np.argsort(cells, kind="stable")
        rows_by_cell = Ragged(order, group_offsets(cells[order]))
        unique_cells = cells[order[rows_by_cell.offsets[:-1]]]
        cell_starts, cell_ends = np.searchsorted(
            self._cells, [unique_cells, unique_cells + 1]
        ).tolist()
        np.rint(np.multiply(vectors, _VECTOR_SCALE, out=vectors), out=vectors)
        threshold = self._search.threshold(spec_id) * _VECTOR_SCALE**2
        for rows, cell_start, cell_end in zip(
            rows_by_cell.rows(), cell_starts, cell_ends
        ):
            batch_size = max(_SCORED_PAIRS // len(rows), 1)
            for start in range(cell_start, cell_end, batch_size):
                query_ids = self._members[start : min(start + batch_size, cell_end)]
                scores = (
                    self._vectors[query_ids].astype(np.float32) @ vectors[rows].T
                ).ravel()
                if len(hits := np.flatnonzero(scores >= threshold)):
                    query_indices, row_indices = np.divmod(hits, len(rows))
                    yield rows[row_indices], query_ids[query_indices], scores[
                        hits
                    ] / _VECTOR_SCALE**2

    def _exact_cosines(self, terms: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        keys = query_ids[:, None] * N_TERMS + terms
        squared_idf = np.square(self._search.space.idf[terms])
        in_query = (
            self._terms.take(np.searchsorted(self._terms, keys), mode="clip") == keys
        )
        return (squared_idf * in_query).sum(axis=1) / np.sqrt(
            squared_idf.sum(axis=1) * self._energy[query_ids]
        )


def close_passages(
    texts_df: DataFrame,
    items_df: DataFrame,
    context: SearchContext,
    n_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Find candidate passages that are similar to a benchmark item.

    The result has columns ``doc_id``, ``text_hash``, ``item``, ``start``, ``end`` and ``cosine``.
    ``items_df`` holds a unique ``item`` ID and its hashed ``words``. ``n_words`` is the approximate
    word count of ``texts_df``. ``shard_bytes`` is both the broadcast size limit for queries and the
    target shard size.
    """
    spark = texts_df.sparkSession
    context_bc = broadcast_with_code(spark, context)

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["words"], _SEARCHED_BYTES // 8):
                yield from context_bc.value.queries(batch[chunk])

    queries_df = materialize_sized(
        items_df.mapInArrow(build_queries, from_arrow_schema(_QUERY_SCHEMA))
    )
    row_bytes = length("terms") + length("vector") + 4 * F.size("cells") + 24
    spec_sizes = (
        queries_df.groupBy("cut")
        .agg(F.sum(row_bytes), F.sum(row_bytes * F.size("cells")))
        .collect()
    )
    broadcast_specs = []
    sharded_specs = {}
    remaining_bytes = shard_bytes
    for spec_id, n_bytes, replicated_bytes in sorted(
        spec_sizes, key=lambda row: row[1]
    ):
        if (remaining_bytes := remaining_bytes - n_bytes) >= 0:
            broadcast_specs.append(spec_id)
        else:
            sharded_specs[spec_id] = replicated_bytes
    queries_bc = spark.sparkContext.broadcast(
        queries_df.where(col("cut").isin(broadcast_specs)).toArrow()
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CellIndex(queries_bc.value, context_bc.value)
        for spec_id, keys, terms in _iter_passage_batches(
            context_bc.value, [*broadcast_specs, *sharded_specs], batches
        ):
            if spec_id in sharded_specs:
                cells = context_bc.value.cells(
                    spec_id, context_bc.value.space.project(terms)
                )[:, 0]
                yield _build_scan_batch(keys, cell=cells, terms=packed(terms))
            else:
                yield _build_scan_batch(index.candidates(spec_id, keys, terms))

    results_df = texts_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    if sharded_specs:
        n_shards = math.ceil(sum(sharded_specs.values()) / shard_bytes)
        sharded_df = queries_df.where(col("cut").isin(list(sharded_specs)))
        results_df = _search_shards(
            results_df,
            sharded_df,
            context_bc,
            n_shards,
            math.ceil(n_words / _WORDS_PER_TASK),
        )
    end = col("start") + lit([spec.size for spec in PASSAGE_SPECS])[col("cut")]
    return results_df.select(
        "doc_id", "text_hash", "item", "start", end.alias("end"), "cosine"
    )


def _search_shards(
    scan_df: DataFrame,
    queries_df: DataFrame,
    context_bc: Broadcast,
    n_shards: int,
    n_tasks: int,
) -> DataFrame:
    """Return the candidates already in ``scan_df`` plus those found by searching its passages.

    A shard is a group of cells, or part of one cell if there are more shards than cells. Each shard
    is replicated to several tasks, and its passages are salted across them. Each task loads the
    shard into memory and streams its passages.
    """
    n_groups = min(n_shards, context_bc.value.n_cells)
    n_parts = math.ceil(n_shards / n_groups)
    n_tasks = max(
        n_tasks, int(scan_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_salts = math.ceil(n_tasks / n_groups)

    groups = array_distinct(transform("cells", lambda cell: cell % n_groups))
    queries_df = queries_df.withColumn("group", explode(groups)).withColumns(
        {
            "part": pmod(xxhash64("item"), n_parts),
            "salt": explode(sequence(lit(0), lit(n_salts - 1))),
        }
    )
    # Existing candidates need no search, so each passes through a single arbitrary task.
    passage_hash = xxhash64("doc_id", "text_hash", "start")
    is_passage = col("cell").isNotNull()
    scan_df = scan_df.withColumns(
        {
            "group": pmod(coalesce("cell", xxhash64(passage_hash)), n_groups),
            "part": explode(sequence(lit(0), is_passage.cast("int") * (n_parts - 1))),
            "salt": pmod(passage_hash, n_salts),
        }
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = []
        for batch in batches:
            n_queries = len(batch) - batch["vector"].null_count
            query_batches.append(batch[:n_queries].select(_QUERY_SCHEMA.names))
            if n_queries < len(batch):
                index = CellIndex(
                    pa.Table.from_batches(query_batches), context_bc.value
                )
                for scan_batch in chain([batch[n_queries:]], batches):
                    yield from _search_passages(scan_batch, index)

    partition_id = (col("group") * n_parts + col("part")) * n_salts + col("salt")
    return (
        queries_df.unionByName(scan_df, allowMissingColumns=True)
        .withColumn("task", partition_id.cast("int"))
        .drop("group", "part", "salt", "cell")
        .repartitionById(n_groups * n_parts * n_salts, "task")
        .sortWithinPartitions(col("vector").isNull())
        .mapInArrow(search_shard, from_arrow_schema(_CANDIDATE_SCHEMA))
    )


def _search_passages(
    scan_batch: pa.RecordBatch, index: CellIndex
) -> Iterator[pa.RecordBatch]:
    yield scan_batch.filter(scan_batch["terms"].is_null()).select(
        _CANDIDATE_SCHEMA.names
    )
    passages = scan_batch.filter(scan_batch["terms"].is_valid())
    for spec_id in pc.unique(passages["cut"]).to_pylist():
        spec_passages = passages.filter(pc.equal(passages["cut"], spec_id))
        terms = from_binary(spec_passages["terms"], np.int32).values.reshape(
            len(spec_passages), -1
        )
        yield index.candidates(
            spec_id, spec_passages.select(list(_PASSAGE_KEY_FIELDS)), terms
        )


def _spec_applies(spec_id: int, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of item lengths for which this is the largest eligible spec of its kind."""
    offset, specs = (
        (0, QUOTE_SPECS)
        if spec_id < len(QUOTE_SPECS)
        else (len(QUOTE_SPECS), PARAPHRASE_SPECS)
    )
    return (
        np.searchsorted([spec.min_words for spec in specs], lengths, "right") - 1
        == spec_id - offset
    )


def _batch_passage_terms(
    passages: Passages, texts: Ragged, width: int
) -> Iterator[tuple[Passages, np.ndarray]]:
    for start in range(0, len(passages.text), _PROJECTED_PASSAGES):
        batch = passages.take(slice(start, start + _PROJECTED_PASSAGES))
        yield batch, batch.terms_in(texts, width)


def _iter_passage_batches(
    context: SearchContext, spec_ids: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (spec ID, passage keys, terms) for each batch of passages across all documents."""
    for batch in batches:
        for chunk in text_slices(batch["text"], _SEARCHED_BYTES):
            doc_keys = batch[chunk].select(["doc_id", "text_hash"])
            texts = words_to_terms(hash_bare_words(batch["text"][chunk]))
            for spec_id in spec_ids:
                for (text_ids, starts, _), terms in context.passages(texts, spec_id):
                    columns = [
                        *doc_keys.take(text_ids).columns,
                        starts,
                        np.full(len(starts), spec_id, np.int32),
                    ]
                    yield spec_id, pa.record_batch(
                        columns, names=list(_PASSAGE_KEY_FIELDS)
                    ), terms


def _build_scan_batch(
    batch: pa.RecordBatch, **extra_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with the scan schema, filling missing columns with nulls."""
    nulls = {field.name: pa.nulls(len(batch), field.type) for field in _SCAN_SCHEMA}
    return pa.record_batch(
        nulls | dict(zip(batch.column_names, batch.columns)) | extra_columns,
        _SCAN_SCHEMA,
    )


def _rebatch(
    batches: Iterable[tuple], batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge and split tuples of column arrays into batches of at most ``batch_size`` rows."""
    buffer, n_buffered = [], 0
    for batch in chain(batches, [None]):
        if batch:
            buffer.append(batch)
            n_buffered += len(batch[0])
        if n_buffered >= batch_size or not batch:
            columns = [np.concatenate(column) for column in zip(*buffer)]
            for start in range(0, n_buffered, batch_size):
                yield tuple(column[start : start + batch_size] for column in columns)
            buffer, n_buffered = [], 0
