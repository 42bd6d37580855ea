"""Exact substring deduplication that co-locates all copies of a window for a string index.

Documents are partitioned into blocks of a few megabytes, with many blocks per task. The full text
is shuffled once and that output is read three times. Between reads, only anchors and candidate
duplicate passages are shuffled:

1. Each block emits its distinct anchors (see :mod:`roadflow.llm.minimizers`).
2. Each anchor bucket finds the anchors shared across documents and returns their routes (shuffle
   keys) to the blocks. Both directions use :mod:`roadflow.llm.relay`.
3. Each block merges the windows of those anchors into passages and sends them by route.
4. Each shard of routes runs the string index over its passages and reports the duplicate spans.
5. Each block removes those spans.

Identical windows have the same anchor and therefore the same route, so the result is exact. To
avoid skew, routing depends on anchor frequency. Rare anchors from the same text region share a
route, which keeps their passages intact. Each common anchor gets its own route. Passages of a
crowded anchor (a hot key) are routed by content hash and deduplicated in rounds: within each block,
across increasingly large groups of blocks, and finally globally. Only the remainder then repeats
this process window by window, which multiplies its size by the window width. Hashes are used only
for routing. The index always decides whether a window occurs in an earlier document.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from roadflow.llm import corpus
from roadflow.llm.arrays import (
    Ragged,
    ranges_to_mask,
    from_binary,
    group_offsets,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    find_runs,
    gather_slices,
    window_hashes,
)
from roadflow.llm.minimizers import Segments, WindowConfig, find_segments
from roadflow.llm.relay import (
    MessageRouter,
    apply_to_groups,
    apply_to_cogroups,
    message_schema,
    unpack_messages,
)
from roadflow.llm.words import Texts
from roadflow.operators.execution import materialize

# Takes passages and their documents' seniority (lower is earlier). Returns a flag per symbol, set
# if the window starting there fits within its passage and also occurs in an earlier document.
Matcher = Callable[[Ragged, np.ndarray], np.ndarray]

SEGMENT_STRIDE = 1024

# The two lowest bits of a route encode its anchor's frequency tier.
UNIQUE, RARE, COMMON, CROWDED = range(4)
_TIER_BITS = 3
_MIN_BLOCK_BYTES, _ROW_BYTES = 2**18, 64
# Windows per batch when hashing, comparing or recording intra-document duplicates.
_CHUNK_SIZE = 2**15

_ANCHOR_DTYPES = {
    "to": np.uint32,
    "block": np.uint32,
    "key": np.uint32,
    "stretch": np.uint32,
    "count": np.uint16,
    "several": np.uint8,
}
_ROUTE_DTYPES = {
    "to": np.uint32,
    "bucket": np.uint32,
    "key": np.uint32,
    "route": np.uint32,
}
# Rows returned to a block: a run of duplicate windows, or position pairs in ``content``. Each pair
# links a window to an earlier copy in the same document, whose match result it inherits.
SPAN_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int64(),
        "n_windows": pa.int64(),
        "content": pa.binary(),
    }
)
# Rows sent to a shard. Rows with a route are passages; the rest are pass-through spans.
_ROUTED_SPAN_SCHEMA = pa.schema(
    [
        *SPAN_SCHEMA,
        ("shard", pa.int32()),
        ("route", pa.int64()),
        ("seniority", pa.int64()),
    ]
)
_RESULT_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class PartitionConfig(NamedTuple):
    """Partitioning settings. None of them affects the results.

    A task holds one block in memory at a time. It processes ``blocks_per_task`` blocks, or fewer if
    the session has more shuffle partitions. ``fan_out`` is passed to :class:`MessageRouter`.
    """

    block_bytes: int = 2**23
    max_rare: int = 64
    max_common: int = 2048
    blocks_per_task: int = 32
    fan_out: int = 256


class IndexBackend(NamedTuple):
    """A string index whose ``match`` receives batches of about ``batch_symbols`` symbols.

    If set, ``match_all`` replaces per-shard matching in the final round. It receives all rows sent
    to the shards and returns all spans, in :data:`SPAN_SCHEMA`.
    """

    match: Matcher
    batch_symbols: int
    match_all: Callable[[DataFrame, MessageRouter], DataFrame] | None = None


def remove_duplicate_spans(
    docs_df: DataFrame,
    window_config: WindowConfig,
    index: IndexBackend,
    remove_symbols: Callable[[Texts, Ragged], pa.Array],
    partition_config: PartitionConfig,
) -> DataFrame:
    """Replace ``text`` with a ``dedup`` struct of ``length``, ``removed`` spans and ``kept`` bytes.

    A symbol is removed if any window covering it also occurs in an earlier document.
    ``remove_symbols`` takes texts and a per-symbol mask, and returns the texts without the flagged
    symbols.
    """
    if not 0 < window_config.gram <= window_config.width:
        raise ValueError("a window must have at least one symbol")
    blocks_df, router = _partition_into_blocks(docs_df, partition_config)
    rounds = _plan_dedup_rounds(
        router.n_nodes, max(partition_config.max_common, partition_config.fan_out)
    )
    # Keep ``match_all`` out of task closures: it launches jobs and uses code executors may lack.
    executor_index = index._replace(match_all=None)
    lowest_tier = CROWDED if index.match_all else RARE
    stages = _DedupStages(
        window_config,
        executor_index,
        remove_symbols,
        partition_config,
        router,
        rounds,
        lowest_tier,
    )
    blocks = router.by("block", blocks_df)

    anchors = router.deliver(
        apply_to_groups(blocks, stages.list_anchors, message_schema(_ANCHOR_DTYPES)),
        _ANCHOR_DTYPES,
    )
    routes = router.deliver(
        apply_to_groups(anchors, stages.route_anchors, message_schema(_ROUTE_DTYPES)),
        _ROUTE_DTYPES,
    )
    routed_df = apply_to_cogroups(
        blocks, routes, stages.send_passages, from_arrow_schema(_ROUTED_SPAN_SCHEMA)
    )
    for round_index in range(len(rounds)):
        if index.match_all and round_index == len(rounds) - 1:
            routed_df = index.match_all(routed_df, router)
        else:
            routed_df = apply_to_groups(
                router.by("shard", routed_df),
                partial(stages.match_shard, round_index),
                routed_df.schema,
            )
    spans = router.by("block", routed_df.select(*SPAN_SCHEMA.names))
    result_schema = StructType([blocks_df.schema["row"]]).add(
        "dedup", from_arrow_type(_RESULT_TYPE)
    )
    return (
        apply_to_cogroups(blocks, spans, stages.cut_spans, result_schema)
        .select(col("row").withField("dedup", col("dedup")).alias("row"))
        .select("row.*")
    )


def build_span_table(
    passages: pa.Table | pa.RecordBatch, duplicate_mask: Ragged
) -> pa.Table:
    """Build a :data:`SPAN_SCHEMA` table from passages and their per-symbol duplicate mask."""
    starts, ends = find_runs(duplicate_mask.values, duplicate_mask.offsets)
    passage_indices = np.searchsorted(duplicate_mask.offsets, starts, "right") - 1
    positions = (
        np.asarray(passages["start"])[passage_indices]
        + starts
        - duplicate_mask.offsets[passage_indices]
    )
    columns = [
        passages["block"].take(passage_indices),
        positions,
        ends - starts,
        pa.nulls(len(starts)),
    ]
    return pa.table(columns, schema=SPAN_SCHEMA)


def _partition_into_blocks(
    docs_df: DataFrame, config: PartitionConfig
) -> tuple[DataFrame, MessageRouter]:
    """Assign documents to blocks and return them with a router for those blocks.

    The output columns are ``block``, ``seniority``, ``text`` and a ``row`` struct of the rest. The
    block count keeps each block small and, unless the corpus is tiny, utilizes the whole cluster.
    Rows are hash-partitioned by ID and text, so task retries are deterministic. If duplicates of
    one row would overflow a block, rows are given unique IDs, materialized, and partitioned by
    those IDs instead.
    """
    keyed_df = docs_df.select(
        xxhash64(corpus.doc_id(), corpus.text()).alias("lot"),
        corpus.seniority(),
        corpus.text(),
        struct("*").dropFields("text").alias("row"),
    )
    row_size = octet_length("text") + _ROW_BYTES
    key_sizes_df = keyed_df.groupBy("lot").agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    totals = key_sizes_df.agg(F.sum("all"), F.max(col("all") - col("one"))).first()
    n_bytes, max_duplicate_bytes = (total or 1 for total in totals)
    if max_duplicate_bytes > config.block_bytes:
        keyed_df = materialize(
            keyed_df.withColumn("lot", xxhash64(monotonically_increasing_id()))
        )
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_parallelism = min(n_partitions, n_bytes / _MIN_BLOCK_BYTES)
    n_blocks = math.ceil(max(n_bytes / config.block_bytes, min_parallelism))
    n_tasks = max(
        math.ceil(n_blocks / config.blocks_per_task), min(n_partitions, n_blocks)
    )
    keyed_df = keyed_df.withColumn("block", pmod("lot", n_blocks).cast("int")).drop(
        "lot"
    )
    return keyed_df, MessageRouter(n_blocks, n_tasks, config.fan_out)


class _DedupRound(NamedTuple):
    """A round that deduplicates crowded passages of up to ``n_windows`` across ``n_blocks``."""

    n_windows: int
    n_blocks: int


def _plan_dedup_rounds(n_blocks: int, fan_in: int) -> tuple[_DedupRound, ...]:
    """Plan passage-level, then window-level rounds, each co-locating at most ``fan_in`` copies."""
    group_sizes = [fan_in]
    while group_sizes[-1] < n_blocks:
        group_sizes.append(group_sizes[-1] * fan_in)
    return tuple(
        _DedupRound(n_windows, group_size)
        for n_windows in (SEGMENT_STRIDE, 1)
        for group_size in group_sizes
    )


class _Block(NamedTuple):
    """A block's encoded documents, earliest first, with its segments and their anchor keys."""

    number: int
    seniority: np.ndarray
    symbols: Ragged
    segments: Segments
    keys: np.ndarray

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.symbols.offsets, positions, "right") - 1

    def seniority_at(self, positions: np.ndarray) -> np.ndarray:
        return self.seniority[self.document_at(positions)]


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that positions are stable across reads."""
    return block.sort_by([("seniority", "ascending"), ("text", "ascending")])


def _group_positions_by_key(keys: np.ndarray) -> Ragged:
    """Return one row of positions per distinct key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    return Ragged(order, group_offsets(keys[order]))


def _expand_group_values(groups: Ragged, group_values: np.ndarray) -> np.ndarray:
    """Scatter each group's value to its positions, inverting :func:`_group_positions_by_key`."""
    values = np.empty(len(groups.values), group_values.dtype)
    values[groups.values] = groups.spread(group_values)
    return values


def _select_representatives(passages: Ragged, seniority: np.ndarray) -> np.ndarray:
    """Return the index of the representative to match in place of each passage.

    Identical passages share one representative for the earliest document and one for all others.
    """
    content_ids = np.asarray(passages.to_binary().dictionary_encode().indices)
    min_seniority = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_seniority, content_ids, seniority)
    group_ids = 2 * content_ids + (seniority > min_seniority[content_ids])
    first_indices = np.full(2 * len(content_ids), len(content_ids))
    np.minimum.at(first_indices, group_ids, np.arange(len(content_ids)))
    return first_indices[group_ids]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages. Block, bucket and shard IDs are all router node IDs.

    Shards match routes at or above ``lowest_tier`` and pass the rest through.
    """

    windows: WindowConfig
    index: IndexBackend
    cut: Callable[[Texts, Ragged], pa.Array]
    sizing: PartitionConfig
    relay: MessageRouter
    rounds: tuple[_DedupRound, ...]
    lowest_tier: int

    def list_anchors(self, documents: pa.Table) -> pa.Table:
        """Pack the block's distinct anchors into messages for their buckets."""
        block = self._read(documents)
        doc_indices = block.document_at(block.segments.starts)
        region_indices = (
            block.segments.starts - block.symbols.offsets[doc_indices]
        ) // SEGMENT_STRIDE
        region_hashes = mix64(
            mix64(block.seniority.view(np.uint64))[doc_indices]
            + region_indices.view(np.uint64)
        )
        order = np.argsort(block.keys)
        offsets = group_offsets(block.keys[order])
        first_indices, last_indices = (
            ufunc.reduceat(order, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        keys = block.keys[first_indices]
        seniority = block.seniority[doc_indices]
        return self.relay.pack(
            block.number,
            {
                "to": keys >> 32,
                "block": np.full(len(first_indices), block.number, np.uint32),
                "key": keys,
                "stretch": region_hashes[first_indices],
                "count": np.minimum(np.diff(offsets), 2**16 - 1),
                "several": seniority[first_indices] != seniority[last_indices],
            },
            _ANCHOR_DTYPES,
        )

    def route_anchors(self, messages: pa.Table) -> pa.Table:
        """Assign routes to a bucket's shared anchors and pack them for their source blocks."""
        bucket_id = messages["node"][0].as_py()
        anchors = unpack_messages(messages, _ANCHOR_DTYPES)
        groups = _group_positions_by_key(anchors["key"])

        def reduce_by_key(field: str, ufunc: np.ufunc) -> np.ndarray:
            return ufunc.reduceat(
                anchors[field][groups.values], groups.offsets[:-1], dtype=np.int64
            )

        tier_thresholds = [self.sizing.max_rare, self.sizing.max_common]
        tiers = RARE + np.searchsorted(tier_thresholds, reduce_by_key("count", np.add))
        is_shared = groups.lengths + reduce_by_key("several", np.add) > 1
        anchor_keys = anchors["key"][groups.values[groups.offsets[:-1]]]
        route_keys = np.where(
            tiers == RARE, reduce_by_key("stretch", np.minimum), anchor_keys
        )
        routes = _expand_group_values(
            groups, np.where(is_shared, route_keys & ~_TIER_BITS | tiers, UNIQUE)
        )
        shared_indices = np.flatnonzero(routes)
        return self.relay.pack(
            bucket_id,
            {
                "to": anchors["block"][shared_indices],
                "bucket": np.full(len(shared_indices), bucket_id),
                "key": anchors["key"][shared_indices],
                "route": routes[shared_indices],
            },
            _ROUTE_DTYPES,
        )

    def send_passages(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit windows with shared anchors as passages, or as spans if resolved in the block."""
        block = self._read(documents)
        route_records = unpack_messages(messages, _ROUTE_DTYPES)
        keys = route_records["bucket"].astype(np.uint64) << 32 | route_records["key"]
        matched_routes = pc.take(
            route_records["route"], pc.index_in(block.keys, pa.array(keys))
        )
        routes = np.asarray(matched_routes.fill_null(UNIQUE))
        tiers = np.zeros(len(block.symbols.values), np.uint8)
        tiers[block.symbols.starts_window(self.windows.width)] = np.repeat(
            routes.astype(np.uint8) & _TIER_BITS,
            block.segments.ends - block.segments.starts,
        )

        is_local_duplicate = self._match_in_block(block, routes, tiers >= COMMON)
        tiers[is_local_duplicate] = UNIQUE
        crowded_passages, duplicate_pairs = self._crowded_passages(
            block, routes, tiers == CROWDED
        )
        tiers[tiers == CROWDED] = UNIQUE
        starts, ends = find_runs(is_local_duplicate)
        passthrough_spans = pa.concat_tables(
            [
                pa.table({"start": starts, "n_windows": ends - starts}),
                pa.table({"content": duplicate_pairs}),
            ],
            promote_options="default",
        )
        return self._addressed(
            self.rounds[0],
            self._passages(block, *self._runs_by_route(block, routes, tiers)),
            crowded_passages,
            passthrough_spans.append_column(
                "block", [np.full(len(passthrough_spans), block.number, np.int32)]
            ),
        )

    def match_shard(self, round_index: int, rows: pa.Table) -> pa.Table:
        """Run one round on a shard, emitting duplicate spans and unresolved crowded windows."""
        should_match = (
            np.asarray(rows["route"].fill_null(UNIQUE)) & _TIER_BITS >= self.lowest_tier
        )
        passages = rows.filter(should_match)
        duplicate_mask = self._match(passages, whole_routes=True)
        tables = rows.filter(~should_match), build_span_table(passages, duplicate_mask)
        if round_index == len(self.rounds) - 1:
            return self._addressed(self.rounds[round_index], *tables)
        next_round = self.rounds[round_index + 1]
        return self._addressed(
            next_round, self._still_open(passages, duplicate_mask, next_round), *tables
        )

    def cut_spans(self, documents: pa.Table, spans: pa.Table) -> pa.Table:
        """Remove the symbols covered by duplicate windows from the block's documents."""
        documents = _sort_block(documents)
        offsets = self.windows.encode(documents["text"]).offsets
        duplicate_mask = _window_mask(
            spans.filter(spans["content"].is_null()), offsets[-1]
        )
        copy_positions, original_positions = (
            from_binary(spans["content"], np.uint32).values.reshape(-1, 2).T
        )
        duplicate_mask[copy_positions] = duplicate_mask[original_positions]
        starts, ends = find_runs(duplicate_mask)
        removal_mask = ranges_to_mask(
            starts, ends + self.windows.width - 1, offsets[-1]
        )

        starts, ends = find_runs(removal_mask, offsets)
        starts_by_doc = Ragged(starts, np.searchsorted(starts, offsets))
        doc_offsets = starts_by_doc.spread(offsets[:-1])
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        columns = [
            np.diff(offsets),
            starts_by_doc._replace(values=removed_spans).to_lists(),
            self.cut(documents["text"], Ragged(removal_mask, offsets)),
        ]
        dedup = pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))
        return pa.table({"row": documents["row"], "dedup": dedup})

    def _read(self, documents: pa.Table) -> _Block:
        documents = _sort_block(documents.drop_columns("row"))
        symbols = self.windows.encode(documents["text"])
        segments = find_segments(symbols, self.windows)
        # A key is a bucket ID plus 32 hash bits. Collisions only shuffle a few extra passages.
        keys = segments.anchors % np.uint64(self.relay.n_nodes << 32)
        block_id = documents["block"][0].as_py()
        seniority = np.asarray(documents["seniority"])
        return _Block(block_id, seniority, symbols, segments, keys)

    def _runs_by_route(
        self, block: _Block, routes: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and route of each run of windows in ``mask`` that share a route.

        ``routes`` has one entry per segment. Runs never exceed ``SEGMENT_STRIDE`` windows or cross
        a document boundary.
        """
        change_indices = group_offsets(routes)[:-1]
        boundaries = block.segments.starts[change_indices]
        starts, ends = find_runs(
            mask, np.append(boundaries, block.symbols.offsets), SEGMENT_STRIDE
        )
        return (
            starts,
            ends,
            routes[change_indices][np.searchsorted(boundaries, starts, "right") - 1],
        )

    def _passages(
        self, block: _Block, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray
    ) -> pa.Table:
        symbols = gather_slices(
            block.symbols.values, starts, ends + self.windows.width - 1
        )
        return pa.table(
            {
                "block": np.full(len(starts), block.number, np.int32),
                "start": starts,
                "content": symbols.to_binary(),
                "route": routes.astype(np.int64),
                "seniority": block.seniority_at(starts),
            }
        )

    def _match_in_block(
        self, block: _Block, routes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Flag the windows in ``mask`` that the index identifies as duplicates within the block."""
        passages = self._passages(block, *self._runs_by_route(block, routes, mask))
        # A crowded route may fill the whole block, so allow batches to split between any passages.
        duplicate_mask = self._match(passages, whole_routes=False)
        return _window_mask(build_span_table(passages, duplicate_mask), len(mask))

    def _match(self, passages: pa.Table, whole_routes: bool) -> Ragged:
        """Run the index on passages batched by route and return a per-symbol duplicate mask.

        At most two copies of a passage are indexed, and single-document routes are skipped.
        """
        symbols = from_binary(passages["content"], self.windows.dtype)
        seniority = np.asarray(passages["seniority"])
        routes = np.asarray(passages["route"])
        lengths = symbols.lengths
        representatives = _select_representatives(symbols, seniority)
        candidates = np.flatnonzero(representatives == np.arange(len(representatives)))
        route_groups = _group_positions_by_key(routes[candidates])
        candidates = candidates[route_groups.values]
        group_starts = route_groups.offsets[:-1]
        candidate_seniority = seniority[candidates]
        has_multiple_docs = np.minimum.reduceat(
            candidate_seniority, group_starts
        ) < np.maximum.reduceat(candidate_seniority, group_starts)
        candidates = candidates[route_groups.spread(has_multiple_docs)]

        boundaries = group_offsets(routes[candidates] if whole_routes else candidates)
        offsets = lengths_to_offsets(lengths[candidates])
        # Skipped passages share the all-false mask at offset 0.
        masks = [np.zeros(lengths.max(initial=0), bool)]
        starts = np.zeros_like(lengths)
        starts[candidates] = len(masks[0]) + offsets[:-1]
        for chunk in chunk_by_size(
            np.diff(offsets[boundaries]), self.index.batch_symbols
        ):
            batch_indices = candidates[boundaries[chunk.start] : boundaries[chunk.stop]]
            batch = gather_slices(
                symbols.values,
                symbols.offsets[batch_indices],
                symbols.offsets[batch_indices + 1],
            )
            masks.append(self.index.match(batch, seniority[batch_indices]))
        starts = starts[representatives]
        ordered_masks = gather_slices(
            np.concatenate(masks).view(np.uint8), starts, starts + lengths
        )
        return ordered_masks._replace(values=ordered_masks.values.view(bool))

    def _still_open(
        self, passages: pa.Table, duplicate_mask: Ragged, next_round: _DedupRound
    ) -> pa.Table:
        """Build the next round's passages from crowded windows not yet flagged as duplicates."""
        symbols = from_binary(passages["content"], self.windows.dtype)
        width = self.windows.width
        is_crowded = symbols.spread(
            np.asarray(passages["route"]) & _TIER_BITS == CROWDED
        )
        is_unresolved = (
            is_crowded & symbols.starts_window(width) & ~duplicate_mask.values
        )
        starts, ends = find_runs(is_unresolved, symbols.offsets, next_round.n_windows)
        passage_indices = np.searchsorted(symbols.offsets, starts, "right") - 1
        hashes = self._hashes(symbols.values, is_unresolved)
        return pa.table(
            {
                "block": passages["block"].take(passage_indices),
                "start": np.asarray(passages["start"])[passage_indices]
                + starts
                - symbols.offsets[passage_indices],
                "content": gather_slices(
                    symbols.values, starts, ends + width - 1
                ).to_binary(),
                "route": _routes_by_content(hashes, ends - starts),
                "seniority": passages["seniority"].take(passage_indices),
            }
        )

    def _hashes(self, symbols: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Hash each window selected by ``mask``."""
        width, (starts, ends) = self.windows.width, find_runs(
            mask, max_length=SEGMENT_STRIDE
        )
        hashes = [np.empty(0, np.uint64)]
        for chunk in chunk_by_size(ends - starts + width, _CHUNK_SIZE):
            passages = gather_slices(symbols, starts[chunk], ends[chunk] + width - 1)
            chunk_hashes = window_hashes(passages.values, width)
            hashes.append(
                chunk_hashes[passages.starts_window(width)[: len(chunk_hashes)]]
            )
        return np.concatenate(hashes)

    def _crowded_passages(
        self, block: _Block, routes: np.ndarray, mask: np.ndarray
    ) -> tuple[pa.Table, pa.Array]:
        """Deduplicate the windows in ``mask`` within each document.

        Returns passages for first occurrences and (copy, original) position pairs for the rest.
        """
        symbols = block.symbols.values
        width = self.windows.width
        positions = np.flatnonzero(mask)
        hashes = self._hashes(symbols, mask)

        seniority = block.seniority_at(positions)
        hash_groups = _group_positions_by_key(hashes + mix64(seniority.view(np.uint64)))
        first_indices = _expand_group_values(
            hash_groups, hash_groups.values[hash_groups.offsets[:-1]]
        )
        is_duplicate = (positions[first_indices] < positions) & (
            seniority[first_indices] == seniority
        )
        encoded_pairs = []
        for start in range(0, len(positions), _CHUNK_SIZE):
            candidates = start + np.flatnonzero(
                is_duplicate[start : start + _CHUNK_SIZE]
            )
            position_pairs = np.column_stack(
                [positions[candidates], positions[first_indices[candidates]]]
            )
            window_pairs = sliding_window_view(symbols, width)[position_pairs]
            is_duplicate[candidates] = (window_pairs[:, 0] == window_pairs[:, 1]).all(
                axis=1
            )
            encoded_pairs.append(
                position_pairs[is_duplicate[candidates]].astype(np.uint32).tobytes()
            )

        send_mask = np.zeros_like(mask)
        send_mask[positions] = ~is_duplicate
        starts, ends, _ = self._runs_by_route(block, routes, send_mask)
        content_routes = _routes_by_content(hashes[~is_duplicate], ends - starts)
        return self._passages(block, starts, ends, content_routes), pa.array(
            encoded_pairs, pa.binary()
        )

    def _addressed(self, dedup_round: _DedupRound, *tables: pa.Table) -> pa.Table:
        """Concatenate tables and assign each row's shard for a round. Spans use their block ID."""
        rows = pa.concat_tables(
            [_ROUTED_SPAN_SCHEMA.empty_table(), *tables], promote_options="default"
        )
        routes = np.asarray(rows["route"].fill_null(UNIQUE))
        block_ids = np.asarray(rows["block"])
        group_ids = (
            block_ids.astype(np.uint64)
            // dedup_round.n_blocks
            * (routes & _TIER_BITS == CROWDED)
        )
        shard_hashes = mix64(mix64(routes.view(np.uint64)) + group_ids)
        shard_ids = (shard_hashes % np.uint64(self.relay.n_nodes)).astype(np.int32)
        shard_ids = np.where(routes == UNIQUE, block_ids, shard_ids)
        return rows.set_column(
            _ROUTED_SPAN_SCHEMA.get_field_index("shard"), "shard", [shard_ids]
        )


def _routes_by_content(hashes: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Compute a ``CROWDED`` route per passage from its window hashes, given in passage order."""
    return (np.add.reduceat(hashes, lengths_to_offsets(n_windows)[:-1]) | CROWDED).view(
        np.int64
    )


def _window_mask(spans: pa.Table, size: int) -> np.ndarray:
    starts = np.asarray(spans["start"])
    return ranges_to_mask(starts, starts + np.asarray(spans["n_windows"]), size)
