"""Pack tokenized documents into training sequences using the minimum bin slack heuristic."""

from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_set,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import corpus
from roadflow.llm.arrays import release_memory
from roadflow.llm.tokens import TextEncoder
from roadflow.llm.words import text_slices

_ENCODED_BYTES = 2**24
_TOKENS_PER_BATCH = 2**20
_SEQUENCES_PER_TASK = 2**33
_ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 8,
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` in the document, its ``length``,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, and its ``ids`` as little-endian
    uint32 values. Each partition is packed independently with :func:`fill_sequences`, so there is
    no shuffle and a failed task can simply be retried. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``eos_id``. Every row is packed, even if its id is null or
    duplicated, and pieces of equal length are used in FIFO order. Other columns are ignored.
    ``tokenizer_file`` is the path to a ``tokenizers`` definition on the driver.
    Texts are never truncated, and empty input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for table in _rebatch(batches):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            yield from _tokenize_documents(encoder, table, eos_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            tokenize_batches(batches), capacity, max_slack, pool_size
        )
        yield from _iter_piece_batches(
            sequences, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        release_memory()

    texts = docs.select(corpus.doc_id(), corpus.valid_utf8_text())
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build ``sequence_id``, ``n_tokens`` and padded ``ids`` from stored :func:`pack_documents` rows.

    A sequence is padded to ``capacity`` unless its length is a power of two. Each aggregation group
    holds at most one sequence, regardless of document length. Pieces are deduplicated, and those
    with a null ``sequence_id``, ``offset`` or ``ids`` are dropped. Other columns are ignored, and
    empty input returns no rows.
    """
    ordered_ids = sort_array(collect_set(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        "ids", capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        pieces.select("sequence_id", "offset", "ids")
        .dropna()
        .groupBy("sequence_id")
        .agg(concatenated_ids.alias("ids"))
        .selectExpr("sequence_id", f"length(ids) DIV {_ID_BYTES} AS n_tokens", "ids")
        .withColumn(
            "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
        )
    )


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack every token exactly once. Only the last sequence may have over ``max_slack`` free slots.

    Each document is split into as many full sequences as possible, and its remainder is buffered in
    a pool of ``pool_size`` pieces. The longest remainder starts a sequence, and
    :func:`solve_subset_sum` selects the rest. A remainder is split only if no combination of whole
    remainders fills the sequence to within ``max_slack``.
    """
    pool = _PiecePool()
    for piece in documents:
        while len(piece.ids) >= capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        if len(piece.ids):
            pool.add(piece._replace(ids=piece.ids.copy()))
        while pool.size > max(pool_size, capacity):
            yield pool.take_sequence(capacity, max_slack)
    while pool.size:
        yield pool.take_sequence(capacity, max_slack)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Return how many of each length to use to get closest to ``target`` without exceeding it.

    ``length_counts`` holds ``(length, available count)`` pairs. Bit ``s`` of ``reachable`` is set
    if some subset sums to ``s``. Earlier lengths are preferred, and the search stops as soon as
    ``target`` can be reached exactly.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for length, n_available in length_counts:
        history.append((length, reachable))
        for _ in range(min(n_available, target // length)):
            reachable |= (reachable << length) & target_mask
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    counts = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] += 1
    return counts


class _PiecePool:
    """Buffer of unpacked pieces, with one FIFO queue per length."""

    def __init__(self):
        self._queues: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        self.size = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._queues:
            insort(self._lengths, len(piece.ids))
        self._queues.setdefault(len(piece.ids), deque()).append(piece)
        self.size += 1

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        sequence = [self._take(self._lengths[-1])]
        slack = capacity - len(sequence[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        length_counts = (
            (length, len(self._queues[length])) for length in candidate_lengths
        )
        for length in solve_subset_sum(length_counts, slack).elements():
            sequence.append(self._take(length))
            slack -= length
        if slack > max_slack and self.size:
            head, remainder = self._take(self._lengths[0]).cut(slack)
            sequence.append(head)
            self.add(remainder)
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._queues[length].popleft()
        if not self._queues[length]:
            del self._queues[length]
            self._lengths.remove(length)
        self.size -= 1
        return piece


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables large enough for most words to repeat."""
    buffer, n_bytes = [], 0
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            buffer.append(batch[text_slice])
            n_bytes += buffer[-1].nbytes
            if n_bytes >= _ENCODED_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokenize_documents(
    encoder: TextEncoder, docs: pa.Table, eos_id: int
) -> Iterator[Piece]:
    encoded = encoder.encode(docs["text"])
    eos_token = np.array([eos_id], "<u4")
    release_memory()
    for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoded.rows()):
        yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos_token]))


def _iter_piece_batches(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[pa.RecordBatch]:
    rows, n_tokens = [], 0
    for sequence_id, sequence in zip(count(first_id), sequences):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
        n_tokens += offset
        if n_tokens >= _TOKENS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
            rows, n_tokens = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
