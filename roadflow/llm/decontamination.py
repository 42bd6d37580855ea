"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval."""

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import corpus, latent
from roadflow.llm.arrays import from_binary, concat_rows
from roadflow.llm.corpus import ROW_KEY
from roadflow.llm.evidence import SLACK_WORDS, Item
from roadflow.llm.item_index import ItemIndex
from roadflow.llm.latent import hashes_to_term_ids
from roadflow.llm.latent_search import (
    SearchContext,
    close_passages,
    build_term_spec_masks,
)
from roadflow.llm.words import hash_bare_words, text_slices
from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import MAX_BROADCAST_BYTES, lookup_join

# Number of trailing words used as the answer when an item has no explicit one.
CLOSING_WORDS = 8
# A match below both the word and the byte threshold may be coincidental.
CHANCE_WORDS, CHANCE_BYTES = 3, 20

# Approximate maximum number of items verified against a document at a time.
_JUDGED_ITEMS = 4096
_LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "cosine": pa.float64(),
        "subsequence": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "may_be_chance": pa.bool_(),
    }
)


class RetrievalConfig(NamedTuple):
    """Settings for candidate retrieval.

    The latent space has ``rank`` dimensions and twice as many cells. It is fitted on all benchmark
    and corpus passages. A passage is a paraphrase candidate if its cosine similarity to the item is
    at least ``min_cosine`` and it lies in one of the item's ``probes`` nearest cells.
    ``shard_bytes`` caps the index shard held by the driver or a task, and does not affect results.
    """

    rank: int = 128
    min_cosine: float = 0.35
    probes: int = 32
    shard_bytes: int = MAX_BROADCAST_BYTES


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` item that it leaks.

    ``benchmark`` has an integer ``item_id``, ``text`` and, optionally, ``answer``. IDF is computed
    over all documents. :mod:`roadflow.llm.latent_search` then searches all passages for every item
    with at least one word, and :class:`roadflow.llm.evidence.Item` verifies each candidate in a
    window 64 words longer than the item and its answer. Verbatim copies are always found;
    paraphrases may be missed, which :func:`audit_leaks` can measure. ASCII case and all punctuation
    are ignored, and in scripts without spaces each character is a word. The corpus is scanned four
    times regardless of benchmark size: to compute IDF, fit, search and fetch the candidates.

    Each row has ``doc_id``, ``text_hash``, ``item_id``, the ``start`` word offset and ``cosine`` of
    the most similar passage, the evidence (``subsequence``, ``overlap`` and ``has_answer``), and a
    ``may_be_chance`` flag for matches short enough to be coincidental. Ties go to the earliest
    passage. Null and empty texts never match, and items are deduplicated. Ids may be null. Other
    columns are ignored. Texts are never truncated, and empty input produces no rows.
    """
    texts = _select_texts(docs)
    items = _items(benchmark)
    idf, n_passages = latent.compute_idf(texts)
    n_items, n_item_words = items.agg(count("*"), F.sum("n_words")).first()
    n_item_passages = max((n_item_words or 0) / latent.STRIDE, n_items)
    term_spec_masks = build_term_spec_masks(items)
    space = latent.fit_latent_space(
        latent.materialize_passages(items, n_item_passages),
        latent.extract_passages(texts),
        n_passages,
        np.flatnonzero(term_spec_masks),
        idf,
        retrieval.rank,
    )
    context = SearchContext(
        space, term_spec_masks, retrieval.min_cosine, retrieval.probes
    )
    n_words = n_passages * latent.STRIDE
    candidates = close_passages(texts, items, context, n_words, retrieval.shard_bytes)
    candidate_texts = _join_candidates_to_texts(
        texts, items, materialize_sized(candidates), n_items // _JUDGED_ITEMS + 1
    )
    verify = partial(_verify_candidates, docs.sparkSession.sparkContext.broadcast(idf))
    return candidate_texts.mapInArrow(verify, from_arrow_schema(_LEAKS))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    even_by_chance: bool = False,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, leaving the rest unchanged.

    An item such as "Yes" would match most of a corpus, so possibly coincidental matches are
    dropped only if ``even_by_chance`` is set.
    """
    leaks = find_leaks(docs, benchmark, retrieval)
    return corpus.drop_rows_by_key(
        docs, leaks if even_by_chance else leaks.where("NOT may_be_chance")
    )


def audit_leaks(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = 2**20
) -> DataFrame:
    """Find leaks by exhaustively checking every window, to measure recall on a sample.

    The output schema and edge-case handling match :func:`find_leaks`, minus ``start`` and
    ``cosine``. Uses an exact index of the items' words, and scans ``docs`` once per ``block_bytes``
    of benchmark data.
    """
    texts = _select_texts(docs)
    items = _items(benchmark)
    idf, _ = latent.compute_idf(texts)
    (n_bytes,) = items.agg(F.sum(length("words") + length("answer") + 64)).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    results = []
    for block_id in range(n_blocks):
        block = (
            items.where(pmod(xxhash64("item"), n_blocks) == block_id)
            .drop("text")
            .toArrow()
        )
        shared = docs.sparkSession.sparkContext.broadcast((block, idf))
        leaks = texts.mapInArrow(
            partial(_verify_all_windows, shared), from_arrow_schema(_LEAKS)
        )
        results.append(materialize_sized(leaks.drop("start", "cosine")))
        shared.destroy()
    return reduce(DataFrame.union, results)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text())


def _items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate and encode the benchmark items, dropping those with no words.

    Each row includes the :class:`_EncodedItem` fields and a surrogate key, ``item``.
    """

    @arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        return concat_rows(
            hash_bare_words(texts[chunk]) for chunk in text_slices(texts)
        ).to_binary()

    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    distinct_items = benchmark.select(
        col("item_id").cast("long"),
        corpus.text(),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    ).distinct()
    encoded_items = materialize_sized(
        distinct_items.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "text",
            hash_words("text").alias("words"),
            hash_words("answer").alias("answer"),
            octet_length("text").alias("text_bytes"),
            octet_length("answer").alias("answer_bytes"),
        )
    )
    return encoded_items.withColumn("n_words", expr("length(words) DIV 8")).where(
        "n_words > 0"
    )


class _EncodedItem(NamedTuple):
    """A serialised benchmark item: its id, hashed words and answer, and original byte lengths."""

    item_id: int | None
    words: bytes
    answer: bytes
    text_bytes: int
    answer_bytes: int


class _LeakVerifier:
    """Checks documents for leaks of a single benchmark item."""

    def __init__(self, item: _EncodedItem, idf: np.ndarray):
        words, answer = (
            np.frombuffer(buffer, np.uint64) for buffer in (item.words, item.answer)
        )
        self._sought = item
        self._n_words = len(words)
        self._n_answer = len(answer)
        self.width = len(words) + len(answer) + SLACK_WORDS
        answer = answer if len(answer) else words[-CLOSING_WORDS:]
        self._item = Item(
            words.tolist(), idf[hashes_to_term_ids(words)].tolist(), answer.tolist()
        )

    def leak(
        self, text: np.ndarray, window_ranges: Iterable[tuple[int, int]]
    ) -> dict | None:
        """Return the strongest leak evidence in the given windows, or None if there is none.

        ``window_ranges`` holds inclusive ``(first, last)`` ranges of window start offsets.
        """
        best = None
        for first, last in window_ranges:
            words = text[first : last + self.width].tolist()
            best, _ = self._item.best_stretch(words, self.width, best) or (best, None)
        if not best:
            return None
        n_words = self._n_words + best.has_answer * self._n_answer
        n_bytes = self._sought.text_bytes + best.has_answer * self._sought.answer_bytes
        may_be_chance = n_words < CHANCE_WORDS and n_bytes < CHANCE_BYTES
        return {
            "item_id": self._sought.item_id,
            **best._asdict(),
            "may_be_chance": may_be_chance,
        }


def _join_candidates_to_texts(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, n_buckets: int
) -> DataFrame:
    """Inner-join texts to ``cases``, an array of candidate items and their similar passages."""
    passages = sort_array(collect_set(struct("start", "end", "cosine")))
    per_item = candidates.groupBy(*ROW_KEY, "item").agg(passages.alias("passages"))
    candidate = struct(struct(*_EncodedItem._fields).alias("sought"), "passages")
    per_text = (
        lookup_join(per_item, items, ["item"], "inner")
        .groupBy(*ROW_KEY, pmod(xxhash64("item"), n_buckets).alias("lane"))
        .agg(collect_list(candidate).alias("cases"))
    )
    keys = corpus.broadcast_if_small(candidates.select(*ROW_KEY).distinct())
    return lookup_join(
        lookup_join(texts, keys, ROW_KEY, "semi"),
        per_text.hint("merge"),
        ROW_KEY,
        "inner",
    )


def _verify_candidates(
    idf: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_verifier = lru_cache(_JUDGED_ITEMS)(lambda item: _LeakVerifier(item, idf.value))
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            texts = hash_bare_words(batch["text"][chunk]).rows()
            leaks = []
            for text, row in zip(
                texts, batch[chunk].select([*ROW_KEY, "cases"]).to_pylist()
            ):
                for candidate in row.pop("cases"):
                    verifier = get_verifier(_EncodedItem(**candidate["sought"]))
                    if leak := verifier.leak(
                        text,
                        _overlapping_window_ranges(
                            candidate["passages"], verifier.width
                        ),
                    ):
                        closest = max(
                            candidate["passages"], key=lambda passage: passage["cosine"]
                        )
                        leaks.append(
                            row
                            | leak
                            | closest
                            | {"cosine": round(closest["cosine"], 3)}
                        )
            yield pa.RecordBatch.from_pylist(leaks, _LEAKS)


def _overlapping_window_ranges(
    passages: list[dict], width: int
) -> list[tuple[int, int]]:
    """Return merged, inclusive start ranges of the windows overlapping the sorted passages."""
    merged = []
    for passage in passages:
        first = max(passage["start"] - width + 1, 0)
        last = passage["end"] - 1
        if merged and first <= merged[-1][1]:
            first = merged[-1][0]
            last = max(merged.pop()[1], last)
        merged.append((first, last))
    return merged


def _verify_all_windows(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, idf = shared.value
    items = [
        _EncodedItem(**row) for row in block.select(_EncodedItem._fields).to_pylist()
    ]
    words, answers = (
        from_binary(block[name], np.uint64) for name in ("words", "answer")
    )
    index = ItemIndex(words, idf, words.lengths + answers.lengths + SLACK_WORDS)
    get_verifier = cache(lambda item_idx: _LeakVerifier(items[item_idx], idf))
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words, ranges_by_pair = hash_bare_words(batch["text"][chunk]), {}
            for text_idx, item_idx, first, last in index.candidates(words):
                ranges_by_pair.setdefault((text_idx, item_idx), []).append(
                    (first, last)
                )
            keys, texts = batch[chunk].select(ROW_KEY).to_pylist(), list(words.rows())
            yield pa.RecordBatch.from_pylist(
                [
                    keys[text_idx] | leak
                    for (text_idx, item_idx), window_ranges in ranges_by_pair.items()
                    if (
                        leak := get_verifier(item_idx).leak(
                            texts[text_idx], window_ranges
                        )
                    )
                ],
                _LEAKS,
            )
