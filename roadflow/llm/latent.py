"""Latent semantic analysis of passages: TF-IDF over a whole corpus and a randomised SVD on Spark.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadflow.llm import corpus
from roadflow.llm.arrays import Ragged, from_binary, expand_ranges
from roadflow.llm.words import hash_bare_words, text_slices
from roadflow.operators.execution import materialize

# Size and stride of the passages used to compute IDF and fit the latent space.
PASSAGE_WORDS, STRIDE = 32, 16
# Words are hashed to term IDs. Term 0 is reserved for padding.
N_TERMS = 2**18
# In larger vocabularies, terms with similar IDF share a column. This bounds every broadcast's size.
MAX_COLUMNS = 2**15

_OVERSAMPLING = 16
# Passages per SVD task, per dense block within a task, and per projection batch.
_FITTED_PASSAGES = 4096
_DENSE_PASSAGES = 96
_PROJECTED_PASSAGES = 512
_ROWS_PER_BAND = 512
# Small enough to determine a term's direction only when its SVD vector is zero.
_JITTER = 1e-6
# Eigenvalues below this fraction of the largest are rounding errors, too small to divide by.
_ROUNDING = 1e-6
# Directions shared by at most this many passages are discriminative, so whitening never damps them.
_PASSAGES_OF_ONE_TOPIC = 8


class Passages(NamedTuple):
    """Passage spans as parallel arrays of ``text`` index and ``start`` and ``end`` word offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Passages":
        return Passages(*(column[selection] for column in self))

    def terms_in(self, texts: Ragged, width: int = PASSAGE_WORDS) -> np.ndarray:
        """Return one row of sorted terms per passage, with duplicates and padding set to 0."""
        lengths = self.end - self.start
        windows = sliding_window_view(np.pad(texts.values, (0, width)), width)
        terms = windows[texts.offsets[self.text] + self.start]
        short_rows = np.flatnonzero(lengths < width)
        terms[short_rows] *= np.arange(width) < lengths[short_rows, None]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return terms


class LatentSpace(NamedTuple):
    """A fitted LSA model: each term's ``idf`` and column, and each column's weighted latent vector.

    Out-of-vocabulary terms map to column 0, which holds the zero vector.
    """

    idf: np.ndarray
    columns: np.ndarray
    vectors: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of terms into the latent space.

        Vectors have unit norm only when counting an implicit extra dimension for
        out-of-vocabulary terms.
        """
        columns = self.columns[terms]
        squared_idf = np.square(self.idf[terms])
        coverage = (squared_idf * (columns > 0)).sum(axis=1) / squared_idf.sum(axis=1)
        columns.sort(axis=1)
        vectors = np.zeros((len(terms), self.vectors.shape[1]), np.float32)
        for start in range(0, len(terms), _PROJECTED_PASSAGES):
            chunk = slice(start, start + _PROJECTED_PASSAGES)
            for column in columns[chunk].T[columns[chunk].any(axis=0)]:
                vectors[chunk] += self.vectors.take(column, axis=0)
        return _rescale_rows(vectors, np.sqrt(coverage))


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes % np.uint64(N_TERMS - 1)).astype(np.int32) + 1


def words_to_terms(words: Ragged) -> Ragged:
    return words._replace(values=hashes_to_term_ids(words.values))


def split_into_passages(
    lengths: np.ndarray, size: int = PASSAGE_WORDS, stride: int = STRIDE
) -> Passages:
    """Split texts of the given lengths into passages. A text's last passage may be shorter."""
    counts = (lengths > 0) - np.minimum(size - lengths, 0) // stride
    indices = expand_ranges(np.zeros_like(counts), counts)
    text_ids = indices.spread(np.arange(len(counts)))
    starts = indices.values * stride
    return Passages(text_ids, starts, np.minimum(starts + size, lengths[text_ids]))


def packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each matrix row as raw bytes."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def fit_latent_space(
    query_df: DataFrame,
    background_df: DataFrame,
    n_background: int,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
) -> LatentSpace:
    """Fit a latent space for ``vocabulary`` on all query and background passages.

    Both inputs come from :func:`extract_passages`. A larger background is downweighted so the two
    contribute equally. Its ``n_background`` rows are read only once.

    The SVD gives co-occurring terms similar directions. It would shrink rare terms to nearly zero,
    so each term's vector is rescaled to its IDF. The space is then randomly rotated and whitened,
    so features common to many query passages, such as their language, do not inflate cosine
    similarity, and the passages spread evenly over all axes.
    """
    columns = np.zeros(N_TERMS, np.int32)
    terms_per_column = max(math.ceil(len(vocabulary) / MAX_COLUMNS), 1)
    terms_by_idf = vocabulary[np.argsort(idf[vocabulary], kind="stable")]
    columns[terms_by_idf] = 1 + np.arange(len(vocabulary)) // terms_per_column

    n_queries = query_df.count()
    scale = math.sqrt(min(n_queries / max(n_background, 1), 1))
    query_df = query_df.withColumn("scale", lit(1.0))
    matrix_df = query_df.union(background_df.withColumn("scale", lit(scale)))
    _, components = randomised_svd(matrix_df, idf, columns, rank)

    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.standard_normal((rank, rank), np.float32))
    jitter = _JITTER * rng.standard_normal((len(components), rank), np.float32)
    directions = _rescale_rows(components @ rotation[: components.shape[1]] + jitter, 1)
    variances, axes = np.linalg.eigh(
        directions.T @ _gram_product(query_df, idf, columns, directions)
    )
    max_variance_ratio = max(1 / rank, _PASSAGES_OF_ONE_TOPIC / max(n_queries, 1))
    excess_ratios = variances / (max_variance_ratio * variances.sum() or 1)
    whitening = axes / np.sqrt(np.maximum(excess_ratios, 1)) @ axes.T
    weights = np.append(np.float32(0), idf[terms_by_idf[::terms_per_column]])
    return LatentSpace(idf, columns, directions @ whitening * weights[:, None])


def compute_idf(docs_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all document passages, and the passage count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS, np.int64)
        for terms in _iter_passage_terms(batches):
            counts[0] += len(terms)
            counts[1:] += np.bincount(terms.ravel(), minlength=N_TERMS)[1:]
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = docs_df.select(corpus.text()).mapInArrow(
        count_terms, "term long, n long"
    )
    totals = partial_counts_df.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_TERMS, np.int64)
    counts[np.asarray(totals["term"])] = totals["n"]
    idf = np.log1p((1 + counts[0]) / (1 + counts)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def extract_passages(texts_df: DataFrame) -> DataFrame:
    """Return one row per passage of ``text``, with its ``terms`` packed as binary."""

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in _iter_passage_terms(batches):
            yield pa.record_batch({"terms": packed(terms)})

    return texts_df.select(corpus.text()).mapInArrow(pack_terms, "terms binary")


def materialize_passages(texts_df: DataFrame, n_passages: float) -> DataFrame:
    """Materialize deduplicated passages. The ``n_passages`` estimate sets the partition count."""
    passages_df = extract_passages(texts_df)
    n_partitions = int(n_passages / _FITTED_PASSAGES) + 1
    return materialize(
        passages_df.distinct()
        .repartition(n_partitions, "terms")
        .sortWithinPartitions("terms")
    )


def randomised_svd(
    passages_df: DataFrame,
    idf: np.ndarray,
    columns: np.ndarray,
    rank: int,
    power_steps: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the passage-term matrix.

    Each row is the unit TF-IDF vector of a passage's ``terms`` times its ``scale``. ``columns``
    maps each term to a column, or to 0 to exclude it. The matrix stays on the executors; only
    columns-by-``rank`` matrices are broadcast and collected. It takes one pass, plus one per power
    iteration: the last product gives both the range and the values, by Nyström's method.
    """
    n_columns = columns.max() + 1
    shape = (n_columns, min(rank + _OVERSAMPLING, n_columns))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(power_steps):
        basis, _ = np.linalg.qr(_gram_product(passages_df, idf, columns, basis))
    basis, _ = np.linalg.qr(basis)
    product = _gram_product(passages_df, idf, columns, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    sqrt_eigenvalues = np.sqrt(
        np.maximum(eigenvalues, _ROUNDING * eigenvalues.max() or 1)
    )
    vectors, values, _ = np.linalg.svd(
        product @ (eigenvectors / sqrt_eigenvalues), full_matrices=False
    )
    return values[:rank], vectors[:, :rank]


def _rescale_rows(vectors: np.ndarray, target_norms: np.ndarray | float) -> np.ndarray:
    """Rescale rows to ``target_norms`` in place, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors *= (target_norms / np.where(norms > 0, norms, 1))[:, None]
    return vectors


def _iter_passage_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            terms = words_to_terms(hash_bare_words(batch["text"][chunk]))
            yield split_into_passages(terms.lengths).terms_in(terms)


def _gram_product(
    passages_df: DataFrame, idf: np.ndarray, columns: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for passage matrix ``A``, summing task results by row band."""
    inputs_bc = passages_df.sparkSession.sparkContext.broadcast((idf, columns, basis))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idf, columns, basis = inputs_bc.value
        product = np.zeros_like(basis)
        for batch in batches:
            for active_columns, block in _iter_dense_blocks(batch, idf, columns):
                product[active_columns] += block.T @ (block @ basis[active_columns])
        for start in range(0, len(product), _ROWS_PER_BAND):
            if (band := product[start : start + _ROWS_PER_BAND]).any():
                yield pa.record_batch({"first": [start], "band": [band.tobytes()]})

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(from_binary(batch["band"], np.float32).rows())
        yield pa.record_batch({"first": batch["first"][:1], "band": [total.tobytes()]})

    schema = "first long, band binary"
    bands_df = (
        passages_df.mapInArrow(multiply_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_partials, schema)
    )
    product = np.zeros_like(basis)
    for start, band in bands_df.collect():
        rows = np.frombuffer(band, np.float32).reshape(-1, basis.shape[1])
        product[start : start + len(rows)] = rows
    inputs_bc.destroy()
    return product


def _iter_dense_blocks(
    passages: pa.RecordBatch, idf: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each passage chunk's active columns and a dense matrix restricted to those columns."""
    terms = from_binary(passages["terms"], np.int32).values.reshape(-1, PASSAGE_WORDS)
    weights = idf[terms]
    term_columns = columns[terms].astype(np.intp)
    weights *= (np.asarray(passages["scale"]) / np.linalg.norm(weights, axis=1))[
        :, None
    ]
    weights *= term_columns > 0
    local_indices = np.empty(term_columns.max(initial=0) + 1, np.intp)
    for start in range(0, len(terms), _DENSE_PASSAGES):
        chunk = slice(start, start + _DENSE_PASSAGES)
        is_active = np.zeros(len(local_indices), bool)
        is_active[term_columns[chunk]] = True
        active_columns = np.flatnonzero(is_active)
        local_indices[active_columns] = np.arange(len(active_columns))
        block = np.zeros((len(terms[chunk]), len(active_columns)), np.float32)
        np.put_along_axis(
            block, local_indices[term_columns[chunk]], weights[chunk], axis=1
        )
        yield active_columns, block
