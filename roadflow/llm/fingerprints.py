"""Incremental (additive) document fingerprints in pure Spark SQL.

Each paragraph is hashed to a vector of :data:`LANES` integers, and a fingerprint is the
element-wise sum of these vectors modulo 2**32. It is therefore a multiset hash: it depends on
paragraph counts but not order, and a paragraph can be added or removed without reading the others.
See Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997).

Vector entries are small, zero-centred and scaled by the square root of the paragraph's length. The
sum is thus also a random projection, which :func:`estimate_similarity` uses to estimate how much
text two fingerprints share. Fingerprints resist accidental collisions, not adversarial ones.

A paragraph is a non-empty line. A fingerprint is an ``array<long>``; :func:`to_hex` formats it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    sha2,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from roadflow.llm import corpus
from roadflow.operators.joins import lookup_join

LANES = 128

_LANE_BITS, _ENTRY_BITS = 32, 12
_LANE_MASK = 2**_LANE_BITS - 1
_SIGN_BIT = 2 ** (_LANE_BITS - 1)
_HEX_DIGITS = _LANE_BITS // 4


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    Texts with the same multiset of paragraphs have equal fingerprints. Null and empty texts have an
    all-zero fingerprint. Each input row produces one output row, including duplicates. Other
    columns pass through, except that an existing ``fingerprint`` is replaced. Texts are never
    truncated, and empty input produces no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Add the ``edited_fingerprint`` of ``edited_text``, derived from ``text`` and ``fingerprint``.

    Paragraphs whose position is unchanged, counted from either end, are not rehashed. Edge cases
    are handled as in :func:`fingerprint_documents`, and a null fingerprint produces null.
    """

    def diff_and_reverse(versions: Column) -> Column:
        """Drop paragraphs that are equal at the same index in both arrays, then reverse both."""

        def filter_changed(side: int) -> Column:
            other_version = versions[1 - side]
            return F.filter(
                versions[side], lambda x, i: ~x.eqNullSafe(get(other_version, i))
            )

        return array(reverse(filter_changed(0)), reverse(filter_changed(1)))

    def apply_diff(changes: Column) -> Column:
        return _accumulate_paragraphs(
            _accumulate_paragraphs(col("fingerprint"), changes[0], -1), changes[1]
        )

    versions = array(
        _split_paragraphs(col("text")), _split_paragraphs(col("edited_text"))
    )
    changes = _evaluate_once(
        _evaluate_once(versions, diff_and_reverse), diff_and_reverse
    )
    return docs.withColumn("edited_fingerprint", _evaluate_once(changes, apply_diff))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update the ``fingerprint`` of each ``doc_id`` without reading its text.

    Each change has a ``doc_id`` and the ``inserted`` and ``deleted`` text, either of which may be
    null. Changes may arrive in any order and are not deduplicated. They are partially aggregated
    before the shuffle. The join is null-safe, and changes to ids not in ``stored`` are ignored.
    """
    delta = _accumulate_paragraphs(
        fingerprint(col("inserted")), _split_paragraphs(col("deleted")), -1
    )
    net_deltas = aggregate_fingerprints(
        changes.select(corpus.doc_id(), delta.alias("fingerprint")), ["doc_id"]
    )
    rows = stored.select(struct("*").alias("row"), corpus.doc_id())
    updated = coalesce(
        add(col("row.fingerprint"), col("fingerprint")), "row.fingerprint"
    )
    return (
        lookup_join(rows, net_deltas, ["doc_id"])
        .select(col("row").withField("fingerprint", updated).alias("row"))
        .select("row.*")
    )


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return one ``fingerprint`` covering all paragraphs in each group.

    The result is independent of row order and partitioning. Each task emits one partial aggregate
    per group, so groups can be arbitrarily large. Null fingerprints are treated as empty texts.
    """

    def sum_lane(lane: int) -> Column:
        decimal_sum = F.sum(col("fingerprint")[lane].cast("decimal(20)"))
        return coalesce((decimal_sum % 2**_LANE_BITS).cast("long"), lit(0))

    return df.groupBy(*keys).agg(
        array(*map(sum_lane, range(LANES))).alias("fingerprint")
    )


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text column."""
    return _accumulate_paragraphs(
        array_repeat(lit(0).cast("long"), LANES), _split_paragraphs(text)
    )


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: (a + b).bitwiseAND(_LANE_MASK))


def subtract_fingerprint(left: Column, right: Column) -> Column:
    """Subtract fingerprint ``right`` from ``left``, removing the contribution of its paragraphs."""
    return zip_with(left, right, lambda a, b: (a - b).bitwiseAND(_LANE_MASK))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction (0 to 1) of two texts' characters that are in shared paragraphs.

    Equal fingerprints score 1. The standard error is about 0.09 for unrelated texts and approaches
    0 for similar ones. A paragraph repeated within a text is weighted by the square of its count.
    """

    def estimate(pair: Column) -> Column:
        def sum_terms(term: Callable[[Column, Column], Column]) -> Column:
            return aggregate(
                zip_with(pair[0], pair[1], term), lit(0.0), lambda acc, x: acc + x
            )

        sq_distance = sum_terms(lambda a, b: (a - b) * (a - b))
        score = greatest(
            1 - try_divide(sq_distance, sum_terms(lambda a, b: a * a + b * b)), lit(0.0)
        )
        return when(pair[0] == pair[1], 1.0).when(pair[0] != pair[1], score)

    def to_signed(lane: Column) -> Column:
        return (lane.bitwiseXOR(_SIGN_BIT) - _SIGN_BIT).cast("double")

    return _evaluate_once(
        array(transform(left, to_signed), transform(right, to_signed)), estimate
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    digits = transform(lanes, lambda lane: lpad(F.hex(lane), _HEX_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    lanes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def _split_paragraphs(text: Column) -> Column:
    return array_remove(split(coalesce(text.cast("string"), lit("")), "\n"), "")


def _accumulate_paragraphs(lanes: Column, paragraphs: Column, sign: int = 1) -> Column:
    """Add each paragraph's hash vector to ``lanes``, or subtract it if ``sign`` is -1."""

    def hash_paragraph(paragraph: Column) -> Column:
        # An odd multiplier is invertible modulo a power of two, so scaling loses no bits.
        scale = floor(sqrt(length(paragraph))).bitwiseOR(1) * sign
        return struct(unhex(sha2(paragraph, 256)).alias("digest"), scale.alias("scale"))

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        def update_lane(value: Column, lane: Column) -> Column:
            entry = shiftright(xxhash64(lane, paragraph["digest"]), 64 - _ENTRY_BITS)
            return (value + paragraph["scale"] * entry.bitwiseOR(1)).bitwiseAND(
                _LANE_MASK
            )

        return transform(acc, update_lane)

    return aggregate(transform(paragraphs, hash_paragraph), lanes, add_paragraph)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]
