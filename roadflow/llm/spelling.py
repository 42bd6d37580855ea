"""Group spelling variants by joining q-chunks with positional q-grams.

For two words at edit distance 1, the shorter (or either, if equal in length) is split into two
disjoint *chunks*. The edit affects at most one chunk, so the other matches a *gram* of the longer
word at the same or the next position. See Qin et al., "Efficient Exact Edit Similarity Query
Processing with the Asymmetric Signature Scheme" (2011). Here each chunk is half a word, the
maximum length for which this guarantee holds.

A common chunk produces a skewed bucket. The edit must then be in the remainder (``rest``) of each
word, so the scheme is applied recursively to the remainders until the buckets are small. This
avoids joining large buckets without missing any pairs.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    left,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from roadflow.llm import corpus
from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join

LETTER = "[A-Za-zÀ-ÿ]"

# Spark's levenshtein takes quadratic time, but is still the faster option up to this length.
_SHORT_WORD = 256


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null or empty text yields no words, and rows are not deduplicated.
    Other columns are ignored. Texts are never truncated.
    """
    matches = regexp_extract_all(corpus.text(), lit(f"{LETTER}{{{min_length},}}"), 0)
    # For ASCII input, Spark's built-in lower() is locale-independent and much faster.
    is_ascii = octet_length("word") == F.length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        corpus.lower_ascii(col("word"))
    )
    return docs.select(corpus.doc_id(), explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    max_bucket: int = 32,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct word.

    A word is included if it has at least ``min_length`` code points and its count ``n`` is at least
    ``min_count``. ``n_near`` is the number of included words at edit distance 1 (one code point
    inserted, deleted or substituted). The most frequent of these, with ties broken by code point
    order, is the word's ``form`` if it is at least ``ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. ``root`` is found by following forms until a word has none. See
    :func:`find_near_pairs` for ``max_bucket``.

    Counts are partially aggregated before the shuffle. Null words and other columns are ignored.
    Duplicate rows are counted. Word length is unlimited, and empty input returns no rows.
    """
    if ratio <= 1 or min_count < 1:
        raise ValueError(
            "a word must occur, and its form must be more common than it is"
        )
    # A length filter would be pushed down and re-evaluate the word expression for every occurrence.
    n = count_if(F.length("word") >= min_length).alias("n")
    words = materialize_sized(
        occurrences.groupBy("word").agg(n).where(col("n") >= min_count)
    )
    both_directions = array(
        struct("word", "n", "other", "other_n"),
        expr("struct(other AS word, other_n AS n, word AS other, n AS other_n)"),
    )
    edges = materialize_sized(find_near_pairs(words, max_bucket)).select(
        inline(both_directions)
    )
    degrees = edges.groupBy("word").agg(count("*").alias("n_near"))
    forms = materialize_sized(
        edges.where(col("other_n") >= ratio * col("n"))
        .groupBy("word")
        .agg(F.min(struct(-col("other_n"), "other", "other_n")).alias("best"))
        .selectExpr("word", "best.other AS form", "best.other_n AS form_n")
    )
    (max_count,) = forms.agg(F.max("form_n")).first()
    roots = _resolve_roots(
        forms, longest_chain=1 + math.log((max_count or min_count) / min_count, ratio)
    )
    for lookup in (degrees, forms, roots):
        words = words.join(lookup, "word", "left")
    return words.select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def find_near_pairs(words: DataFrame, max_bucket: int = 32) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for each unique pair at edit distance 1.

    ``words`` must contain distinct, non-empty ``word`` values and their counts ``n``. Each bucket is
    split until it holds chunks from at most ``max_bucket`` words, or until all its words are at edit
    distance 1 from each other. This bounds the comparisons per gram without affecting the result.
    """
    length = F.length("word")
    entries = words.select(
        "word", "n", col("word").alias("rest"), lit(0).alias("bucket")
    )
    # ``span`` is the length of the string being chunked. For grams, it is the length to match against.
    chunks = entries.withColumn("span", length)
    grams = entries.withColumn("span", explode(array(length - 1, length)))
    pair_dfs = []
    while True:
        chunks, grams = _explode_signatures(chunks), _explode_signatures(grams)
        hot_buckets = materialize_sized(
            chunks.where("span > 1")
            .groupBy("bucket")
            .count()
            .where(f"count > {max_bucket}")
        ).select("bucket")
        pair_dfs.append(
            _verify_candidate_pairs(
                lookup_join(chunks, hot_buckets, ["bucket"], "anti"), grams, hot_buckets
            )
        )
        if hot_buckets.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        chunks, grams = (
            materialize_sized(lookup_join(df, hot_buckets, ["bucket"], "semi"))
            for df in (chunks, grams)
        )


def _explode_signatures(entries: DataFrame) -> DataFrame:
    """Explode each entry into the grams of ``rest`` that can match a chunk, hashed into ``bucket``.

    A ``rest`` of exactly ``span`` code points yields its two chunks. A longer one yields positional
    grams of the same lengths, shifted by at most one. The gram is then removed from ``rest`` and its
    length is subtracted from ``span``.
    """
    rest, span, position, q = map(col, ("rest", "span", "place", "q"))
    half = shiftright(span, 1)
    chunk_ranges = array(
        struct(lit(0).alias("start"), half.alias("q")),
        struct(half.alias("start"), (span - half).alias("q")),
    )
    positions = sequence("start", col("start") + F.length(rest) - span)
    return (
        entries.select("*", inline(chunk_ranges))
        .withColumn("place", explode(positions))
        .select(
            "word",
            "n",
            concat(left(rest, position), substr(rest, position + q + 1)).alias("rest"),
            xxhash64("bucket", span, "start", substr(rest, position + 1, q)).alias(
                "bucket"
            ),
            (span - q).alias("span"),
        )
    )


def _verify_candidate_pairs(
    chunks: DataFrame, grams: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Join chunks to grams on bucket, excluding ``hot_buckets``, and keep pairs at edit distance 1."""
    candidates = lookup_join(grams, hot_buckets, ["bucket"], "anti").selectExpr(
        "bucket", "word AS other", "n AS other_n"
    )
    word, other = col("word"), col("other")
    # Equal-length words match in both directions, so keep only one ordering.
    is_ordered = (word < other) | (F.length(word) < F.length(other))
    return (
        lookup_join(candidates, chunks, ["bucket"], "inner")
        .where(is_ordered & _one_edit_apart(word, other))
        .select("word", "n", "other", "other_n")
    )


def _one_edit_apart(word: Column, other: Column) -> Column:
    """Check for edit distance 1. ``other`` must be as long as ``word`` or one code point longer."""
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    edit_pos = array_position(char_matches, False).cast("int")
    length_diff = F.length(other) - F.length(word)
    same_suffix = substr(word, edit_pos + 1 - length_diff) == substr(
        other, edit_pos + 1
    )
    is_short = F.length(other) <= _SHORT_WORD
    return when(is_short, levenshtein(word, other, 1) == 1).otherwise(
        (word != other) & same_suffix
    )


def _resolve_roots(forms: DataFrame, longest_chain: float) -> DataFrame:
    """Return ``word`` and ``root`` for each word that has a form, using pointer doubling."""
    roots = forms.select("word", col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest_chain))):
        joined = lookup_join(roots, roots.toDF("root", "further"), ["root"])
        roots = materialize_sized(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
    return roots
