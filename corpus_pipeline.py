"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
other tables (``labels`` and ``benchmark``). All but the last preserve their input columns, so
extra columns pass through regardless of name. Every stage returns empty output for empty input.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from roadflow.llm.corpus import read_table
from roadflow.llm.decontamination import drop_contaminated
from roadflow.llm.near_dedup import drop_near_duplicates
from roadflow.llm.packing import pack_documents
from roadflow.llm.queries import get_tokenizer_path, train_toxicity_lexicon
from roadflow.llm.repeats import PartitionConfig
from roadflow.llm.suffix_dedup import remove_repeated_bytes
from roadflow.llm.toxicity import drop_toxic
from roadflow.session import build_session
from roadflow.sources import storage
from roadflow.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
# Use small blocks: the stages share executors, whose heaps have grown before substring dedup runs.
_SMALL_BLOCK_SIZING = PartitionConfig(block_bytes=2**22)


def _with_small_batches(stage: Stage) -> Stage:
    """Run a stage with small Arrow batches, unless the session already sets a batch size.

    Each running task holds several off-heap copies of its batch, and a default batch of documents
    is tens of megabytes. The setting is not restored because stage results are evaluated lazily.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, computed over the full text.

    Null and empty texts are kept. Each row is scored on its own text, regardless of its id or any
    duplicates.
    """
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir))


@_with_small_batches
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster (80 percent 5-word shingle overlap).

    Texts are compared without truncation. Each null or empty text is its own cluster. One row is
    kept among exact duplicates or near-duplicates tied for the smallest id. Null ids sort last.
    """
    return drop_near_duplicates(docs)


@_with_small_batches
def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and recompute ``n_chars``.

    Multi-byte characters are never split. Documents whose text is entirely removed are dropped.
    Those with no removals are unchanged, including null and empty texts. Texts are searched without
    truncation. Rows with the same id, including exact duplicates, are not deduplicated against each
    other. Null ids sort last.
    """
    passthrough = struct("*").dropFields("text").alias("row")
    wrapped = docs.select(
        "doc_id", "text", passthrough, col("text").isNull().alias("was_null")
    )
    text = when(~col("was_null"), col("dedup.kept").cast("string"))
    is_unchanged = size("dedup.removed") == 0
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    return (
        remove_repeated_bytes(
            wrapped, whole_characters=True, sizing=_SMALL_BLOCK_SIZING
        )
        .where(is_unchanged | (text != ""))
        .select(*(row[name].alias(name) for name in docs.columns))
    )


@_with_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that leak a benchmark item anywhere in their text, regardless of its length.

    Null and empty texts are kept, as are rows whose overlap with an item is small enough to be
    coincidental. Each row is checked on its own text, regardless of its id or any duplicates.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the chunks with their token ids.

    A null or empty text becomes a single end token, and a long text spans multiple sequences.
    Every row is packed, including duplicates and rows with repeated or null ids.
    """
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_strings),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage writes Parquet to ``output_dir/<stage name>`` for the next to read. ``output_dir``
    defaults to a new directory in the cluster's shared storage. Nothing is overwritten.
    """
    output_root = storage.resolve_output_dir(spark, output_dir)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, df, sf_dir)
        path = storage.join(output_root, name)
        result.write.parquet(path)
        df = load_table(spark, path, result.schema)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder of documents, labels and benchmark")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
