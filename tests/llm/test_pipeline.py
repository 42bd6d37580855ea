"""End-to-end pipeline tests with one injected case per stage. The toxic examples are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from roadflow.llm import latent
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.samples import documents, make_edge_case_documents, make_text

ITEM = make_text(30, seed=1)
PASSAGE = make_text(60, seed=2)
ESSAY = make_text(200, seed=3)


def write_corpus(spark, folder, rows) -> list[str]:
    docs = documents(spark, rows).withColumns(
        {"n_chars": length("text"), "dedup": lit(7)}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), folder / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [0, 1], "toxic": [1, 0]}), folder / "labels.parquet"
    )
    return docs.dtypes


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (0, f"{PASSAGE} you stupid idiot"),
        (1, ESSAY),
        (2, ESSAY + " again"),
        (3, f"{make_text(80, seed=4)}, {PASSAGE}."),
        (4, f"Før:{PASSAGE}!"),
        (5, ESSAY[100:400]),
        (6, f"{make_text(80, seed=5)} {ITEM}"),
        (7, make_text(40_000, seed=6)),
    ]
    input_dtypes = write_corpus(spark, tmp_path, rows + make_edge_case_documents())
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names[:-1]
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    injected_id_dfs = [
        df.where("doc_id BETWEEN 0 AND 7").select("doc_id") for df in stage_dfs
    ]
    assert [sorted(doc_id for (doc_id,) in rows_of(df)) for df in injected_id_dfs] == [
        [1, 2, 3, 4, 5, 6, 7],
        [1, 3, 4, 5, 6, 7],
        [1, 3, 4, 6, 7],
        [1, 3, 4, 7],
    ]
    retained_df = (
        stage_dfs[-1]
        .where("doc_id IN (3, 4, 1001, 1002)")
        .select("text", "n_chars", "dedup")
    )
    assert_rows_equal(
        retained_df,
        [
            (rows[3][1], len(rows[3][1]), 7),
            ("Før:!", 5, 7),
            (None, None, 7),
            ("", 0, 7),
        ],
    )
    assert_rows_equal(
        pieces.where("start = 0").select("doc_id"), stage_dfs[-1].select("doc_id")
    )


LONG_TEXT = make_text(40_000, seed=6)
# Each injected row is added twice and shares its doc_id with a clean row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, None),
    (None, "no id"),
    (3, ESSAY),
    (3, ESSAY),
    (4, "harmless"),
]
STAGE_CASES = {
    "toxicity": (LONG_TEXT + " idiot" * 300, EDGE_CASE_ROWS),
    "near_dedup": (LONG_TEXT, [*dict.fromkeys(EDGE_CASE_ROWS), (4, LONG_TEXT)]),
    "suffix_dedup": (
        f"{LONG_TEXT}:{ESSAY[:50]}",
        [*EDGE_CASE_ROWS, *[(4, f"{LONG_TEXT}:")] * 2],
    ),
    "decontamination": (f"{LONG_TEXT} {ITEM}", EDGE_CASE_ROWS),
}


@pytest.mark.parametrize("name", STAGE_CASES)
def test_filter_stage_handles_edge_case_rows(spark, tmp_path, name):
    injected_text, expected = STAGE_CASES[name]
    input_dtypes = write_corpus(
        spark, tmp_path, EDGE_CASE_ROWS + [(4, injected_text)] * 2
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert filtered_df.dtypes == input_dtypes
    expected_rows = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text", "n_chars"), expected_rows)


def test_decontamination_fits_svd_on_all_passages(spark, tmp_path, monkeypatch):
    def raise_with_passage_count(passages, *_):
        raise InterruptedError(passages.count())

    write_corpus(spark, tmp_path, [])
    docs = documents(
        spark, [(n, make_text(latent.STRIDE * 1001, seed=n)) for n in range(22)]
    )
    monkeypatch.setattr(latent, "randomised_svd", raise_with_passage_count)
    with pytest.raises(InterruptedError, match="^22001$"):
        corpus_pipeline.decontaminate(spark, docs, str(tmp_path))


def test_packing_stage_handles_edge_case_rows(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(4, LONG_TEXT)] * 2
    pieces = corpus_pipeline.pack(
        spark, documents(spark, rows), str(tmp_path)
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert_rows_equal(
        [(piece.doc_id, piece.doc_tokens == 1) for piece in first_pieces],
        [(doc_id, not text) for doc_id, text in rows],
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
