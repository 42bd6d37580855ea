"""Fixture providing corpus tables with nulls, duplicate rows and edge-case text."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    doc_ids, texts = zip(
        *make_edge_case_documents(),
        (1, "UNDER THE MİT LICENSE; under the MIT license_CC BY-NC\n\n\r\nx\n\r\nx"),
        (2, "Apache License, Version 2.0 " * 9),
    )
    documents = {
        "doc_id": doc_ids,
        "text": texts,
        "source": [None, *["a"] * (len(doc_ids) - 1)],
    }
    html = ["é", "é", "é", "", None]
    pages = {"page_id": [1, 2, 2, 3, 4], "url": ["", *[None] * 4], "html": html}
    vectors = [[(n * dim % 7 - 3) / 9 for dim in range(64)] for n in range(20)]
    vectors += [
        None,
        [],
        [0.5] * 65,
        *([0.5] * 63 + [x] for x in (None, math.nan, -math.inf)),
    ]
    embeddings = {
        "vec_id": [None, 1, *range(1, len(vectors) - 1)],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), corpus_dir / "embeddings.parquet")
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    pq.write_table(pa.table(pages), corpus_dir / "pages.parquet")
    return str(corpus_dir)
