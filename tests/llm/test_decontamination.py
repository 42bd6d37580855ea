"""Tests for benchmark decontamination: injected leaks, recall vs. brute force, and SVD vs. NumPy."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadflow.llm import decontamination, latent, queries
from roadflow.llm.decontamination import (
    RetrievalConfig,
    audit_leaks,
    drop_contaminated,
    find_leaks,
)
from roadflow.llm.evidence import SLACK_WORDS, Item
from roadflow.llm.latent_search import QUOTE_SPECS, close_passages
from roadflow.llm.words import hash_bare_words
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_unique_words,
    make_edge_case_documents,
    make_text,
)

# A synthetic benchmark question and a paraphrase of the same fact.
QUESTION = "Which Norwegian engineer designed the Storseisundet bridge on the Atlantic road in 1989?"
PARAPHRASE = (
    "In 1989 the Atlantic road got its Storseisundet bridge, designed by Norwegian {}."
)


def benchmark(spark, rows):
    items = samples.table(
        spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string()
    )
    return samples.with_conflicting_columns(items)


def embed_in_filler_text(passage: str, seed: int) -> str:
    return f"{make_text(45, seed)} {passage} {make_text(60, seed + 5000)}"


@pytest.mark.parametrize("shard_bytes", [2**20, 6_000])
def test_detects_quotes_edits_and_paraphrases_but_not_fragments(spark, shard_bytes):
    words = make_unique_words(40, seed=1)
    item = " ".join(words)
    reworded = [f"other{i}" if i % 4 == 3 else word for i, word in enumerate(words)]
    rows = [
        (1, embed_in_filler_text(item, seed=11)),
        (2, embed_in_filler_text(", ".join(words).upper(), seed=12)),
        (3, embed_in_filler_text(" ".join(reworded), seed=13)),
        (4, embed_in_filler_text(" ".join(words[10:28]), seed=14)),
        (5, embed_in_filler_text(PARAPHRASE.format("Kari Nordmann"), seed=15)),
        (6, f"{make_text(60_000, seed=16)} {item}"),
        (None, item),
        (7, item),
        (7, item),
        (20, embed_in_filler_text(" ".join(words[:7]), seed=17)),
        (21, embed_in_filler_text(PARAPHRASE.format("engineers"), seed=18)),
        (22, embed_in_filler_text("Kari Nordmann", seed=19)),
    ]
    items = [(1, item, None), (1, item, None), (2, QUESTION, "Kari Nordmann")]
    items += [(3, None, None), (4, "x", ""), (None, make_text(30, seed=2), None)]
    docs = documents(spark, rows + make_edge_case_documents())
    leaks = find_leaks(
        docs, benchmark(spark, items), RetrievalConfig(shard_bytes=shard_bytes)
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id", F.round("subsequence", 2), "has_answer"),
        [
            *((doc_id, 1, 1.0, True) for doc_id in (1, 2, 6, None, 7, 7)),
            (3, 1, 0.75, False),
            (4, 1, 0.45, False),
            (5, 2, 0.23, True),
            (1004, 4, 1.0, True),
        ],
    )


def test_detects_short_quotes_and_minimal_paraphrases_among_rarer_words(spark):
    long_item = make_unique_words(60, seed=1)
    short_item = make_unique_words(16, seed=2)
    contaminated = [long_item[i : i + 13] for i in range(48)]
    contaminated += [
        [*short_item[offset::2][::-1], "oslo"] for offset in (0, 1) for _ in range(10)
    ]
    clean = [
        long_item[:12],
        long_item[48:],
        short_item[::2],
        short_item[1::2],
        ["oslo"],
    ]
    rows = [
        (n, embed_in_filler_text(" ".join(words), 100 + n))
        for n, words in enumerate(clean + contaminated)
    ]
    items = benchmark(
        spark, [(1, " ".join(long_item), None), (2, " ".join(short_item), "Oslo")]
    )
    clean_df = drop_contaminated(documents(spark, rows), items)
    assert_rows_equal(clean_df.select("doc_id"), [(n,) for n in range(len(clean))])


def test_audit_matches_brute_force_over_all_windows(spark):
    rng = random.Random(3)
    vocabulary = make_unique_words(400, seed=3)

    def sample_words(n):
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 401)], k=n)

    items = [
        (sample_words(length), sample_words(2)) for length in (5, 9, 13, 16, 30, 70)
    ]
    texts = []
    for words, answer in items * 20:
        start, text = rng.randrange(len(words)), sample_words(rng.randrange(150))
        fragments = [[word] for word in words if rng.random() < 0.7] + [answer]
        for fragment in rng.choice([[words[start : start + 13]], fragments]):
            insert_pos = rng.randint(0, len(text))
            text[insert_pos:insert_pos] = fragment
        texts.append(text)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    idf, _ = latent.compute_idf(docs)
    terms = latent.hashes_to_term_ids(hash_bare_words(pa.array(vocabulary)).values)
    weights = dict(zip(vocabulary, idf[terms].tolist()))

    expected = []
    for item_id, (words, answer) in enumerate(items):
        item = Item(words, [weights[word] for word in words], answer)
        width = len(words) + len(answer) + SLACK_WORDS
        for doc_id, text in enumerate(texts):
            window_evidence = (
                item.evidence_in(text[i : i + width]) for i in range(len(text))
            )
            if best := max(filter(None, window_evidence), default=None):
                expected.append((doc_id, item_id, *best))
    rows = [
        (n, " ".join(words), " ".join(answer))
        for n, (words, answer) in enumerate(items)
    ]
    leaks = audit_leaks(docs, benchmark(spark, rows), block_bytes=1000)
    assert len(expected) > 40
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "subsequence", "overlap", "has_answer"),
        expected,
    )


def test_detects_copies_of_short_and_unsegmented_items(spark):
    # All questions and answers are made up for this test.
    answer = "The night ferryman of the outer islands"
    chinese = "挪威最长的公路隧道叫什么名字？"
    japanese = "2031年に 新しい 橋を 設計した 技師は誰ですか"
    items = [
        (1, "Who lit it first?", answer),
        (2, chinese, "洛达尔"),
        (3, japanese, None),
        (4, "Define electroencephalographic hyperventilation", None),
        (5, "Why not?", "No"),
        (6, "Who wrote Hamlet?", None),
        (7, "Capital of Peru?", "Lima"),
    ]
    rows = [
        (1, embed_in_filler_text(f"WHO lit it, first? Answer: {answer}.", seed=1)),
        (
            2,
            embed_in_filler_text(
                f"{answer} is the reply to “Who lit it first”", seed=2
            ),
        ),
        (3, chinese),
        (4, f"今天的问题是{chinese}答案是洛达尔隧道。"),
        (5, f"問題は{japanese}という"),
        (
            6,
            embed_in_filler_text(
                "define: Electroencephalographic\nhyperventilation", seed=3
            ),
        ),
        (20, embed_in_filler_text("Who lit it first?", seed=4)),
        (21, embed_in_filler_text(answer, seed=5)),
        (22, f"Who lit it first? {make_text(200, seed=6)} {answer}"),
        (23, f"Who lit it firstly? {answer}"),
        (24, "Why not? No."),
        (25, "挪威最长的河流"),
        (26, "redefine electroencephalographic hyperventilation"),
        (27, embed_in_filler_text("Who wrote Hamlet?", seed=7)),
        (28, "Capital of Peru? Lima"),
        (29, "Hamlet wrote who? Peru of capital, Lima"),
    ]
    leaks = find_leaks(
        documents(spark, rows + make_edge_case_documents()), benchmark(spark, items)
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "subsequence", "has_answer"),
        [
            (1, 1, 1.0, True),
            (2, 1, 1.0, True),
            (3, 2, 1.0, False),
            (4, 2, 1.0, True),
            (5, 3, 1.0, True),
            (6, 4, 1.0, True),
            (20, 1, 1.0, False),
            (22, 1, 1.0, False),
            (24, 5, 1.0, True),
            (27, 6, 1.0, True),
            (28, 7, 1.0, True),
        ],
    )
    assert leaks.where("may_be_chance OR cosine < 0.95").isEmpty()


def test_dropping_possible_chance_matches_is_opt_in(spark):
    docs = documents(
        spark, enumerate(["Yes, it is.", "Well: why not? No.", "Why not?", "No"], 1)
    )
    items = benchmark(spark, [(1, "Yes", None), (2, "Why not?", "No"), (3, "?!", "No")])
    assert_rows_equal(
        drop_contaminated(docs, items).select("doc_id"), [(1,), (3,), (4,)]
    )
    assert_rows_equal(
        drop_contaminated(docs, items, even_by_chance=True).select("doc_id"), [(4,)]
    )


def test_detects_exact_copies_at_any_length_and_offset(spark):
    assert all(spec.size + spec.stride - 1 <= spec.min_words for spec in QUOTE_SPECS)
    items = {n: make_text(n, seed=n) for n in (*range(1, 15), 300)}
    rows = [
        (n, f"{make_text(n_before, seed=400)} {item} {make_text(n_after, seed=401)}")
        for n, item in items.items()
        for n_before in range(7)
        for n_after in (0, 9)
    ]
    benchmark_df = benchmark(spark, [(n, item, None) for n, item in items.items()])
    leaks = find_leaks(
        documents(spark, rows), benchmark_df, RetrievalConfig(min_cosine=0.95)
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "subsequence"), [(n, n, 1.0) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def planted(spark, generated_dir):
    """Return documents with four types of injected leaks, benchmark items and the audit's matches.

    The items are excerpts from a separate set of documents.
    """
    rng = random.Random(7)
    corpus = pq.read_table(f"{generated_dir}/documents.parquet")["text"].to_pylist()
    texts = [words for words in map(str.split, corpus) if len(set(words[20:80])) > 40]
    rows, items = [], []
    for item_id, (source, target) in enumerate(
        zip(texts[:320], texts[320:640], strict=True)
    ):
        *item, answer_word1, answer_word2 = source[20 : 22 + rng.randrange(8, 58)]
        start = rng.randrange(max(len(item) - 13, 1))
        fraction = rng.uniform(0.5, 0.6)
        leak = [
            item[start : start + 13],
            item[start : start + rng.randint(14, 20)],
            [
                *rng.sample(item, round(fraction * len(item))),
                answer_word1,
                answer_word2,
            ],
            [rng.choice(target) if i % 3 == 2 else word for i, word in enumerate(item)],
        ][item_id % 4]
        insert_pos = rng.randrange(len(target[:140]))
        rows.append(
            (item_id, " ".join(target[:insert_pos] + leak + target[insert_pos:140]))
        )
        items.append((item_id, " ".join(item), f"{answer_word1} {answer_word2}"))
    docs = documents(spark, rows)
    items = benchmark(spark, items)
    return (
        docs,
        items,
        set(rows_of(audit_leaks(docs, items).select("doc_id", "item_id"))),
    )


def test_latent_candidates_alone_reach_ninety_percent_recall(planted):
    docs, items, expected = planted
    actual = set(rows_of(find_leaks(docs, items).select("doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.9 * len(expected)
    for leak_type, min_recall in enumerate([1.0, 1.0, 0.9, 0.9]):
        injected_pairs = {(n, n) for n in range(leak_type, 320, 4)} & expected
        assert len(injected_pairs) > 40 and len(
            injected_pairs & actual
        ) >= min_recall * len(injected_pairs)


def test_finds_no_leaks_without_latent_candidates(planted):
    docs, items, _ = planted
    assert find_leaks(docs, items, RetrievalConfig(min_cosine=1e9)).isEmpty()


def test_sharded_index_matches_broadcast_index_in_one_scan(planted, monkeypatch):
    def capture_candidates(*args):
        candidate_dfs.extend(
            close_passages(*args[:-1], size) for size in (2**25, 2**17, 2**15)
        )
        raise InterruptedError("the candidates are all that this test needs")

    candidate_dfs = []
    monkeypatch.setattr(decontamination, "close_passages", capture_candidates)
    with pytest.raises(InterruptedError):
        find_leaks(*planted[:2], RetrievalConfig(rank=4, probes=2))
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in candidate_dfs
    ]
    assert [plan.count("LocalRelation") for plan in plans] == [1, 1, 1]
    assert ["Repartition" in plan.partition("scan(")[0] for plan in plans] == [
        False,
        True,
        True,
    ]
    broadcast_rows, *sharded_results = map(rows_of, candidate_dfs)
    assert len(broadcast_rows) > 300
    for sharded_rows in sharded_results:
        assert_rows_equal(sharded_rows, broadcast_rows)


def test_svd_is_fitted_on_all_corpus_and_benchmark_passages(spark, monkeypatch):
    def raise_with_count(passages, *_):
        raise InterruptedError(passages.count())

    texts = [make_text(latent.STRIDE * 1001, seed=n) for n in range(43)]
    items = benchmark(spark, [(n, text, None) for n, text in enumerate(texts[:21])])
    monkeypatch.setattr(latent, "randomised_svd", raise_with_count)
    with pytest.raises(InterruptedError, match="^43000$"):
        find_leaks(documents(spark, enumerate(texts[21:])), items)


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    item = make_text(30, seed=1)
    docs = documents(spark, [(1, item), (1, "harmless"), (None, item), (None, None)])
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, item, None)]).drop("answer")
    )
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "harmless"), (None, None)]
    )


def test_empty_input_returns_no_leaks(spark):
    text = make_text(30, seed=1)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, text, None)])).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, [(1, text)]), benchmark(spark, [])).collect() == []
    )


def test_recall_of_edited_items_in_low_rank_space(spark, generated_dir):
    rng = random.Random(1)
    corpus = pq.read_table(f"{generated_dir}/documents.parquet")["text"].to_pylist()
    texts = [words for words in map(str.split, corpus) if len(set(words[20:80])) > 40]
    items = [words[20 : rng.randrange(40, 80)] for words in texts[:300]]
    rows = []
    for item_id, (item, target) in enumerate(zip(items, texts[300:600], strict=True)):
        edited_item = [
            rng.choice(target) if i % 5 == 2 else word for i, word in enumerate(item)
        ]
        insert_pos = rng.randrange(len(target))
        rows.append(
            (item_id, " ".join(target[:insert_pos] + edited_item + target[insert_pos:]))
        )
    items = benchmark(
        spark, [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    )
    n_detected = (
        find_leaks(documents(spark, rows), items).where("doc_id = item_id").count()
    )
    assert n_detected >= 0.97 * len(rows)


def test_query_flags_documents_iff_they_quote_an_item(spark, generated_dir):
    corpus = pq.read_table(
        f"{generated_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    items = pq.read_table(f"{generated_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in rows_of(corpus)
    ]
    result = queries.benchmark_contamination(spark, generated_dir)
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)


def test_idf_and_svd_match_dense_numpy_reference(spark):
    rng = random.Random(2)
    topics = [make_unique_words(25, seed) for seed in range(5)]
    texts = [" ".join(rng.choices(topics[n % 5], k=20 + n)) for n in range(80)]
    docs = documents(spark, enumerate(texts))
    words = latent.words_to_terms(hash_bare_words(pa.array(texts)))
    terms = latent.split_into_passages(words.lengths).terms_in(words)
    vocabulary = np.unique(terms)
    term_presence = np.array([np.isin(vocabulary[1:], row) for row in terms])

    idf, n_passages = latent.compute_idf(docs)
    assert n_passages == len(terms)
    expected_idf = np.log1p((1 + len(terms)) / (1 + term_presence.sum(axis=0)))
    assert idf[vocabulary[1:]] == pytest.approx(expected_idf)

    term_to_column = np.zeros(latent.N_TERMS, np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary))
    passages_df = latent.extract_passages(docs).withColumn("scale", lit(1.0))
    values, vectors = latent.randomised_svd(
        passages_df, idf, term_to_column, rank=5, power_steps=2
    )
    dense = term_presence * expected_idf
    _, exact_values, exact_vectors = np.linalg.svd(
        dense / np.linalg.norm(dense, axis=1)[:, None]
    )
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.linalg.norm(exact_vectors[:5] @ vectors[1:], axis=1) == pytest.approx(
        1, rel=1e-3
    )
