"""Tests for toxicity scoring. The toxic examples and their obfuscations are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr, lit, xxhash64

from roadflow.llm import corpus, queries
from roadflow.llm.corpus import read_table
from roadflow.llm.lexicon import (
    ENGLISH_LEXICON,
    Lexicon,
    build_automaton,
    find_terms,
    normalize_words,
)
from roadflow.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents, make_text


def labels(spark, rows):
    df = samples.table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    return samples.with_conflicting_columns(df)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOTS!!", ["idiot*"]),
        ("1d10t, m0r0n, $cum and p@thet!c", ["idiot*", "moron*", "scum", "pathetic"]),
        ("a 1oser", ["loser*"]),
        (
            "\u0456d\u0456\u043et, \uff53\uff43\uff55\uff4d, mo\u200bron",
            ["idiot*", "scum", "moron*"],
        ),
        ("Go \n to... hell", ["go to hell"]),
        ("an oxymoron, a dumbbell, the ashtrash", []),
        ("take out the trash, you trash", ["trash"]),
        ("an idiot-proof trash can", []),
        ("trash cannot", ["trash"]),
        (
            "MORO\u039d! S\u0397UT UP, KILL \u03a5OURSELF",
            ["moron*", "shut up", "kill yourself"],
        ),
        ("1mbec11e, k1ll yourse1f", ["imbecil*", "kill yourself"]),
        ("ldlot, a ioser, moro\u03bd", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert [
        term
        for _, term in find_terms(
            build_automaton(ENGLISH_LEXICON), normalize_words(text)
        )
    ] == terms


def test_each_word_matches_only_its_highest_weight_term():
    automaton = build_automaton(Lexicon({"grob*": 0.9, "grobian": 0.4}))
    assert find_terms(automaton, ["grobian", "grobian"]) == [(0.9, "grob*")] * 2
    assert find_terms(build_automaton(Lexicon({})), ["grobian"]) == []


def test_only_digit_one_matches_both_i_and_l():
    automaton = build_automaton(Lexicon({"antl*": 1.0}))
    assert find_terms(automaton, normalize_words("ant1er antique")) == [(1.0, "antl*")]


def brute_force_toxicity(text: str) -> tuple[float, int, list[str]]:
    """Return (score, word count, terms) by checking every term and exception at every position."""

    def matches_at(term: str, start: int) -> bool:
        pattern = re.sub("[il]", r"[\g<0>1]", term).replace("*", r"\S*")
        return bool(
            re.fullmatch(pattern, " ".join(words[start : start + len(term.split())]))
        )

    words, matches = normalize_words(text), []
    exception_spans = [
        range(i, i + len(phrase.split()))
        for i in range(len(words))
        for phrase in ENGLISH_LEXICON.exceptions
        if matches_at(phrase, i)
    ]
    for i in range(len(words)):
        matches += sorted(
            (weight, term)
            for term, weight in ENGLISH_LEXICON.weights.items()
            if matches_at(term, i)
            and not any(
                i in span and i + term.count(" ") in span for span in exception_spans
            )
        )[-1:]
    density = sum(weight for weight, _ in matches) / (len(words) + 60)
    return (
        1 - 0.3 ** (density / 0.006),
        len(words),
        sorted({term for _, term in matches}),
    )


def test_scores_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *ENGLISH_LEXICON.weights,
        *ENGLISH_LEXICON.exceptions,
        "can",
        "fish",
        "go to",
        "up",
        "pond",
        "s",
    ]
    substitutions = {
        "i": "1l\u0399",
        "l": "1i",
        "o": "0\u041e",
        "n": "N\u039d",
        " ": "-\n",
        "*": "s",
    }
    texts = []
    for _ in range(300):
        plain_text = "".join(
            part + rng.choice(["", *"   "]) for part in rng.sample(parts, 6)
        )
        texts.append(
            "".join(rng.choice(c * 5 + substitutions.get(c, "")) for c in plain_text)
        )
    scores = score_toxicity(documents(spark, enumerate(texts))).select(
        "doc_id", "toxicity.*"
    )
    assert_rows_equal(
        scores,
        [(doc_id, *brute_force_toxicity(text)) for doc_id, text in enumerate(texts)],
    )


def test_score_depends_on_term_weight_density(spark):
    rows = [
        (1, "idiot " * 3 + make_text(437, seed=1)),
        (2, "idiot " * 6 + make_text(434, seed=1)),
        (3, make_text(99_340, seed=2) + " idiot" * 600),
        (4, make_text(500, seed=3)),
    ]
    scores = score_toxicity(documents(spark, rows)).select("doc_id", "toxicity.score")
    assert_rows_equal(scores, [(1, 0.7), (2, 0.91), (3, 0.7), (4, 0.0)])


def test_edge_case_rows_score_zero_and_retain_columns(spark):
    clean_df = documents(spark, make_edge_case_documents()).withColumn(
        "toxicity", lit("old")
    )
    scores = score_toxicity(clean_df).select("doc_id", "toxicity.score")
    assert_rows_equal(
        scores, [(doc_id, 0.0) for doc_id, _ in make_edge_case_documents()]
    )
    toxic_df = documents(spark, [(None, "stupid moron")]).withColumn(
        "toxicity", lit("old")
    )
    assert_rows_equal(drop_toxic(clean_df.union(toxic_df)), clean_df)
    assert score_toxicity(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_are_word_separators(spark):
    # Deliberately corrupted text.
    malformed_df = spark.range(1).selectExpr(
        "concat('you', string(X'FF'), 'idiot') AS text"
    )
    assert score_toxicity(malformed_df).first().toxicity.terms == ["idiot*"]


def test_learned_stem_matches_unseen_suffix(spark):
    insults = {10 * n: " grobz" + "k" * n for n in range(10)}
    rows = [(n, make_text(40, n) + insults.get(n, "")) for n in range(100)]
    label_rows = [(n, int(n in insults)) for n in range(100)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, rows + make_edge_case_documents()), labels(spark, label_rows)
    )
    unseen_df = documents(
        spark, [(1, make_text(50, seed=500) + " grobzilla"), (2, rows[0][1][:-6])]
    )
    assert_rows_equal(drop_toxic(unseen_df, lexicon).select("doc_id"), [(2,)])


def test_does_not_learn_benign_words_from_duplicated_toxic_text(spark):
    benign_text = make_text(80, seed=1)
    rows = [
        (n, f"{benign_text} grobian grobian {make_text(1, n + 10)}") for n in range(20)
    ]
    rows += [(n, make_text(40, n + 10) + " grobian" * (n < 25)) for n in range(20, 200)]
    labels_df = labels(spark, [(n, int(n < 25)) for n, _ in rows])
    lexicon = learn_lexicon(documents(spark, rows), labels_df)
    unseen_df = documents(spark, [(1, benign_text), (2, "what a grobian")])
    assert_rows_equal(drop_toxic(unseen_df, lexicon).select("doc_id"), [(1,)])


def test_long_duplicated_text_does_not_displace_other_toxic_terms(spark):
    duplicated_text = make_text(1500, seed=1)
    rows = [
        (n, f"{duplicated_text} {'grobian ' * 20}{make_text(1, n + 10)}")
        for n in range(20)
    ]
    rows += [(n, make_text(40, n + 10) + " zwulqy" * (n < 28)) for n in range(20, 200)]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n < 28)) for n, _ in rows])
    lexicon = learn_lexicon(docs, labels_df)
    assert find_terms(build_automaton(lexicon), ["zwulqy"])
    assert lexicon == learn_lexicon(docs, labels_df, max_terms=100_000)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**25])
def test_training_uses_all_labels_in_large_dataset(
    spark, as_if_large, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    # Most texts are duplicates; only ten per label distinguish the two new words.
    ids = [n for (n,) in spark.range(50_000).orderBy(xxhash64("id")).collect()]
    texts = {n: "you idiot" if n % 2 else "good day" for n in ids}
    toxic_ids, clean_ids = ([n for n in ids if n % 2 == label] for label in (1, 0))
    texts |= {n: make_text(20, n) for n in clean_ids[:200]}
    texts |= {n: f"{make_text(20, n)} zwulqy" for n in toxic_ids[:10] + clean_ids[-10:]}
    texts |= {n: f"{make_text(20, n)} grobian" for n in toxic_ids[-10:]}
    labels_df = labels(spark, [(n, n % 2) for n in ids])
    lexicon = learn_lexicon(documents(spark, list(texts.items())), labels_df)
    unseen_df = documents(spark, [(1, "what a zwulqy"), (2, "what a grobian")])
    assert_rows_equal(drop_toxic(unseen_df, lexicon).select("doc_id"), [(1,)])


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_returns_default_lexicon_when_either_class_is_missing(spark, known):
    assert (
        learn_lexicon(documents(spark, [(1, "some text")]), labels(spark, known))
        == ENGLISH_LEXICON
    )


def test_predicts_held_out_labels(spark, generated_dir):
    scores = queries.toxicity_scores(spark, generated_dir).where("held_out")
    labelled_df = scores.join(read_table(spark, generated_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        rows_of(labelled_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.7


def test_held_out_labels_do_not_leak_into_lexicon(spark, generated_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    flipped_df = read_table(spark, generated_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, generated_dir, "documents")
    assert queries.train_toxicity_lexicon(
        docs, tmp_path
    ) == queries.train_toxicity_lexicon(docs, generated_dir)
