"""Tests for parsing raw extracts and responses. All malformed input here is synthetic."""

import json
import random

from roadflow.plans import ingest, quality
from roadflow.sources.extracts import parse_extracts
from roadflow.sources.responses import explode_entries, parse_responses
from tests.comparing import assert_rows_equal, rows_of
from tests.datasets import (
    JSON_INJECTION_BODIES,
    FETCHED_AT,
    body,
    get_file_mtimes,
    make_df,
)


def test_each_line_gets_first_matching_status(spark):
    expected = {
        "T1,2022,7,100,99.5": "ok",
        " T1,2022,07,NA,": "ok",
        "T1,2022,7,-1,-0.5": "ok",
        "": "field_count",
        "T1,2022,7,100": "field_count",
        "T1,2022,x,100,99,1": "field_count",
        "point_id,year,month,mdt,coverage": "bad_number",
        ",2022,7, 100,99": "bad_number",
        "T1,2022,7,+100,99": "bad_number",
        "T1,2022,7,100.0,99": "bad_number",
        "T1,2022,7,100,99.": "bad_number",
        "T1,2022,7,100,NaN": "bad_number",
        "T1,2022,7,100,99\n": "bad_number",
        "T1,2147483648,7,100,99": "bad_number",
        "T1,2022,7,9223372036854775808,99": "bad_number",
        "NA,2022,7,100,99": "bad_key",
        "T1,,7,100,99": "bad_key",
        "T1,2022,NA,100,99": "bad_key",
        "T1,2022,13,100,99": "bad_key",
    }
    texts = ["point_id,year,month,mdt,coverage", *expected]
    lines = [
        (1, line_no, FETCHED_AT, text) for line_no, text in enumerate(texts, start=1)
    ]
    parsed_df = parse_extracts(make_df(spark, "traffic_extracts", lines))
    assert dict(parsed_df.select("line_text", "status").collect()) == expected


def test_columns_are_resolved_from_each_file_header(spark):
    lines_df = make_df(
        spark,
        "traffic_extracts",
        [
            (1, 1, FETCHED_AT, "mdt,days,month,year,point_id,mdt,Coverage"),
            (1, 2, FETCHED_AT, "5,x,7,2022,T1,6,99"),
            (2, 2, FETCHED_AT, "T1,2022,7,100,99"),
        ],
    )
    assert_rows_equal(
        parse_extracts(lines_df).drop("line_no", "fetched_at", "line_text"),
        [
            (1, "ok", "T1", 2022, 7, 5, None),
            (2, "field_count", None, None, None, None, None),
        ],
    )


def test_response_validation_is_all_or_nothing(spark):
    valid_entry = {"month": 7}
    invalid_fields = [
        {"month": 0},
        {"month": None},
        {"month": "7"},
        {"month": 7.0},
        {"day_type": 5},
        {"period": ["month"]},
        {"index_total": "1.5"},
        {"index_total": "NaN"},
        {"index_total_p": float("nan")},
        {"base_volume": 1.5},
        {"base_volume": True},
        {"calculation_volume": 2**63},
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "<html>",
        "{}",
        '{"indices":null}',
        '{"indices":{"month":7}}',
        '{"indices":[7]}',
        '{"indices":[null]}',
        "{'indices':[]}",
        f"[{body()}]",
        body(valid_entry)[:-1],
        body() + "x",
        body() + body(),
        f"{body()},{body()}",
        body() + "]}",
    ]
    expected = {
        body(valid_entry): "ok",
        '{\n "notice": 1,\n "indices": [{"month": 7, "day_type": null, "new": {}}]\n}\n': "ok",
        body(): "empty",
        **{
            body(valid_entry, valid_entry | fields): "rejected"
            for fields in invalid_fields
        },
        **dict.fromkeys(malformed_bodies + JSON_INJECTION_BODIES, "rejected"),
    }
    raw_rows = [(i, "T1", 2022, FETCHED_AT, text) for i, text in enumerate(expected)]
    parsed_df = parse_responses(make_df(spark, "index_responses", raw_rows))
    statuses = dict(parsed_df.select("response_id", "status").collect())
    assert {text: statuses[i] for i, text in enumerate(expected)} == expected


def test_fuzzed_body_statuses_match_strict_json_parser(spark):
    def classify(text: str) -> str:
        try:
            entries = json.loads(text, parse_constant=int)["indices"]
            months = [entry["month"] for entry in entries]
        except (ValueError, KeyError, TypeError):
            return "rejected"
        if type(entries) is not list or not all(
            type(n) is int and 1 <= n <= 12 for n in months
        ):
            return "rejected"
        return "ok" if entries else "empty"

    rng = random.Random(1)
    fuzz_tokens = [*'{}[],:"\\ \n\b07-.e', ""]
    fuzz_tokens += ["]}", '],"x":[', '],"parts":[{},', "NaN", "//", body()]
    bodies = set()
    while len(bodies) < 5000:
        text = rng.choice([body(), body({"month": 7, "note": ["a", 1]}, {"month": 1})])
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(text), rng.randrange(len(text))])
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randrange(2) :]
            )
        bodies.add(text)
    raw_rows = [(i, "T1", 2022, FETCHED_AT, text) for i, text in enumerate(bodies)]
    parsed_df = parse_responses(make_df(spark, "index_responses", raw_rows))
    statuses = dict(parsed_df.select("response_id", "status").collect())
    assert [
        text for i, text in enumerate(bodies) if statuses[i] != classify(text)
    ] == []


def test_explode_entries_preserves_order_duplicates_and_values(spark):
    entry = {
        "month": 7,
        "day_type": 'a"ø',
        "period": "5",
        "index_total": 1,
        "base_volume": 2**40,
    }
    raw_rows = [(1, "T1", 2022, FETCHED_AT, body(entry, {"month": 1}, entry))]
    entries_df = explode_entries(
        parse_responses(make_df(spark, "index_responses", raw_rows))
    )
    assert_rows_equal(
        entries_df.drop("response_id", "status", "point_id", "year", "fetched_at"),
        [
            (1, 7, 'a"ø', "5", 1.0, None, 2**40, None),
            (2, 1, None, None, None, None, None, None),
            (3, 7, 'a"ø', "5", 1.0, None, 2**40, None),
        ],
    )


def test_every_line_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = ingest.ingest_traffic_extracts(spark, awkward_dir, str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / "extracted_traffic"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_lines"))
    keys = ["extract_id", "line_no"]
    assert (tmp_path / "extracted_traffic" / "year=2022").is_dir()
    assert {"status", "line_text"} <= set(quarantined_df.columns)
    assert_rows_equal(
        loaded_df.select(keys), lines_df.where("status = 'ok'").select(keys)
    )
    assert_rows_equal(
        quarantined_df.select(keys), lines_df.where("status != 'ok'").select(keys)
    )


def test_rejected_responses_are_quarantined_once_unmodified(
    spark, awkward_dir, tmp_path
):
    result_df = ingest.ingest_index_responses(spark, awkward_dir, str(tmp_path))
    raw_df = spark.read.parquet(f"{awkward_dir}/index_responses.parquet").distinct()
    rejected_df = raw_df.join(
        result_df.where("status = 'rejected'"), "response_id", "semi"
    )
    assert not rejected_df.isEmpty()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantined_responses")), rejected_df
    )
    loaded_df = spark.read.parquet(str(tmp_path / "response_entries"))
    assert loaded_df.count() == result_df.where("status = 'ok'").count()


def test_validation_quarantines_invalid_rows_without_modifying_inputs(
    spark, example_dir, tmp_path
):
    mtimes_before = get_file_mtimes(example_dir)
    report_df = quality.input_validation_report(spark, example_dir, str(tmp_path))
    assert ("watchlist", "unknown_point", 2, 1) in rows_of(report_df)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "watchlist"))
    assert_rows_equal(quarantined_df, [("watchlist", "unknown_point", "T9", "Ukjent")])
    assert get_file_mtimes(example_dir) == mtimes_before
