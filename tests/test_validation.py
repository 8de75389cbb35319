"""Field rules one fault at a time, with both sides of every boundary."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dealscope.functions.coerce import parse_flag, parse_iso_date, parse_number
from dealscope.operators import validation
from dealscope.schema import DEAL_FIELDS
from dealscope.sources.deal_files import write_deal_files
from dealscope.sources.feed import null_tokens, read_feed, read_feed_csv, scan_raw_feed
from rows import deals, feed


def _one(spark, fn, text):
    return spark.createDataFrame([(text,)], "s string").select(fn(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-02-28", dt.date(2019, 2, 28)),
        ("2019-02-03T00:00:00", dt.date(2019, 2, 3)),
        ("2019-02-03 00:00:00", dt.date(2019, 2, 3)),
        ("0001-01-01", dt.date(1, 1, 1)),
        ("2019-02-30", None),
        ("2019-2-3", None),
        ("03/02/2019", None),
        ("2019", None),
        ("0000-01-01", None),
        ("2019-02-03T10:30:00", None),
        ("2019-02-03T00:00:00Z", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    assert _one(spark, parse_iso_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5),
        ("-3", -3.0),
        ("+4", 4.0),
        (".5", 0.5),
        ("7.", 7.0),
        ("1e3", 1000.0),
        ("2E-2", 0.02),
        ("100.00", 100.0),
        ("1,000", None),
        ("$5", None),
        ("5M", None),
        ("0x1p3", None),
        ("inf", None),
        ("NaN", None),
        ("1e400", None),
        (" 5", None),
        ("10d", None),
        (None, None),
    ],
)
def test_numbers(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("True", True), ("yes", True), ("ON", True), ("1", True), ("f", False), ("No", False), ("off", False), ("0", False), ("maybe", None), ("", None)],
)
def test_flags(spark, text, expected):
    assert _one(spark, parse_flag, text) == expected


def _report(spark, **fields):
    rows = scan_raw_feed(feed(spark, fields))
    return sorted((r["field"], r["rule"], r["value"]) for r in validation.validation_report(rows).collect())


def test_clean_row_has_no_violation(spark):
    assert _report(spark) == []


def test_missing_tokens_are_required_failures(spark):
    assert _report(spark, region="NA", deal_name="null") == [("deal_name", "required", None), ("region", "required", None)]


def test_blank_text_is_present(spark):
    assert _report(spark, deal_name=" ") == []


def test_enum_is_exact(spark):
    assert _report(spark, deal_type="codeshare") == [("deal_type", "enum", "codeshare")]
    assert _report(spark, status="Completed ") == [("status", "enum", "Completed ")]


def test_type_failure_comes_before_rule(spark):
    assert _report(spark, deal_value_usd_m="-5x") == [("deal_value_usd_m", "type", "-5x")]
    assert _report(spark, deal_value_usd_m="-5") == [("deal_value_usd_m", "non_negative", "-5")]
    assert _report(spark, deal_value_usd_m="-0") == []


def test_rationale_length_after_unicode_strip(spark):
    twenty = "a" * 20
    assert _report(spark, strategic_rationale="　\t" + twenty + " \n") == []
    nineteen = " " + "a" * 19 + " "
    assert _report(spark, strategic_rationale=nineteen) == [("strategic_rationale", "min_length", nineteen)]
    assert _report(spark, strategic_rationale="a b" + "c" * 17) == []


def test_rows_fail_exactly_when_the_report_names_them(spark):
    # made-up cells at the edges of each rule
    cells = {
        "announced_date": ["0000-01-01", "0001-01-01", "2019-02-30", "2019-02-03T00:00:00", "2019-02-03\n"],
        "deal_value_usd_m": ["-0", "-0.1", "-5x", "1e400", "-1e400", "1e-400", "NaN", "inf", "7.", "."],
        "deal_value_disclosed": ["YES", "off", "maybe", " 1"],
        "strategic_rationale": ["a" * 20, " " + "a" * 19 + " ", "　" + "a" * 20],
        **{field: [domain[0], domain[0].upper(), domain[0] + " "] for field, domain in validation.ENUM_DOMAINS.items()},
    }
    edges = [{field: text} for field in DEAL_FIELDS for text in [*cells.get(field, ["", " "]), "NA", None]]
    rows = scan_raw_feed(feed(spark, {}, *edges))
    named = {r.row_index for r in validation.validation_report(rows).collect()}
    failed = {r.row_index: r.failed for r in validation.flag_failed(rows).collect()}
    assert len(failed) == len(edges) + 1 and {i for i, fails in failed.items() if fails} == named
    assert {r.row_index for r in validation.conform_columns(rows).collect()} == failed.keys() - named


def _largest_method(df):
    """Bytes of the longest method generated for the query; the JVM never compiles one of over 8000."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", df._jdf.queryExecution().explainString(mode))))


def test_row_checks_stay_short_enough_to_be_compiled(spark, scratch):
    feed(spark, {}).write.parquet(f"{scratch}/feed")
    write_deal_files(deals(spark, {}), f"{scratch}/csv")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code before they run
    try:
        delivered, files = scan_raw_feed(read_feed(spark, f"{scratch}/feed")), null_tokens(read_feed_csv(spark, f"{scratch}/csv"))
        assert _largest_method(validation.conform_columns(delivered)) < 8000
        assert _largest_method(validation.flag_failed(files).select("deal_id", "failed")) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_several_faults_give_several_rows(spark):
    got = _report(spark, announced_date="2019-02-30", build_buy_partner="Partnership", deal_value_disclosed="maybe")
    assert got == [
        ("announced_date", "type", "2019-02-30"),
        ("build_buy_partner", "enum", "Partnership"),
        ("deal_value_disclosed", "type", "maybe"),
    ]


def test_copies_count_once_and_gate_counts_rows(spark):
    rows = feed(spark, {}, {"region": None, "status": "x"}, {"deal_id": "D1"})
    doubled = scan_raw_feed(rows.unionByName(rows))
    verdict = validation.validation_gate(doubled).first()
    assert (verdict["total_rows"], verdict["failed_rows"], verdict["passed"]) == (3, 1, False)
    assert [tuple(r) for r in validation.check_unique_key(doubled).collect()] == [("D1", 2)]
    with pytest.raises(validation.ValidationError) as err:
        validation.require_valid(doubled)
    assert err.value.failed_rows == 1


def test_conform_strips_only_the_rationale(spark):
    rows = scan_raw_feed(feed(spark, {"deal_name": "Alpha ", "strategic_rationale": "  Extends the network into new markets. \n"}))
    out = validation.conform_columns(rows).first()
    assert out["deal_name"] == "Alpha "
    assert out["strategic_rationale"] == "Extends the network into new markets."
    assert out["announced_year"] == 2020 and out["deal_value_disclosed"] is False


def test_flag_value_check(spark):
    df = deals(
        spark,
        {"deal_value_disclosed": True, "deal_value_usd_m": 10.0},
        {"deal_value_disclosed": True, "deal_value_usd_m": 0.0},
        {"deal_value_disclosed": False, "deal_value_usd_m": 3.0},
        {"deal_value_disclosed": False, "deal_value_usd_m": 0.0},
    )
    assert sorted(r["deal_id"] for r in validation.check_flag_value(df).collect()) == ["D2", "D3"]
