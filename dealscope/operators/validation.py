"""Validation of delivered feed rows as whole-table Spark jobs.

Every rule is a column expression over the raw (text) row, so checking the whole
feed is one narrow projection: no shuffle, no Python, and every violation of every
row is reported rather than only the first bad row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.coerce import parse_flag, parse_iso_date, parse_number
from dealscope.functions.text import strip_unicode
from dealscope.schema import (
    DEAL_FIELDS,
    ENUM_DOMAINS,
    FALSE_TOKENS,
    MIN_RATIONALE_LENGTH,
    RAW_ROW_COLUMNS,
    STORED_COLUMNS,
    TRUE_TOKENS,
)

ROW_KEY = ["batch_id", "row_index"]
REPORT_COLUMNS = ["batch_id", "row_index", "deal_id", "field", "rule", "value"]

# Parsers of the typed fields.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "announced_date": parse_iso_date,
    "deal_value_usd_m": parse_number,
    "deal_value_disclosed": parse_flag,
}


@dataclass(frozen=True)
class Rule:
    """One check of one field: ``fails`` is true on a violating row."""

    field: str
    rule: str
    fails: Callable[[], Column]
    report_value: bool = True


def _required(field: str) -> Rule:
    return Rule(field, "required", lambda: F.col(field).isNull(), report_value=False)


def _type(field: str) -> Rule:
    parse = PARSERS[field]
    return Rule(field, "type", lambda: F.col(field).isNotNull() & parse(F.col(field)).isNull())


def _enum(field: str, domain: list[str]) -> Rule:
    return Rule(field, "enum", lambda: F.col(field).isNotNull() & ~F.col(field).isin(domain))


def _min_length(field: str, n: int) -> Rule:
    return Rule(
        field, "min_length", lambda: F.length(strip_unicode(F.col(field))) < F.lit(n)
    )


def _non_negative(field: str) -> Rule:
    return Rule(field, "non_negative", lambda: parse_number(F.col(field)) < F.lit(0.0))


def deal_rules() -> dict[str, list[Rule]]:
    """Rules per field, in the order a field reports its first failure."""
    rules: dict[str, list[Rule]] = {f: [_required(f)] for f in DEAL_FIELDS}
    for f in PARSERS:
        rules[f].append(_type(f))
    for f, domain in ENUM_DOMAINS.items():
        rules[f].append(_enum(f, domain))
    rules["strategic_rationale"].append(_min_length("strategic_rationale", MIN_RATIONALE_LENGTH))
    rules["deal_value_usd_m"].append(_non_negative("deal_value_usd_m"))
    return rules


def _violation(rule: Rule) -> Column:
    value = F.col(rule.field) if rule.report_value else F.lit(None).cast("string")
    return F.struct(F.lit(rule.field).alias("field"), F.lit(rule.rule).alias("rule"), value.alias("value"))


def _first_failure(field_rules: list[Rule]) -> Column:
    expr = None
    for r in field_rules:
        expr = F.when(r.fails(), _violation(r)) if expr is None else expr.when(r.fails(), _violation(r))
    return expr


def violations_column() -> Column:
    """array<struct<field, rule, value>>: one slot per field in stored order, null when the field passes."""
    rules = deal_rules()
    return F.array(*[_first_failure(rules[f]) for f in DEAL_FIELDS])


def _fails(field_rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(r.fails(), F.lit(False)) for r in field_rules])


def _passes(field: str) -> Column:
    """True when the field breaks none of its rules, else false or null.

    Says the same as its :func:`deal_rules` in one condition, which reads the text once or twice instead of once
    or more per rule. Filters repeat the clean-up of the text at each reading, and the JVM does not compile
    a method that grows too long.
    """
    value = F.col(field)
    if field == "deal_value_usd_m":
        return parse_number(value) >= F.lit(0.0)
    if field == "strategic_rationale":
        return F.length(strip_unicode(value)) >= F.lit(MIN_RATIONALE_LENGTH)
    if field == "deal_value_disclosed":
        return F.lower(value).isin(TRUE_TOKENS + FALSE_TOKENS)
    if field in ENUM_DOMAINS:
        return value.isin(ENUM_DOMAINS[field])
    return (PARSERS[field](value) if field in PARSERS else value).isNotNull()


def failed_column() -> Column:
    """True when any field of the row has a violation."""
    return ~reduce(lambda a, b: a & b, [F.coalesce(_passes(f), F.lit(False)) for f in DEAL_FIELDS])


def failed_fields_column() -> Column:
    """array<string>: names of the failing fields, in stored order (empty for a passing row)."""
    rules = deal_rules()
    names = F.concat_ws(",", *[F.when(_fails(rules[f]), F.lit(f)) for f in DEAL_FIELDS])
    return F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))


def with_violations(rows: DataFrame) -> DataFrame:
    """Adds ``violations`` to distinct raw rows (see ``scan_raw_feed``)."""
    return rows.withColumn("violations", violations_column())


def _exploded(rows: DataFrame, slots: Column) -> DataFrame:
    """Report rows from an array of nullable violation structs (null slots dropped)."""
    return (
        rows.select("batch_id", "row_index", "deal_id", F.explode(slots).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select("batch_id", "row_index", "deal_id", "_v.field", "_v.rule", "_v.value")
    )


def _report_of(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    return _exploded(rows, F.array(*[F.when(r.fails(), _violation(r)) for r in rules]))


def coerce_types(rows: DataFrame) -> DataFrame:
    """Typed date, value and flag of each raw row, null where the text does not parse."""
    return rows.select(
        "batch_id",
        "row_index",
        "deal_id",
        *[PARSERS[f](F.col(f)).alias(f) for f in PARSERS],
    )


def check_required(rows: DataFrame) -> DataFrame:
    """One row per missing field of every raw row."""
    return _report_of(rows, [_required(f) for f in DEAL_FIELDS])


def check_enums(rows: DataFrame) -> DataFrame:
    """Non-null values of the enumerated fields outside their domains."""
    return _report_of(rows, [_enum(f, d) for f, d in ENUM_DOMAINS.items()])


def check_min_length(rows: DataFrame) -> DataFrame:
    """Rationales under the minimum length once white space is stripped."""
    return _report_of(rows, [_min_length("strategic_rationale", MIN_RATIONALE_LENGTH)])


def check_non_negative(rows: DataFrame) -> DataFrame:
    """Deal values that parse as numbers below zero."""
    return _report_of(rows, [_non_negative("deal_value_usd_m")])


def validation_report(rows: DataFrame) -> DataFrame:
    """Every violation of every raw row, one per failing field."""
    return _exploded(rows, violations_column())


def flag_failed(rows: DataFrame) -> DataFrame:
    """Adds boolean ``failed``: the row has at least one violation."""
    return rows.withColumn("failed", failed_column())


class ValidationError(ValueError):
    """Raised by a failed gate; carries the number of failing rows."""

    def __init__(self, failed_rows: int, total_rows: int, duplicate_ids: int = 0):
        repeated = f"; {duplicate_ids} deal ids repeat" if duplicate_ids else ""
        found = f"{failed_rows} of {total_rows} rows failed validation" if total_rows else "no rows were delivered"
        super().__init__(f"{found}{repeated}")
        self.failed_rows = failed_rows
        self.total_rows = total_rows


def validation_gate(rows: DataFrame) -> DataFrame:
    """One row: total_rows, failed_rows (rows, not violations), passed."""
    return (
        flag_failed(rows)
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("failed").alias("failed_rows"),
        )
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def require_valid(rows: DataFrame) -> None:
    """Runs the gate as an action and raises :class:`ValidationError` unless every row passes."""
    verdict = validation_gate(rows).first()
    if not verdict["passed"]:
        raise ValidationError(verdict["failed_rows"], verdict["total_rows"])


def quarantine_invalid_rows(rows: DataFrame) -> DataFrame:
    """Failing raw rows with the names of their failing fields, in stored field order."""
    return (
        rows.where(failed_column())
        .select(*RAW_ROW_COLUMNS, failed_fields_column().alias("failed_fields"))
    )


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("batch_id", "row_index") else T.TimestampType() if c == "received_at" else T.StringType()) for c in RAW_ROW_COLUMNS]
    + [T.StructField("failed_fields", T.ArrayType(T.StringType()))]
)


def split_valid(rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Writes failing rows with their failed fields to ``quarantine_path``; returns the passing rows.

    The quarantine is written once, as its own table; the passing rows stay lazy so
    that the next step (conforming, loading) reads them in its own pass.
    """
    quarantine_invalid_rows(rows).write.mode("errorifexists").parquet(quarantine_path)
    return passing_rows(rows)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """A quarantine table written by :func:`split_valid`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def passing_rows(rows: DataFrame) -> DataFrame:
    """Raw rows without any violation."""
    return rows.where(~failed_column())


def conform(rows: DataFrame) -> DataFrame:
    """Raw rows converted to the 16 stored columns (plus the feed row key)."""
    typed = {f: PARSERS[f](F.col(f)) for f in PARSERS}
    typed["strategic_rationale"] = strip_unicode(F.col("strategic_rationale"))
    cols = [typed.get(f, F.col(f)).alias(f) for f in DEAL_FIELDS]
    return rows.select(*ROW_KEY, *cols).withColumn(
        "announced_year", F.year("announced_date")
    ).select(*ROW_KEY, *STORED_COLUMNS)


def conform_columns(rows: DataFrame) -> DataFrame:
    """Passing raw rows as typed stored rows, keyed by (batch_id, row_index)."""
    return conform(passing_rows(rows))


LOAD_SUMMARY_SCHEMA = "total_rows bigint, failed_rows bigint, duplicate_ids bigint, loaded boolean, rows_written bigint"


def full_refresh_load(spark: SparkSession, rows: DataFrame, table_path: str, min_rows: int = 0) -> DataFrame:
    """All-or-nothing load of distinct raw rows into the stored table at ``table_path``.

    Every row is validated and deal_id uniqueness is checked, both as one action,
    before anything is written. Only when no row fails, no id repeats and at least
    ``min_rows`` rows came is the table replaced (a new snapshot, partitioned by year);
    otherwise the old table stays untouched. Returns one summary row, whose
    ``rows_written`` is counted while the rows are written.
    """
    from dealscope.operators.batches import load_verdict
    from dealscope.sources.deal_table import write_deal_table

    verdict = load_verdict(rows).first()
    loaded = bool(verdict["loaded"]) and verdict["total_rows"] >= min_rows
    written = 0
    if loaded:
        observed = Observation("rows_written")
        write_deal_table(conform(rows).drop(*ROW_KEY).observe(observed, F.count(F.lit(1)).alias("n")), table_path)
        written = observed.get["n"]
    return spark.createDataFrame(
        [(verdict["total_rows"], verdict["failed_rows"], verdict["duplicate_ids"], loaded, written)],
        LOAD_SUMMARY_SCHEMA,
    )


def require_loaded(summary: DataFrame) -> int:
    """The rows written by :func:`full_refresh_load`; raises :class:`ValidationError` if it refused the load."""
    load = summary.first()
    if not load["loaded"]:
        raise ValidationError(load["failed_rows"], load["total_rows"], load["duplicate_ids"])
    return load["rows_written"]


def load_csv_files(spark: SparkSession, csv_path: str, table_path: str) -> int:
    """Loads a folder of CSV files as one delivery into the stored table; returns the number of rows loaded.

    Raises :class:`ValidationError`, and leaves the old table as it was, when any row fails, a deal_id
    repeats (across files too) or there are no rows.
    """
    from dealscope.sources.feed import null_tokens, read_feed_csv

    rows = null_tokens(read_feed_csv(spark, csv_path))
    return require_loaded(full_refresh_load(spark, rows, table_path, min_rows=1))


def check_unique_key(rows: DataFrame) -> DataFrame:
    """Non-null deal ids carried by two or more distinct raw rows."""
    return (
        rows.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def check_min_rows(deals: DataFrame, min_rows: int = 50) -> DataFrame:
    """One row: row_count, min_rows, passed. Reports; never blocks."""
    return deals.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(min_rows).cast("int").alias("min_rows"),
        (F.col("row_count") >= min_rows).alias("passed"),
    )


def check_flag_value(deals: DataFrame) -> DataFrame:
    """Stored deals whose disclosure flag disagrees with their value (null counts as disagreeing)."""
    flag, value = F.col("deal_value_disclosed"), F.col("deal_value_usd_m")
    consistent = (flag & (value > 0)) | (~flag & (value == 0))
    return deals.where(~F.coalesce(consistent, F.lit(False))).select(
        "deal_id", "deal_value_usd_m", "deal_value_disclosed"
    )


def violation_summary(report: DataFrame) -> DataFrame:
    """Violations per (field, rule): count, batches touched, value of the earliest one."""
    from dealscope.functions.ranking import first_by

    per_batch = report.groupBy("field", "rule", "batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("row_index", "value")).alias("first"),
    )
    return per_batch.groupBy("field", "rule").agg(
        F.sum("n").alias("violations"),
        F.count(F.lit(1)).alias("batches"),
        first_by(F.col("first.value"), F.col("batch_id"), F.col("first.row_index")).alias(
            "example_value"
        ),
    )
