"""Ingestion jobs over the delivery feed: scan, validate, quarantine, judge batches, load.

Each job takes the session and the folder of Parquet tables (``deal_feed``, and
``deal_book`` as the stored table) and returns a DataFrame. Jobs whose purpose is
to record something (the validation report, batch verdicts, the quarantine, the
review queue, a loaded table) write it under the session's checkpoint folder and
return what they read back.

Each ``*_SQL`` constant states the same result over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import batches, validation
from dealscope.schema import DEAL_FIELDS, MISSING_TOKENS, STORED_COLUMNS
from dealscope.session import fresh_folder
from dealscope.sources import deal_table, feed
from dealscope.sources.tables import table_path
from dealscope.plans.dashboard import deals_of


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivered rows, missing-value tokens as nulls."""
    return feed.scan_raw_feed(feed_of(spark, tables_dir))


def feed_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.read_feed(spark, table_path(tables_dir, "deal_feed"))


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scan_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per delivered (batch_id, row_index)."""
    return raw_rows(spark, tables_dir)


_QUOTED_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NULLED = ",\n    ".join(f"CASE WHEN {c} IN ({_QUOTED_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in DEAL_FIELDS)

# Distinct raw rows with missing-value tokens as nulls.
RAW_SQL = f"""
raw AS (
  SELECT batch_id, row_index, received_at,
    {_NULLED}
  FROM (SELECT DISTINCT * FROM deal_feed)
)"""

SCAN_RAW_FEED_SQL = f"WITH {RAW_SQL} SELECT * FROM raw"

# Unicode white space for stripping (the characters Python's str.strip() removes).
_WS = (
    "\\x{0009}\\x{000A}\\x{000B}\\x{000C}\\x{000D}\\x{001C}\\x{001D}\\x{001E}\\x{001F}\\x{0020}\\x{0085}\\x{00A0}"
    "\\x{1680}\\x{2000}\\x{2001}\\x{2002}\\x{2003}\\x{2004}\\x{2005}\\x{2006}\\x{2007}\\x{2008}\\x{2009}\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def strip_sql(col: str) -> str:
    """SQL removing Unicode white space at both ends of ``col``."""
    return f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"

# Raw rows with the three typed fields parsed: d (date), v (finite number), fl (flag).
TYPED_SQL = f"""
{RAW_SQL}, typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(announced_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T00:00:00| 00:00:00)?')
              AND substr(announced_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(substr(announced_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(deal_value_usd_m, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(deal_value_usd_m AS DOUBLE))
         THEN TRY_CAST(deal_value_usd_m AS DOUBLE) END AS v,
    CASE WHEN lower(deal_value_disclosed) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(deal_value_disclosed) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS fl
  FROM raw
)"""


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed date, value and flag of each distinct feed row, null where unparsable."""
    return validation.coerce_types(raw_rows(spark, tables_dir))


COERCE_TYPES_SQL = f"""
WITH {TYPED_SQL}
SELECT batch_id, row_index, deal_id, d AS announced_date, v AS deal_value_usd_m, fl AS deal_value_disclosed FROM typed"""

_ENUMS = {
    "deal_type": "'Acquisition', 'Joint Venture', 'Codeshare', 'Equity Stake', 'Tech Partnership'",
    "build_buy_partner": "'Build', 'Buy', 'Partner'",
    "status": "'Completed', 'Pending', 'Blocked', 'Unwound', 'Explored'",
}


def _field_violation_sql(field: str) -> str:
    """First failure of one field, in the order required, type, rule."""
    checks = [(f"{field} IS NULL", "required")]
    typed = {"announced_date": "d", "deal_value_usd_m": "v", "deal_value_disclosed": "fl"}
    if field in typed:
        checks.append((f"{typed[field]} IS NULL", "type"))
    if field in _ENUMS:
        checks.append((f"{field} NOT IN ({_ENUMS[field]})", "enum"))
    if field == "strategic_rationale":
        checks.append((f"length({strip_sql(field)}) < 20", "min_length"))
    if field == "deal_value_usd_m":
        checks.append(("v < 0", "non_negative"))
    rule = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for c, r in checks) + " END"
    fails = " OR ".join(f"({c})" for c, _ in checks)
    return (
        f"SELECT batch_id, row_index, deal_id, '{field}' AS field, {rule} AS rule, "
        f"CASE WHEN {field} IS NULL THEN NULL ELSE {field} END AS value, {DEAL_FIELDS.index(field)} AS pos "
        f"FROM typed WHERE {fails}"
    )


# One row per failing (row, field): the field's first failure.
VIOLATIONS_SQL = f"""
{TYPED_SQL}, viol AS (
  {" UNION ALL ".join(_field_violation_sql(f) for f in DEAL_FIELDS)}
)"""

_REPORT = "batch_id, row_index, deal_id, field, rule, value"


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missing field of every distinct feed row."""
    return validation.check_required(raw_rows(spark, tables_dir))


CHECK_REQUIRED_SQL = f"WITH {VIOLATIONS_SQL} SELECT {_REPORT} FROM viol WHERE rule = 'required'"


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal type, posture and status values outside their allowed sets."""
    return validation.check_enums(raw_rows(spark, tables_dir))


CHECK_ENUMS_SQL = f"WITH {VIOLATIONS_SQL} SELECT {_REPORT} FROM viol WHERE rule = 'enum'"


def check_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rationales under 20 characters after stripping white space."""
    return validation.check_min_length(raw_rows(spark, tables_dir))


CHECK_MIN_LENGTH_SQL = f"WITH {VIOLATIONS_SQL} SELECT {_REPORT} FROM viol WHERE rule = 'min_length'"


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal values that are valid numbers below zero."""
    return validation.check_non_negative(raw_rows(spark, tables_dir))


CHECK_NON_NEGATIVE_SQL = f"WITH {VIOLATIONS_SQL} SELECT {_REPORT} FROM viol WHERE rule = 'non_negative'"


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of every distinct feed row, written as a table and read back."""
    return _written(spark, validation.validation_report(raw_rows(spark, tables_dir)), "validation-report")


VALIDATION_REPORT_SQL = f"WITH {VIOLATIONS_SQL} SELECT {_REPORT} FROM viol"


def validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct rows, failing rows, passed."""
    return validation.validation_gate(raw_rows(spark, tables_dir))


VALIDATION_GATE_SQL = f"""
WITH {VIOLATIONS_SQL}
SELECT (SELECT count(*) FROM raw) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT batch_id, row_index FROM viol)) AS failed_rows,
       (SELECT count(*) FROM viol) = 0 AS passed"""


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal ids carried by two or more distinct feed rows."""
    return validation.check_unique_key(raw_rows(spark, tables_dir))


CHECK_UNIQUE_KEY_SQL = f"""
WITH {RAW_SQL}
SELECT deal_id, count(*) AS occurrences FROM raw WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) >= 2"""

# Distinct rows without any violation, as the 16 stored columns.
CLEAN_SQL = f"""
{VIOLATIONS_SQL}, clean AS (
  SELECT batch_id, row_index, received_at, deal_id, d AS announced_date, deal_name, acquirer, target_or_partner,
         deal_type, capability_area, region, v AS deal_value_usd_m, fl AS deal_value_disclosed,
         {strip_sql("strategic_rationale")} AS strategic_rationale, build_buy_partner, source_name,
         source_url, status, CAST(year(d) AS INTEGER) AS announced_year
  FROM typed t
  WHERE NOT EXISTS (SELECT 1 FROM viol x WHERE x.batch_id = t.batch_id AND x.row_index = t.row_index)
)"""


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing feed rows as the 16 typed stored columns."""
    return validation.conform_columns(raw_rows(spark, tables_dir))


CONFORM_COLUMNS_SQL = f"WITH {CLEAN_SQL} SELECT batch_id, row_index, {', '.join(STORED_COLUMNS)} FROM clean"


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing feed rows with their failed fields, written to a quarantine table and read back."""
    path = fresh_folder(spark, "quarantine")
    validation.split_valid(raw_rows(spark, tables_dir), path)
    return validation.read_quarantine(spark, path)


QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {VIOLATIONS_SQL}, f AS (
  SELECT batch_id, row_index, list(field ORDER BY pos) AS failed_fields FROM viol GROUP BY ALL
)
SELECT r.*, f.failed_fields FROM raw r JOIN f USING (batch_id, row_index)"""


def full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as one all-or-nothing load into a fresh stored table; one summary row."""
    return validation.full_refresh_load(spark, raw_rows(spark, tables_dir), fresh_folder(spark, "deal-table"))


FULL_REFRESH_LOAD_SQL = f"""
WITH {VIOLATIONS_SQL}, v AS (
  SELECT (SELECT count(*) FROM raw) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT batch_id, row_index FROM viol)) AS failed_rows,
         (SELECT count(*) FROM (SELECT deal_id FROM raw WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) >= 2))
           AS duplicate_ids
)
SELECT total_rows, failed_rows, duplicate_ids, failed_rows = 0 AND duplicate_ids = 0 AS loaded,
       CASE WHEN failed_rows = 0 AND duplicate_ids = 0 THEN total_rows ELSE 0 END AS rows_written
FROM v"""


def batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per delivered batch, written as a table and read back."""
    return _written(spark, batches.batch_gate(raw_rows(spark, tables_dir)), "batch-verdicts")


# Per-batch verdicts: failing rows, ids repeated inside the batch, accepted.
GATE_SQL = """
failing AS (SELECT DISTINCT batch_id, row_index FROM viol),
repeats AS (
  SELECT batch_id, count(*) AS duplicate_ids FROM (
    SELECT batch_id, deal_id FROM raw WHERE deal_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY batch_id
), per_batch AS (
  SELECT r.batch_id, min(r.received_at) AS received_at, count(*) AS total_rows, count(f.row_index) AS failed_rows
  FROM raw r LEFT JOIN failing f USING (batch_id, row_index) GROUP BY r.batch_id
), gate AS (
  SELECT b.batch_id, b.received_at, b.total_rows, b.failed_rows, coalesce(d.duplicate_ids, 0) AS duplicate_ids,
         b.failed_rows = 0 AND coalesce(d.duplicate_ids, 0) = 0 AS accepted
  FROM per_batch b LEFT JOIN repeats d USING (batch_id)
)"""

BATCH_GATE_SQL = f"WITH {VIOLATIONS_SQL}, {GATE_SQL} SELECT * FROM gate"


def merge_accepted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after upserting accepted batches in order of arrival, written and read back."""
    path = fresh_folder(spark, "deal-table")
    batches.publish_accepted_batches(raw_rows(spark, tables_dir), path, deals_of(spark, tables_dir))
    return deal_table.read_deal_table(spark, path)


MERGE_ACCEPTED_BATCHES_SQL = f"""
WITH {CLEAN_SQL}, {GATE_SQL},
incoming AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.deal_id ORDER BY g.received_at DESC, c.batch_id DESC) AS k
  FROM clean c JOIN gate g ON g.batch_id = c.batch_id AND g.accepted
)
SELECT {', '.join(STORED_COLUMNS)} FROM incoming WHERE k = 1
UNION ALL
SELECT {', '.join(STORED_COLUMNS)} FROM deal_book b WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.deal_id = b.deal_id)"""


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: delivered, distinct, valid and quarantined rows, and whether they balance."""
    return batches.reconcile_counts(feed_of(spark, tables_dir), raw_rows(spark, tables_dir))


RECONCILE_COUNTS_SQL = f"""
WITH {VIOLATIONS_SQL}, failing AS (SELECT DISTINCT batch_id, row_index FROM viol),
dl AS (SELECT batch_id, count(*) AS delivered_rows FROM deal_feed GROUP BY batch_id),
ds AS (
  SELECT r.batch_id, count(*) AS distinct_rows, count(*) - count(f.row_index) AS valid_rows,
         count(f.row_index) AS quarantined_rows
  FROM raw r LEFT JOIN failing f USING (batch_id, row_index) GROUP BY r.batch_id
)
SELECT dl.batch_id, dl.delivered_rows, ds.distinct_rows, ds.valid_rows, ds.quarantined_rows,
       ds.distinct_rows = ds.valid_rows + ds.quarantined_rows AND ds.distinct_rows > 0 AS balanced
FROM dl JOIN ds USING (batch_id)"""


def late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches received after batches numbered later than them."""
    return batches.late_batches(batches.batch_arrivals(feed_of(spark, tables_dir).select("batch_id", "received_at")))


LATE_BATCHES_SQL = """
WITH b AS (SELECT batch_id, min(received_at) AS received_at FROM deal_feed GROUP BY batch_id)
SELECT b.batch_id, b.received_at, count(*) AS overtaken_by,
       CAST(floor((epoch_us(b.received_at) - epoch_us(min(c.received_at))) / 1000000) AS BIGINT) AS delay_seconds
FROM b JOIN b c ON c.batch_id > b.batch_id AND c.received_at < b.received_at
GROUP BY b.batch_id, b.received_at"""


def deal_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deal id, its passing delivered versions in arrival order, marking changes."""
    return batches.deal_versions(raw_rows(spark, tables_dir))


_FACT_LIST = ", ".join(c for c in STORED_COLUMNS if c != "deal_id")

DEAL_VERSIONS_SQL = f"""
WITH {CLEAN_SQL}, arr AS (SELECT batch_id, min(received_at) AS arrived FROM raw GROUP BY batch_id),
v AS (
  SELECT c.*, a.arrived,
         row_number() OVER (PARTITION BY c.deal_id ORDER BY a.arrived, c.batch_id, c.row_index) AS version,
         lag(struct_pack({_FACT_LIST})) OVER (PARTITION BY c.deal_id ORDER BY a.arrived, c.batch_id, c.row_index) AS prev
  FROM clean c JOIN arr a USING (batch_id)
)
SELECT deal_id, CAST(version AS INTEGER) AS version, batch_id, row_index, arrived AS received_at,
       prev IS NULL OR prev IS DISTINCT FROM struct_pack({_FACT_LIST}) AS changed
FROM v"""


def violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per (field, rule): how many, how many batches, and the earliest example."""
    return validation.violation_summary(validation.validation_report(raw_rows(spark, tables_dir)))


VIOLATION_SUMMARY_SQL = f"""
WITH {VIOLATIONS_SQL}
SELECT field, rule, count(*) AS violations, count(DISTINCT batch_id) AS batches,
       arg_min(value, (batch_id, row_index)) AS example_value
FROM viol GROUP BY ALL"""


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing feed rows classified against the stored table, written as a queue table and read back."""
    clean = validation.conform_columns(raw_rows(spark, tables_dir))
    return _written(spark, batches.review_queue(clean, deals_of(spark, tables_dir)), "review-queue")


REVIEW_QUEUE_SQL = f"""
WITH {CLEAN_SQL}
SELECT c.batch_id, c.row_index, c.deal_id,
       CASE WHEN b.deal_id IS NULL THEN 'new'
            WHEN struct_pack({", ".join(f"c.{x}" for x in STORED_COLUMNS if x != "deal_id")})
                 IS NOT DISTINCT FROM struct_pack({", ".join(f"b.{x}" for x in STORED_COLUMNS if x != "deal_id")})
            THEN 'same' ELSE 'changed' END AS change_kind
FROM clean c LEFT JOIN deal_book b USING (deal_id)"""


def feed_backlog_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose latest passing delivery is not yet in the stored table, by age bucket."""
    return batches.feed_backlog_by_age(raw_rows(spark, tables_dir), deals_of(spark, tables_dir))


def _age_bucket_sql(age: str) -> str:
    whens = " ".join(f"WHEN {age} < {limit} THEN '{label}'" for limit, label in batches.BACKLOG_AGE_BUCKETS)
    return f"CASE {whens} ELSE '{batches.BACKLOG_OLDEST_BUCKET}' END"


FEED_BACKLOG_BY_AGE_SQL = f"""
WITH {CLEAN_SQL}, arr AS (SELECT batch_id, min(received_at) AS arrived FROM raw GROUP BY batch_id),
lv AS (
  SELECT c.*, a.arrived,
         row_number() OVER (PARTITION BY c.deal_id ORDER BY a.arrived DESC, c.batch_id DESC, c.row_index DESC) AS rn
  FROM clean c JOIN arr a USING (batch_id)
),
pend AS (
  SELECT CASE WHEN b.deal_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind, l.arrived,
         (epoch_us((SELECT max(received_at) FROM raw)) - epoch_us(l.arrived)) / 86400000000.0 AS age_days
  FROM lv l LEFT JOIN deal_book b ON b.deal_id = l.deal_id
  WHERE l.rn = 1 AND (b.deal_id IS NULL OR struct_pack({", ".join(f"l.{x}" for x in STORED_COLUMNS if x != "deal_id")})
       IS DISTINCT FROM struct_pack({", ".join(f"b.{x}" for x in STORED_COLUMNS if x != "deal_id")}))
)
SELECT {_age_bucket_sql("age_days")} AS age_bucket, change_kind, count(*) AS deals,
       min(arrived) AS oldest_received_at, max(age_days) AS max_age_days
FROM pend GROUP BY ALL"""


# Final counts of the streaming posture tally: passing distinct rows per (area, posture).
STREAM_POSTURE_COUNTS_SQL = f"WITH {CLEAN_SQL} SELECT capability_area, build_buy_partner, count(*) AS count FROM clean GROUP BY ALL"

# Final figures of the streaming intake monitor, per UTC day of receipt.
STREAM_DAILY_INTAKE_SQL = f"""
WITH {VIOLATIONS_SQL}, failing AS (SELECT DISTINCT batch_id, row_index FROM viol),
dl AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS delivered_rows FROM deal_feed GROUP BY ALL),
ds AS (
  SELECT CAST(timezone('UTC', r.received_at) AS DATE) AS day, count(*) AS distinct_rows,
         count(*) - count(f.row_index) AS passing_rows, count(f.row_index) AS failing_rows
  FROM raw r LEFT JOIN failing f USING (batch_id, row_index) GROUP BY ALL
)
SELECT dl.day, dl.delivered_rows, coalesce(ds.distinct_rows, 0) AS distinct_rows,
       coalesce(ds.passing_rows, 0) AS passing_rows, coalesce(ds.failing_rows, 0) AS failing_rows
FROM dl LEFT JOIN ds USING (day)"""
