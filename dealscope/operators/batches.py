"""Per-delivery bookkeeping of the feed: batch verdicts, counts, arrival order, versions, upserts.

A delivered batch is judged whole: it is accepted when none of its distinct rows
fails validation and no deal_id repeats inside it. Batch-level tables have one row
per batch and are built by hash aggregates keyed on batch_id; nothing gathers a
batch's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.text import canonical_text
from dealscope.operators.ordering import large_groups, with_neighbours
from dealscope.operators.validation import conform, failed_column
from dealscope.schema import STORED_COLUMNS, STORED_FACTS
from dealscope.session import checkpoint_root, written
from dealscope.sources import deal_table


def judged(rows: DataFrame) -> DataFrame:
    """Distinct raw rows with ``failed``: the row has at least one violation."""
    return rows.withColumn("failed", failed_column())


def _per_key_and_id(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, deal_id): distinct rows, failing rows and earliest receipt."""
    return judged(rows).groupBy(*keys, "deal_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("failed").alias("_failed"),
        F.min("received_at").alias("_at"),
    )


def _verdict_measures() -> list[Column]:
    repeated = F.col("deal_id").isNotNull() & (F.col("_n") >= 2)
    return [
        F.sum("_n").alias("total_rows"),
        F.sum("_failed").alias("failed_rows"),
        F.count_if(repeated).alias("duplicate_ids"),
    ]


def batch_gate(rows: DataFrame) -> DataFrame:
    """One verdict per batch: earliest receipt, distinct rows, failing rows, repeated ids, accepted.

    Two chained aggregates, per (batch, deal_id) and then per batch, give all
    measures in one pass without a join.
    """
    per_id = _per_key_and_id(rows, ["batch_id"])
    return (
        per_id.groupBy("batch_id")
        .agg(F.min("_at").alias("received_at"), *_verdict_measures())
        .withColumn("accepted", (F.col("failed_rows") == 0) & (F.col("duplicate_ids") == 0))
        .select("batch_id", "received_at", "total_rows", "failed_rows", "duplicate_ids", "accepted")
    )


def load_verdict(rows: DataFrame) -> DataFrame:
    """The whole feed judged as one load: total_rows, failed_rows, duplicate_ids, loaded."""
    per_id = _per_key_and_id(rows, [])
    return (
        per_id.agg(*_verdict_measures())
        .select(
            F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
            "duplicate_ids",
        )
        .withColumn("loaded", (F.col("failed_rows") == 0) & (F.col("duplicate_ids") == 0))
    )


def reconcile_counts(feed: DataFrame, rows: DataFrame) -> DataFrame:
    """Per batch: delivered rows (copies included), distinct, valid and quarantined rows, balanced."""
    delivered = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    judged_rows = judged(rows).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(~F.col("failed")).alias("valid_rows"),
        F.count_if("failed").alias("quarantined_rows"),
    )
    return delivered.join(judged_rows, "batch_id", "left").select(
        "batch_id",
        "delivered_rows",
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
    ).withColumn(
        "balanced",
        (F.col("distinct_rows") == F.col("valid_rows") + F.col("quarantined_rows")) & (F.col("distinct_rows") > 0),
    )


def batch_arrivals(feed: DataFrame) -> DataFrame:
    """(batch_id, received_at): one row per batch with its earliest receipt time."""
    return feed.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def late_batches(arrivals: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Batches received after batches numbered later than them.

    ``overtaken_by`` counts batches with a larger batch_id and a strictly earlier
    receipt; ``delay_seconds`` is the whole seconds from the earliest of those to the
    batch's own receipt.

    Two steps keep this away from an all-pairs comparison:

    1. The earliest receipt among all later-numbered batches (a suffix minimum over
       batch_id) decides which batches are overtaken at all. It is computed as a
       distributed scan: batches are range-partitioned by batch_id, each partition
       takes its local suffix minimum, and a table with one row per partition
       carries the minimum of all later partitions.
    2. Only an overtaken batch b looks for its overtakers, which all lie in the
       receipt window [earliest later receipt, b's receipt). That window is cut into
       fixed time buckets, and an equi-join on the bucket number finds the candidates,
       which are then compared exactly.
    """
    checkpoint_root(arrivals.sparkSession)
    ranged = (
        arrivals.repartitionByRange("batch_id")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    later_in_part = Window.partitionBy("_part").orderBy(F.col("batch_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local_later", F.min("received_at").over(later_in_part))
    per_part = ranged.groupBy("_part").agg(F.min("received_at").alias("_part_min"))
    later_parts = Window.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.withColumn("_after", F.min("_part_min").over(later_parts)).select("_part", "_after")
    suffix = local.join(carry, "_part").withColumn(
        "_earliest_later", F.least(F.col("_local_later"), F.col("_after"))
    )
    overtaken = suffix.where(F.col("_earliest_later") < F.col("received_at")).select(
        "batch_id", "received_at", "_earliest_later"
    )

    width = bucket_seconds * 1_000_000
    windows = overtaken.select(
        F.col("batch_id").alias("b_id"),
        F.col("received_at").alias("b_at"),
        F.explode(
            F.sequence(
                F.floor(_micros(F.col("_earliest_later")) / width),
                F.floor(_micros(F.col("received_at")) / width),
            )
        ).alias("_bucket"),
    )
    others = arrivals.select(
        F.col("batch_id").alias("c_id"),
        F.col("received_at").alias("c_at"),
        F.floor(_micros(F.col("received_at")) / width).alias("_bucket"),
    )
    pairs = windows.join(others, "_bucket").where((F.col("c_id") > F.col("b_id")) & (F.col("c_at") < F.col("b_at")))
    return pairs.groupBy("b_id", "b_at").agg(
        F.count(F.lit(1)).alias("overtaken_by"), F.min("c_at").alias("_first")
    ).select(
        F.col("b_id").alias("batch_id"),
        F.col("b_at").alias("received_at"),
        "overtaken_by",
        F.floor((_micros(F.col("b_at")) - _micros(F.col("_first"))) / 1_000_000).cast("long").alias("delay_seconds"),
    )


def conformed_with_arrival(rows: DataFrame) -> DataFrame:
    """Passing rows as stored columns, with their batch's earliest receipt time.

    The times are written first: then their size is known, and the rows need no exchange to meet so few.
    """
    arrivals = written(batch_arrivals(rows), "batch-arrivals")
    passing = rows.where(~failed_column())
    return conform(passing).join(arrivals, "batch_id")


ARRIVAL = ["received_at", "batch_id", "row_index"]


def deal_versions(rows: DataFrame) -> DataFrame:
    """Per deal_id, its passing feed rows numbered in arrival order, marking those that changed the deal."""
    facts = F.struct(*STORED_FACTS).alias("facts")
    versions = conformed_with_arrival(rows).select("deal_id", *ARRIVAL, facts)
    large = large_groups(rows, ["deal_id"])  # failing rows included: counting them costs less than judging all twice
    return with_neighbours(versions, ["deal_id"], ARRIVAL, ["facts"], large).select(
        "deal_id",
        F.col("position").cast("int").alias("version"),
        "batch_id",
        "row_index",
        "received_at",
        (~F.col("previous.facts").eqNullSafe(F.col("facts"))).alias("changed"),
    )


def deal_history(rows: DataFrame, book: DataFrame) -> DataFrame:
    """Every state each deal has had: the stored row first, then each passing feed row that changed it.

    A state holds from its batch's arrival (null: since before the feed) until the next one's.
    """
    facts = F.struct(*STORED_FACTS).alias("facts")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL, ["timestamp", "bigint", "bigint"])]
    states = book.select("deal_id", *nothing, facts).unionByName(
        conformed_with_arrival(rows).select("deal_id", *ARRIVAL, facts)
    )
    large = large_groups(rows.select("deal_id").union(book.select("deal_id")), ["deal_id"])
    ordered = with_neighbours(states, ["deal_id"], ARRIVAL, ["facts"], large)
    changes = ordered.where(~F.col("previous.facts").eqNullSafe(F.col("facts"))).select(*states.columns)
    return with_neighbours(changes, ["deal_id"], ARRIVAL, ["received_at"], large).select(
        "deal_id",
        F.col("position").cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        *[F.col(f"facts.{c}").alias(c) for c in STORED_FACTS],
    )


def latest_deals(rows: DataFrame, book: DataFrame) -> DataFrame:
    """The stored table after every passing feed row: each deal as last delivered, others as stored."""
    stored = book.select(F.struct(F.lit(None).cast("timestamp"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint")).alias("_at"), *STORED_COLUMNS)
    delivered = conformed_with_arrival(rows).select(F.struct(*ARRIVAL).alias("_at"), *STORED_COLUMNS)
    last = F.max_by(F.struct(*STORED_COLUMNS), F.col("_at")).alias("row")
    return delivered.union(stored).groupBy("deal_id").agg(last).select("row.*")


def match_new_deals(new: DataFrame, book: DataFrame, max_days: int = 90, most: int = 1000) -> DataFrame:
    """Stored deals that a newly delivered deal probably repeats under another id.

    Both name the same two companies in either order (case and white space aside), have the same type
    and were announced at most ``max_days`` apart. Companies with more than ``most`` such deals are busy: the
    join then also uses the time slice, so that their deals are compared within neighbouring slices only. For
    that a new deal is copied to three slices; those of all other companies are exchanged once.
    """
    one, other = canonical_text(F.col("acquirer")), canonical_text(F.col("target_or_partner"))
    same = [F.least(one, other).alias("_a"), F.greatest(one, other).alias("_b"), F.col("deal_type")]
    pair = F.xxhash64("_a", "_b", "deal_type")
    stored = book.select(*same, F.col("deal_id").alias("match_id"), F.col("announced_date").alias("_stored_date"))
    stored = written(stored.withColumn("_pair", pair), "stored-pairs")
    new = new.select(*same, "batch_id", "row_index", "deal_id", "announced_date")
    new = written(new.withColumn("_pair", pair), "new-pairs")
    busy = large_groups(new.select("_pair").union(stored.select("_pair")), ["_pair"], most).withColumn("_busy", F.lit(True))

    def slice_of(day: str) -> Column:
        return F.when(F.col("_busy"), F.floor(F.unix_date(day) / (max_days + 1))).otherwise(0)

    own = slice_of("announced_date")
    near = F.explode(F.when(F.col("_busy"), F.array(own - 1, own, own + 1)).otherwise(F.array(own))).alias("_slice")
    apart = F.abs(F.datediff("announced_date", "_stored_date"))
    return (
        new.join(busy, "_pair", "left").select(*new.drop("_pair").columns, near)
        .join(stored.join(busy, "_pair", "left").withColumn("_slice", slice_of("_stored_date")), ["_a", "_b", "deal_type", "_slice"])
        .select("batch_id", "row_index", "deal_id", "match_id", apart.alias("days_apart"))
        .where(F.col("days_apart") <= max_days)
    )


def merge_accepted_batches(book: DataFrame, rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The stored table after upserting every accepted batch in (receipt, batch_id) order.

    Equivalent to applying the batches one after another: for each deal_id the row
    of the last accepted batch wins, and stored rows no accepted batch touches stay.
    It is one hash aggregate keyed on deal_id that keeps the row with the largest
    (arrival, batch_id) version, so a hot deal_id is combined map-side.

    ``verdicts`` are those of :func:`batch_gate` on the same ``rows``: an accepted batch holds no failing
    row, so its rows are not checked again. Rows of other batches are dropped before anything is converted.
    """
    accepted = verdicts.where("accepted").select("batch_id", F.col("received_at").alias("_at"))
    incoming = (
        conform(rows.join(accepted, "batch_id", "left_semi"))
        .join(accepted, "batch_id")
        .select(
            F.struct(F.lit(1).alias("src"), F.col("_at"), F.col("batch_id")).alias("_version"),
            *STORED_COLUMNS,
        )
    )
    stored = book.select(
        F.struct(
            F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("_at"), F.lit(None).cast("long").alias("batch_id")
        ).alias("_version"),
        *STORED_COLUMNS,
    )
    winner = F.max_by(F.struct(*STORED_COLUMNS), F.col("_version"))
    return (
        stored.unionByName(incoming)
        .groupBy("deal_id")
        .agg(winner.alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in STORED_COLUMNS])
    )


def publish_accepted_batches(rows: DataFrame, path: str, base: DataFrame) -> None:
    """Upserts the accepted batches that the table at ``path`` does not include yet, each exactly once.

    The table starts from ``base`` when it has no complete contents. Rows and the list of applied
    batches become visible together, so a run that stops midway is simply repeated.
    """
    spark = rows.sparkSession
    book = deal_table.read_deal_table(spark, path) if deal_table.table_is_complete(spark, path) else base
    done = deal_table.applied_batches(spark, path)
    fresh = written(batch_gate(rows).where("accepted").join(done, "batch_id", "left_anti"), "fresh-batches")
    deal_table.write_deal_table(
        merge_accepted_batches(book, rows, fresh), path, applied=done.unionByName(fresh.select("batch_id"))
    )


def review_queue(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Per passing feed row: 'new' (id not stored), 'changed' (any other column differs) or 'same'."""
    stored = book.select("deal_id", F.struct(*[F.col(c) for c in STORED_FACTS]).alias("_stored"))
    incoming = clean.select("batch_id", "row_index", "deal_id", F.struct(*[F.col(c) for c in STORED_FACTS]).alias("_new"))
    return incoming.join(stored, "deal_id", "left").select(
        "batch_id",
        "row_index",
        "deal_id",
        F.when(F.col("_stored").isNull(), F.lit("new"))
        .when(F.col("_stored").eqNullSafe(F.col("_new")), F.lit("same"))
        .otherwise(F.lit("changed"))
        .alias("change_kind"),
    )


# Upper bounds in days of the backlog age buckets, with their labels; older rows go to the last label.
BACKLOG_AGE_BUCKETS = [(1, "under 1 day"), (7, "1 to 7 days"), (30, "7 to 30 days")]
BACKLOG_OLDEST_BUCKET = "30 days or more"


def feed_backlog_by_age(rows: DataFrame, book: DataFrame) -> DataFrame:
    """Deals whose latest passing delivery is not what the stored table holds, by age bucket.

    The latest version of each deal is the arg-max of (batch arrival, batch_id,
    row_index) in one aggregate keyed on deal_id, combined map-side so a deal
    delivered very often costs no more than others. It is 'new' when the id is not
    stored and 'changed' when any stored column differs. Age is measured from the
    batch's arrival to the newest receipt in the feed, so reruns on the same feed
    agree. Per (age_bucket, change_kind): deals waiting, the oldest arrival and the
    largest age in days.
    """
    versions = conformed_with_arrival(rows).select(
        "deal_id",
        F.struct(
            F.col("received_at").alias("at"),
            F.col("batch_id").alias("b"),
            F.col("row_index").alias("r"),
            F.struct(*[F.col(c) for c in STORED_FACTS]).alias("facts"),
        ).alias("_v"),
    )
    latest = versions.groupBy("deal_id").agg(F.max("_v").alias("_v"))
    stored = book.select(F.col("deal_id").alias("_b_id"), F.struct(*[F.col(c) for c in STORED_FACTS]).alias("_stored"))
    pending = latest.join(stored, F.col("deal_id") == F.col("_b_id"), "left").where(
        F.col("_b_id").isNull() | ~F.col("_stored").eqNullSafe(F.col("_v.facts"))
    )
    as_of = rows.agg(F.max("received_at")).scalar()
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("_v.at"))) / F.lit(86_400_000_000.0)
    bucket = F.lit(BACKLOG_OLDEST_BUCKET)
    for limit, label in reversed(BACKLOG_AGE_BUCKETS):
        bucket = F.when(F.col("_age") < limit, F.lit(label)).otherwise(bucket)
    return (
        pending.select(
            F.when(F.col("_b_id").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_kind"),
            F.col("_v.at").alias("_at"),
            age.alias("_age"),
        )
        .groupBy(bucket.alias("age_bucket"), "change_kind")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.min("_at").alias("oldest_received_at"),
            F.max("_age").alias("max_age_days"),
        )
    )
