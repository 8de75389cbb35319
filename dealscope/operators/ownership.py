"""Who stands behind each company, and which stored deals report the same one.

Both follow chains of any length over whole tables: of takeovers from buyer to buyer, and of reports
that lie close to each other in time. No chain, company or pair of companies is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.ranking import first_by, newest_first
from dealscope.functions.text import canonical_text
from dealscope.operators.ordering import running_total, with_neighbours
from dealscope.operators.profiles import company_list
from dealscope.session import written

#: Reports of one deal are at most so many days apart.
REPORT_DAYS = 90


def latest_takeovers(deals: DataFrame) -> DataFrame:
    """(company, owner, owned_since): the latest completed acquisition of each company by another (ties: smallest deal_id)."""
    takeovers = deals.where(
        (F.col("deal_type") == "Acquisition") & (F.col("status") == "Completed") & (F.col("acquirer") != F.col("target_or_partner"))
    )
    latest = first_by(F.struct("acquirer", "announced_date"), newest_first(F.col("announced_date")), F.col("deal_id"))
    return takeovers.groupBy(F.col("target_or_partner").alias("company")).agg(latest.alias("latest")).select(
        "company", F.col("latest.acquirer").alias("owner"), F.col("latest.announced_date").alias("owned_since")
    )


def ultimate_owners(deals: DataFrame) -> DataFrame:
    """Per company: owner, owned_since, ultimate_owner and levels, the steps from owner to owner up to it.

    Every company points at its owner. In each round it takes over the pointer of the company it points
    at, so the steps covered double, and a chain of n owners takes log2(n) rounds. Once a round ends no
    further chain, those left run into a loop: they have neither ultimate owner nor levels.
    """
    takeovers = written(latest_takeovers(deals), "takeovers")
    owned = takeovers.select(F.col("company").alias("at"), F.lit(False).alias("top"))
    steps = written(
        takeovers.select("company", F.col("owner").alias("at"), F.lit(1).alias("levels")).join(owned, "at", "left")
        .select("company", "at", "levels", F.coalesce("top", F.lit(True)).alias("ended")),
        "owner-steps",
    )
    ended = -1
    while (now := steps.where("ended").count()) > ended:
        ended = now
        further = steps.select(F.col("company").alias("at"), F.struct("at", "levels", "ended").alias("next"))
        open_ended = steps.where("not ended").join(further, "at").select(
            "company", F.col("next.at").alias("at"), (F.col("levels") + F.col("next.levels")).alias("levels"), F.col("next.ended").alias("ended")
        )
        steps = written(steps.where("ended").unionByName(open_ended), "owner-steps")
    tops = steps.where("ended").select("company", F.col("at").alias("ultimate_owner"), "levels")
    everyone = company_list(deals).join(takeovers, "company", "left").join(tops, "company", "left")
    free = F.col("owner").isNull()
    return everyone.select(
        "company", "owner", "owned_since",
        F.when(free, F.col("company")).otherwise(F.col("ultimate_owner")).alias("ultimate_owner"),
        F.when(free, 0).otherwise(F.col("levels")).alias("levels"),
    )


def consolidate_deals(deals: DataFrame) -> DataFrame:
    """One row per deal, however many ids it is stored under: its newest report, first date, all ids and disclosed value.

    Two rows report one deal if they have the same two companies in either order, whatever case and white
    space, the same type, and dates at most ``REPORT_DAYS`` apart; so do rows linked by such pairs. In
    order of date, a new deal begins where the report before lies further back.
    """
    one, other = canonical_text(F.col("acquirer")), canonical_text(F.col("target_or_partner"))
    reports = deals.select(
        F.least(one, other).alias("one"), F.greatest(one, other).alias("other"), "deal_type", "announced_date", "deal_id",
        "status", "deal_value_usd_m", "deal_value_disclosed",
    )
    group, order = ["one", "other", "deal_type"], ["announced_date", "deal_id"]
    near = with_neighbours(reports, group, order, ["announced_date"])
    apart = F.datediff("announced_date", "previous.announced_date")
    begins = near.select(*reports.columns, F.when(apart <= REPORT_DAYS, 0).otherwise(1).alias("begins"))
    newest = (newest_first(F.col("announced_date")), F.col("deal_id"))
    disclosed = F.struct((~F.col("deal_value_disclosed")).alias("hidden"), *[k.alias(f"k{i}") for i, k in enumerate(newest)], "deal_value_usd_m")
    return running_total(begins, group, order, "begins", "number").groupBy(*group, "number").agg(
        first_by(F.struct("deal_id", "announced_date", "status"), *newest).alias("newest"),
        F.min("announced_date").alias("first_announced"),
        F.sort_array(F.collect_list("deal_id")).alias("report_ids"),
        F.min(disclosed).alias("value"),
    ).select(
        "newest.*", "first_announced", "report_ids",
        F.when(F.col("value.hidden"), 0.0).otherwise(F.col("value.deal_value_usd_m")).alias("disclosed_value_usd_m"),
    )
