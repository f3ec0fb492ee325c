"""Operators over the log of churn probabilities written by batch scoring runs.

The log can hold several scores per customer (runs, models, retries), and a
customer can appear in several customers rows.  Per-customer choices ("the
latest usable score", "the label all rows agree on") are aggregates, which
Spark computes partially on the map side, so a customer with a third of all
rows never lands whole in one task.  Where the chosen values are fixed-width
the latest score is a ``max_by`` over one decimal recency key, which runs as
a hash aggregate rather than a sort of every row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import RISK_TIERS, TUNED_THRESHOLD
from churnwise.functions.tiers import churn_flag, risk_tier
from churnwise.operators import metrics as M


def usable_scores(scores: DataFrame) -> DataFrame:
    """Scores with a probability (NULL probabilities are dropped)."""
    return scores.where(F.col("churn_prob").isNotNull())


# Score ids shifted by 2**63 lie in [0, 10**20), so they fit below the microsecond part.
_ID_SHIFT = Decimal(2**63)
_ID_SPAN = Decimal(10**20)


def recency_key() -> Column:
    """One decimal(38, 0) that orders scores as ``(scored_at, score_id)`` does.

    ``max_by`` over this fixed-width key with fixed-width values runs as a hash
    aggregate with map-side partial results; ``max`` of a struct, or any string
    value, would need a sort of every row instead.  ``scored_at`` is a
    timestamp without time zone; its microseconds are counted from the same
    kind of epoch, so no time-zone shift can reorder scores.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("scored_at")).cast("decimal(38,0)")
    shifted_id = F.col("score_id").cast("decimal(38,0)") + F.lit(_ID_SHIFT)
    return micros * F.lit(_ID_SPAN) + shifted_id


def latest_scores(scores: DataFrame, keys: tuple = ("customer_id",)) -> DataFrame:
    """Per key: the usable score with the latest ``scored_at``, ties to the larger ``score_id``.

    Output: the keys, then ``score_id, model_version, scored_at, churn_prob``
    less any that are keys.
    """
    usable = usable_scores(scores)
    if "model_version" in keys:
        key = recency_key()
        values = [F.max_by(c, key).alias(c) for c in ("score_id", "scored_at", "churn_prob") if c not in keys]
        return usable.groupBy(*keys).agg(*values).select(
            *keys, *[c for c in ("score_id", "scored_at", "churn_prob") if c not in keys]
        )
    latest = F.max(F.struct("scored_at", "score_id", "model_version", "churn_prob")).alias("s")
    fields = [f"s.{c}" for c in ("score_id", "model_version", "scored_at", "churn_prob") if c not in keys]
    return usable.groupBy(*keys).agg(latest).select(*keys, *fields)


def latest_score_per_customer(scores: DataFrame) -> DataFrame:
    """Each customer's most recent usable score, with its risk tier."""
    latest = latest_scores(scores)
    return latest.select(
        "customer_id", "score_id", "model_version", "scored_at", "churn_prob", risk_tier("churn_prob").alias("risk_tier")
    )


def customer_labels(customers: DataFrame, allowed: tuple = (0, 1)) -> DataFrame:
    """``customer_id, label``: the churned value all of a customer's rows agree on.

    Customers whose rows disagree, or hold a NULL or a value outside
    ``allowed``, get no row.
    """
    agg = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("churned").alias("_set"),
        F.min("churned").alias("_lo"),
        F.max("churned").alias("_hi"),
    )
    agree = (F.col("_rows") == F.col("_set")) & (F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(*allowed)
    return agg.where(agree).select("customer_id", F.col("_lo").cast("int").alias("label"))


def labelled_scores(scores: DataFrame, customers: DataFrame, model_version: str | None = None) -> DataFrame:
    """``model_version, customer_id, p, label``: latest usable score per customer and version,
    with the customer's agreed label.  Customers without one drop (inner join)."""
    if model_version is not None:
        scores = scores.where(F.col("model_version") == F.lit(model_version))
    latest = latest_scores(scores, ("model_version", "customer_id"))
    return latest.join(customer_labels(customers), "customer_id", "inner").select(
        "model_version", "customer_id", F.col("churn_prob").alias("p"), "label"
    )


def risk_tiers_from_scores(scores: DataFrame, threshold: float = TUNED_THRESHOLD) -> DataFrame:
    """Prediction records of every usable score: flag at ``threshold`` and risk tier."""
    return usable_scores(scores).select(
        "score_id",
        "customer_id",
        "model_version",
        "churn_prob",
        churn_flag("churn_prob", threshold).alias("churn_flag"),
        risk_tier("churn_prob").alias("risk_tier"),
    )


def risk_tier_counts(scores: DataFrame, threshold: float = TUNED_THRESHOLD) -> DataFrame:
    """Scores, flagged scores and mean probability per model version, run day and tier."""
    usable = usable_scores(scores)
    return usable.groupBy(
        "model_version",
        F.col("scored_at").cast("date").alias("run_date"),
        risk_tier("churn_prob").alias("risk_tier"),
    ).agg(
        F.count(F.lit(1)).alias("scores"),
        F.count(F.when(churn_flag("churn_prob", threshold), True)).alias("flagged"),
        F.avg("churn_prob").alias("mean_prob"),
    )


def _all_tiers() -> Column:
    """The risk tiers, lowest first, as a literal array (exploded to fill grids)."""
    return F.array(*[F.lit(t) for t in RISK_TIERS])


def _tier_rank(tier: Column) -> Column:
    """Position of a tier in :data:`RISK_TIERS` (0 = low); NULL stays NULL."""
    rank = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, name in enumerate(RISK_TIERS):
        rank = rank.when(tier == F.lit(name), F.lit(i))
    return rank


def _tier_name(rank: str) -> Column:
    """The tier at position ``rank`` of :data:`RISK_TIERS`."""
    name = F.when(F.lit(False), F.lit(None).cast("string"))
    for i, tier in enumerate(RISK_TIERS):
        name = name.when(F.col(rank) == F.lit(i), F.lit(tier))
    return name


def tier_churn_rates(labelled: DataFrame) -> DataFrame:
    """Customers, churners and churn rate per model version and tier; all tiers present."""
    tiered = labelled.select("model_version", risk_tier("p").alias("risk_tier"), "label")
    counts = tiered.groupBy("model_version", "risk_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("label") == 1, True)).alias("churners")
    )
    versions = counts.select("model_version").distinct()
    grid = versions.select("model_version", F.explode(_all_tiers()).alias("risk_tier"))
    full = grid.join(counts, ["model_version", "risk_tier"], "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    churners = F.coalesce(F.col("churners"), F.lit(0)).cast("bigint")
    return full.select(
        "model_version",
        "risk_tier",
        customers.alias("customers"),
        churners.alias("churners"),
        F.when(customers > 0, churners.cast("double") / customers.cast("double")).alias("churn_rate"),
    )


def tier_changes_between_runs(scores: DataFrame) -> DataFrame:
    """Customers per (from_tier, to_tier) between the second-latest and the latest run day.

    Run days are few (one per scoring run); they are ranked on their own
    small table and broadcast back, so no window spans the score log.
    """
    usable = usable_scores(scores).withColumn("run_date", F.col("scored_at").cast("date"))
    # A day whose scores are all unusable is a run as well.
    days = scores.where("scored_at is not null").select(F.col("scored_at").cast("date").alias("run_date")).distinct()
    ranked = days.select("run_date", F.row_number().over(Window.orderBy(F.col("run_date").desc())).alias("run_rank"))
    last_two = usable.join(F.broadcast(ranked.where(F.col("run_rank") <= 2)), "run_date", "inner")
    per_run = last_two.groupBy("customer_id", "run_rank").agg(F.max_by("churn_prob", recency_key()).alias("churn_prob"))
    # Tiers travel as their integer rank, so the pivot per customer is a hash aggregate.
    tiered = per_run.select("customer_id", "run_rank", _tier_rank(risk_tier("churn_prob")).alias("tier"))
    ranks = tiered.groupBy("customer_id").agg(
        F.max(F.when(F.col("run_rank") == 2, F.col("tier"))).alias("_from"),
        F.max(F.when(F.col("run_rank") == 1, F.col("tier"))).alias("_to"),
    )
    # Customers missing from either run drop out before ranks turn back into names.
    moves = (
        ranks.where(F.col("_from").isNotNull() & F.col("_to").isNotNull())
        .groupBy("_from", "_to")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(_tier_name("_from").alias("from_tier"), _tier_name("_to").alias("to_tier"), "customers")
    )
    grid = (
        scores.sparkSession.range(1)
        .select(F.explode(_all_tiers()).alias("from_tier"))
        .select("from_tier", F.explode(_all_tiers()).alias("to_tier"))
    )
    return grid.join(moves, ["from_tier", "to_tier"], "left").select(
        "from_tier", "to_tier", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )


def customer_plan_contract(customers: DataFrame) -> DataFrame:
    """``customer_id, plan_type, contract_end_date`` where all of a customer's rows agree on the pair."""
    pair = F.struct("plan_type", "contract_end_date")
    agg = customers.groupBy("customer_id").agg(F.count_distinct(pair).alias("_pairs"), F.min(pair).alias("_pair"))
    agreed = F.col("_pairs") == 1
    return agg.select(
        "customer_id",
        F.when(agreed, F.col("_pair.plan_type")).alias("plan_type"),
        F.when(agreed, F.col("_pair.contract_end_date")).alias("contract_end_date"),
    )


def top_risk_customers(scores: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest current probability, ties by customer id.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most k rows per partition; only then are the k rows joined
    to the customer attributes.
    """
    latest = latest_scores(scores)
    top = latest.orderBy(F.col("churn_prob").desc(), F.col("customer_id").asc()).limit(int(k))
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("churn_prob").desc(), F.col("customer_id").asc())).cast("int").alias("rank"),
        "customer_id",
        "churn_prob",
        "model_version",
    )
    attrs = customer_plan_contract(customers)
    return ranked.join(attrs, "customer_id", "left").select(
        "rank", "customer_id", "churn_prob", "model_version", "plan_type", "contract_end_date"
    )


QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of usable probabilities per model version and run day.

    ``percentile_approx`` keeps a mergeable sketch per group; each returned
    value is a logged probability whose rank is within ``1/accuracy`` of the
    target rank.
    """
    usable = usable_scores(scores)
    q = F.percentile_approx("churn_prob", list(QUANTILE_LEVELS), accuracy).alias("q")
    agg = usable.groupBy("model_version", F.col("scored_at").cast("date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("scores"), q
    )
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    return agg.select("model_version", "run_date", "scores", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# Probabilities are summed as decimals (exact to 1e-10 per score), so a bin's
# mean does not depend on the order in which partitions are added up.
_EXACT_SUM_TYPE = "decimal(38,10)"


def calibration_by_bin(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """Observed churn rate against mean probability per model version and probability bin.

    Bins are equal-width slices of [0, 1] (``bins=10`` gives deciles of the
    probability scale, [0, 0.1), ..., [0.9, 1]), so each row's bin is a
    function of its own score and the whole job is one aggregation with
    map-side partial sums.  Rank-based deciles would instead need one sort of
    every version's scores.  Empty bins get no row.

    Output: ``model_version, decile, p_low, p_high, customers, churners,
    mean_prob, observed_rate, calibration_gap`` (observed minus mean).
    """
    binned = labelled.select("model_version", "p", "label", M.probability_bucket(F.col("p"), bins).alias("decile"))
    agg = binned.groupBy("model_version", "decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("label") == 1, True)).alias("churners"),
        F.sum(F.col("p").cast(_EXACT_SUM_TYPE)).alias("_p_sum"),
    )
    mean_prob = F.col("_p_sum").cast("double") / F.col("customers").cast("double")
    observed = F.col("churners").cast("double") / F.col("customers").cast("double")
    return agg.select(
        "model_version",
        "decile",
        (F.col("decile") / F.lit(float(bins))).alias("p_low"),
        ((F.col("decile") + 1) / F.lit(float(bins))).alias("p_high"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("churners").cast("bigint").alias("churners"),
        mean_prob.alias("mean_prob"),
        observed.alias("observed_rate"),
        (observed - mean_prob).alias("calibration_gap"),
    )


def release_order(scores: DataFrame) -> DataFrame:
    """``model_version, release``: versions numbered 1, 2, ... by their first usable score.

    One row per model version; the numbering window runs over that small table only.
    """
    first = usable_scores(scores).groupBy("model_version").agg(F.min("scored_at").alias("first_scored"))
    order = Window.orderBy("first_scored", "model_version")
    return first.select("model_version", F.row_number().over(order).alias("release"))


def version_score_agreement(scores: DataFrame, threshold: float = TUNED_THRESHOLD) -> DataFrame:
    """How each model version's scores agree with the previous release's, customer by customer.

    Per version, each customer's latest usable score is compared with that
    customer's latest usable score from the release just before it (versions
    ordered by their first usable score).  Only consecutive releases are
    paired: an equi-join on ``(customer_id, release)`` matches each score with
    at most one other, so no customer's rows are paired all against all.

    Output per ``model_version, previous_version``: ``customers`` scored by
    both, ``same_tier``, ``tier_agreement`` (share), ``moved_up`` and
    ``moved_down`` (tier rose or fell in the newer version), ``flag_agreement``
    (share with the same flag at ``threshold``), ``mean_abs_diff`` of the
    probabilities and their Pearson ``correlation``.
    """
    latest = latest_scores(scores, ("model_version", "customer_id")).select("model_version", "customer_id", "churn_prob")
    ranked = latest.join(release_order(scores), "model_version", "inner")
    previous = ranked.select(
        "customer_id",
        (F.col("release") + 1).alias("release"),
        F.col("model_version").alias("previous_version"),
        F.col("churn_prob").alias("previous_prob"),
    )
    paired = ranked.join(previous, ["customer_id", "release"], "inner")
    new_rank, old_rank = _tier_rank(risk_tier("churn_prob")), _tier_rank(risk_tier("previous_prob"))
    same_flag = churn_flag("churn_prob", threshold) == churn_flag("previous_prob", threshold)
    agg = paired.groupBy("model_version", "previous_version").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(new_rank == old_rank, True)).alias("same_tier"),
        F.count(F.when(new_rank > old_rank, True)).alias("moved_up"),
        F.count(F.when(new_rank < old_rank, True)).alias("moved_down"),
        F.count(F.when(same_flag, True)).alias("same_flag"),
        F.avg(F.abs(F.col("churn_prob") - F.col("previous_prob"))).alias("mean_abs_diff"),
        F.corr("churn_prob", "previous_prob").alias("correlation"),
    )
    n = F.col("customers").cast("double")
    return agg.select(
        "model_version",
        "previous_version",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("same_tier").cast("bigint").alias("same_tier"),
        (F.col("same_tier") / n).alias("tier_agreement"),
        F.col("moved_up").cast("bigint").alias("moved_up"),
        F.col("moved_down").cast("bigint").alias("moved_down"),
        (F.col("same_flag") / n).alias("flag_agreement"),
        "mean_abs_diff",
        "correlation",
    )
