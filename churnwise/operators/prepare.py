"""Preparation for learning: imputation, plan encoding, the exact stratified
split, the train-only standard scaler and balanced class weights."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS, SPLIT_SEED, TEST_SIZE

INPUT_FEATURES = MODEL_INPUTS[:-1]  # the six numeric inputs read from the feature table


def impute_constants(features: DataFrame) -> DataFrame:
    """Fill renewal with -1, breadth and minutes with 0; NaN counts as NULL.

    Recency and tenure are left as they are, NULLs included.
    """

    def fill_double(name: str) -> Column:
        c = F.col(name)
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(name)

    cols = []
    for name in features.columns:
        if name == "days_to_renewal":
            cols.append(F.coalesce(F.col(name), F.lit(-1).cast("bigint")).alias(name))
        elif name in ("feature_breadth", "total_session_mins"):
            cols.append(fill_double(name))
        else:
            cols.append(F.col(name))
    return features.select(*cols)


def plan_classes(features: DataFrame, kept: Column | None = None) -> DataFrame:
    """The plan encoding: each distinct non-NULL plan_type as stored, its code
    (0-based position in code-point order) and the rows carrying it.

    With ``kept``, plans that no kept row carries have no code; ``rows`` counts all rows all the same.
    The window runs over the distinct plan names only, a handful of rows.
    """
    known = F.lit(True) if kept is None else kept
    counts = (
        features.where(F.col("plan_type").isNotNull())
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(known).alias("known"))
        .where("known")
    )
    order = Window.orderBy(F.col("plan_type"))
    return counts.select(
        (F.row_number().over(order) - 1).cast("int").alias("plan_encoded"),
        "plan_type",
        "rows",
    )


def encode_plan(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``plan_encoded``; rows whose plan is NULL or not in ``classes`` drop.

    The class table has one row per distinct plan name.  Its size depends on
    the data, so no broadcast is forced: adaptive execution broadcasts it
    when its measured size is under the broadcast threshold.
    """
    return rows.join(classes.select("plan_type", "plan_encoded"), "plan_type", "inner")


def inputs_present(df: DataFrame, names=MODEL_INPUTS) -> Column:
    """True when every named input is non-NULL."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def assemble_model_inputs(features: DataFrame, classes: DataFrame) -> DataFrame:
    """customer_id, the seven unscaled inputs as an array in model order, churned.

    Rows with a NULL input or an unknown plan are left out.
    """
    encoded = encode_plan(features, classes)
    return encoded.where(inputs_present(encoded)).select(
        "customer_id",
        F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"),
        "churned",
    )


def explode_inputs(rows: DataFrame) -> DataFrame:
    """Turn the ``features`` array of :func:`assemble_model_inputs` into seven double columns."""
    others = [c for c in rows.columns if c != "features"]
    return rows.select(*others, *[F.col("features")[i].alias(name) for i, name in enumerate(MODEL_INPUTS)])


def quarantine_condition() -> Column:
    """True for feature rows that cannot train: NULL label, plan or numeric input."""
    cond = F.col("churned").isNull() | F.col("plan_type").isNull()
    for name in INPUT_FEATURES:
        cond = cond | F.col(name).isNull()
    return cond


# ---------------------------------------------------------------------------
# Exact stratified split
# ---------------------------------------------------------------------------


def split_quotas(class_counts: dict, test_size: float = TEST_SIZE) -> dict:
    """Test rows per class: ceil(test_size * n) in all, each class the floor of
    its proportional share, leftovers one each by largest remainder, equal
    remainders to the lower label.  A class with one row is an error."""
    for label, count in class_counts.items():
        if count < 2:
            raise ValueError(f"class {label!r} has {count} row(s); a stratified split needs at least 2 per class")
    n = sum(class_counts.values())
    if n == 0:
        raise ValueError("no rows to split")
    fraction = Fraction(str(test_size))
    total = -(-fraction.numerator * n // fraction.denominator)  # exact ceil(test_size * n)
    quotas = {label: total * count // n for label, count in class_counts.items()}
    remainders = {label: total * count % n for label, count in class_counts.items()}
    leftover = total - sum(quotas.values())
    for label in sorted(class_counts, key=lambda k: (-remainders[k], k))[:leftover]:
        quotas[label] += 1
    return quotas


def bucket_bits_for(largest_class: int, rows_per_bucket: int = 50_000) -> int:
    """Hash-bucket bits so a bucket holds about ``rows_per_bucket`` rows of the
    largest class; between 10 and 16 bits (the offsets table stays small
    enough to broadcast)."""
    bits = 10
    while bits < 16 and (largest_class >> bits) > rows_per_bucket:
        bits += 1
    return bits


def _split_hash(seed: int, key_cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])


def stratified_split(
    rows: DataFrame,
    label: str = "churned",
    quotas: dict | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SPLIT_SEED,
    key_cols: tuple = ("customer_id",),
    bucket_bits: int | None = None,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) with exactly the quota of test rows per class.

    Rows of a class are ordered by a seeded hash of ``key_cols`` (ties broken
    by every column), and the first ``quota`` rows are test.  No window runs
    over a whole class: rows are counted per class and hash bucket (a table of
    at most 2^bucket_bits rows per class, sized from the class counts when
    they are computed here), running offsets are taken on that
    small table, and only the single bucket of each class that straddles the
    quota is ranked row by row.  The assignment depends only on the data and
    the seed, never on the partitioning.
    """
    if quotas is None:
        counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
        quotas = split_quotas(counts, test_size)
        bucket_bits = bucket_bits or bucket_bits_for(max(counts.values()))
    bucket_bits = bucket_bits or 10
    hashed = rows.withColumn("_h", _split_hash(seed, key_cols)).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits)
    )
    bucket_counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    quota_map = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(int(v)))])
    offsets = bucket_counts.select(
        label,
        "_bucket",
        "_n",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"),
        F.coalesce(quota_map[F.col(label)], F.lit(0)).alias("_quota"),
    )
    located = hashed.join(F.broadcast(offsets), [label, "_bucket"], "inner")
    whole_test = F.col("_before") + F.col("_n") <= F.col("_quota")
    whole_train = F.col("_before") >= F.col("_quota")
    settled = located.where(whole_test | whole_train).withColumn(
        "split", F.when(whole_test, F.lit("test")).otherwise(F.lit("train"))
    )
    tie_break = [F.col("_h")] + [F.asc_nulls_first(c) for c in rows.columns]
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(*tie_break)
    straddling = (
        located.where(~(whole_test | whole_train))
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket))
        .withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
    )
    out_cols = rows.columns + ["split"]
    return settled.select(*out_cols).unionByName(straddling.select(*out_cols))


# ---------------------------------------------------------------------------
# Standard scaler and class weights
# ---------------------------------------------------------------------------


def fit_scaler(train: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Mean and population deviation of each input over ``train`` rows.

    One aggregate pass; a deviation of 0 becomes a scale of 1.  Output: one
    row per input in model order with ``position``, ``feature``, ``mean``,
    ``scale`` and ``rows``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(inputs):
        c = F.col(name).cast("double")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    wide = train.agg(*aggs)
    entries = []
    for i, name in enumerate(inputs):
        sd = F.col(f"s{i}")
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        entries.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(name).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                scale.alias("scale"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("s"), "rows").select(
        "s.position", "s.feature", "s.mean", "s.scale", "rows"
    )


def collect_scaler(stats: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted statistics as (feature, mean, scale) in model order (seven rows)."""
    rows = sorted(stats.select("position", "feature", "mean", "scale").collect(), key=lambda r: r["position"])
    return [(r["feature"], float(r["mean"]), float(r["scale"])) for r in rows]


def scaled_column(name: str, mean: float, scale: float) -> Column:
    return ((F.col(name).cast("double") - F.lit(mean)) / F.lit(scale)).alias(name)


def apply_scaler(rows: DataFrame, stats: list[tuple[str, float, float]]) -> DataFrame:
    """Replace each input by (x - mean) / scale; other columns pass through."""
    by_name = {name: (mean, scale) for name, mean, scale in stats}
    cols = [scaled_column(c, *by_name[c]) if c in by_name else F.col(c) for c in rows.columns]
    return rows.select(*cols)


def class_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced weights n / (classes x rows of the class) for each class present.

    The window spans the per-class counts only (one row per class).
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label,
        "rows",
        (
            F.sum("rows").over(everything).cast("double")
            / (F.count(F.lit(1)).over(everything) * F.col("rows")).cast("double")
        ).alias("weight"),
    )


def with_class_weight(train: DataFrame, label: str = "churned", weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (a broadcast of the per-class table)."""
    weights = class_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(F.broadcast(weights), label, "inner")
