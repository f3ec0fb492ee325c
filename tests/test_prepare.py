import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwise.config import MODEL_INPUTS
from churnwise.operators import prepare as P


def test_quotas_follow_largest_remainder():
    assert P.split_quotas({0: 150, 1: 50}) == {0: 30, 1: 10}
    # ceil(0.2 * 7) = 2 test rows; shares 1.43 and 0.57 -> floors 1, 0; remainder goes to class 1
    assert P.split_quotas({0: 5, 1: 2}) == {0: 1, 1: 1}
    # equal remainders go to the lower label
    assert P.split_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert sum(P.split_quotas({0: 401, 1: 198}).values()) == math.ceil(0.2 * 599)


def test_single_row_class_fails():
    with pytest.raises(ValueError, match="class 1"):
        P.split_quotas({0: 10, 1: 1})


def _rows(spark, n=997, churn_every=4):
    data = [(i * 7 + 3, float(i % 13), 1 if i % churn_every == 0 else 0) for i in range(n)]
    return spark.createDataFrame(data, "customer_id long, x double, churned int")


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = _rows(spark)
    counts = {r["churned"]: r["count"] for r in rows.groupBy("churned").count().collect()}
    quotas = P.split_quotas(counts)
    a = P.stratified_split(rows, quotas=quotas, bucket_bits=4)
    b = P.stratified_split(rows.repartition(7, "x"), quotas=quotas, bucket_bits=4)
    test = a.where(F.col("split") == "test").groupBy("churned").count().collect()
    assert {r["churned"]: r["count"] for r in test} == quotas
    assert a.count() == rows.count()
    key = lambda df: sorted((r["customer_id"], r["split"]) for r in df.select("customer_id", "split").collect())
    assert key(a) == key(b)


def test_split_keeps_repeated_ids_apart(spark):
    data = [(1, 0.0, 0)] * 6 + [(2, 1.0, 1)] * 4
    rows = spark.createDataFrame(data, "customer_id long, x double, churned int")
    out = P.stratified_split(rows, quotas={0: 1, 1: 1}, bucket_bits=2)
    got = {(r["churned"], r["split"]): r["count"] for r in out.groupBy("churned", "split").count().collect()}
    assert got == {(0, "test"): 1, (0, "train"): 5, (1, "test"): 1, (1, "train"): 3}


def test_scaler_matches_population_statistics(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(200, len(MODEL_INPUTS)))
    values[:, 4] = 3.0  # a constant column gets scale 1
    rows = spark.createDataFrame([tuple(map(float, v)) for v in values], ", ".join(f"{n} double" for n in MODEL_INPUTS))
    stats = P.collect_scaler(P.fit_scaler(rows))
    for i, (name, mean, scale) in enumerate(stats):
        assert name == MODEL_INPUTS[i]
        assert mean == pytest.approx(values[:, i].mean())
        assert scale == pytest.approx(1.0 if i == 4 else values[:, i].std())
    scaled = np.array(P.apply_scaler(rows, stats).select(*MODEL_INPUTS).collect())
    assert np.allclose(scaled.mean(axis=0), 0) and np.allclose(np.delete(scaled.std(axis=0), 4), 1)


def test_class_weights_law(spark):
    train = _rows(spark, n=101, churn_every=5)
    weights = P.class_weights(train).collect()
    assert sum(r["rows"] * r["weight"] for r in weights) == pytest.approx(101)
    assert len(weights) == 2


def test_plan_codes_in_code_point_order(spark):
    rows = spark.createDataFrame([("pro",), ("free",), ("Pro",), ("enterprise",), (None,), ("pro ",)], "plan_type string")
    codes = {r["plan_type"]: r["plan_encoded"] for r in P.plan_classes(rows).collect()}
    assert codes == {"Pro": 0, "enterprise": 1, "free": 2, "pro": 3, "pro ": 4}


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 3), st.integers(2, 10_000), min_size=1, max_size=4))
def test_quota_laws(class_counts):
    quotas = P.split_quotas(class_counts)
    n = sum(class_counts.values())
    assert sum(quotas.values()) == -(-n // 5)
    for label, count in class_counts.items():
        share = -(-n // 5) * count / n
        assert math.floor(share) <= quotas[label] <= math.floor(share) + 1
        assert quotas[label] <= count


def test_plans_without_a_kept_row_have_no_code(spark):
    rows = spark.createDataFrame([("pro", True), ("pro", False), ("Pro", False), ("free", True), (None, True)], "plan_type string, ok boolean")
    found = sorted(map(tuple, P.plan_classes(rows, F.col("ok")).collect()))
    assert found == [(0, "free", 1), (1, "pro", 2)]
