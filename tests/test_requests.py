"""Request parsing and validation against a plain-Python rendering of the rules."""

import json
import math
import os

import pytest

from churnwise.config import MODEL_INPUTS
from churnwise.operators import requests as R
from churnwise.sources.tables import SCORE_REQUESTS_SCHEMA, load_score_requests, table_path

GOOD = {
    "days_since_active": 3,
    "weekly_event_rate": 1.5,
    "tenure_days": 100,
    "days_to_renewal": -4,
    "feature_breadth": 0.25,
    "total_session_mins": 12.0,
    "plan_encoded": 1,
}


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def _field_error(name, features):
    if name not in features or features[name] is None:
        return f"{name}:missing"
    x = _number(features[name])
    if x is None:
        return f"{name}:not_number"
    if math.isnan(x) or math.isinf(x):
        return f"{name}:not_finite"
    ok = {
        "feature_breadth": 0 <= x <= 1,
        "plan_encoded": x == math.floor(x) and 0 <= x <= 2,
        "days_to_renewal": True,
    }.get(name, x >= 0)
    return None if ok else f"{name}:out_of_range"


def expected(request_id, endpoint, customer_id, body):
    """(request_id, position, customer_id, errors) rows by the rules, in plain Python."""
    try:
        parsed = json.loads(body)
    except ValueError:
        parsed = None
    if endpoint == "/predict":
        if not isinstance(parsed, dict):
            return [(request_id, -1, customer_id, ["body:invalid"])]
        items = [(customer_id, customer_id is not None, parsed)]
    else:
        if not isinstance(parsed, list):
            return [(request_id, -1, None, ["body:invalid"])]
        items = []
        for item in parsed:
            item = item if isinstance(item, dict) else {}
            if "customer_id" not in item:
                cid, ok = "unknown", True
            elif isinstance(item["customer_id"], str):
                cid, ok = item["customer_id"], True
            else:
                cid, ok = None, False
            items.append((cid, ok, item.get("features")))
    out = []
    for pos, (cid, ok, features) in enumerate(items):
        errors = [] if ok else ["customer_id:invalid"]
        if not isinstance(features, dict):
            errors.append("features:missing")
        else:
            errors += [e for e in (_field_error(n, features) for n in MODEL_INPUTS) if e]
        out.append((request_id, pos, cid, errors))
    return out


def _check(spark, requests_df):
    rows = requests_df.collect()
    want = sorted(
        (r for x in rows for r in expected(x["request_id"], x["endpoint"], x["customer_id"], x["body"])),
        key=lambda r: (r[0], r[1]),
    )
    got = sorted(
        ((r["request_id"], r["position"], r["customer_id"], list(r["errors"]))
         for r in R.validate_requests(requests_df).collect()),
        key=lambda r: (r[0], r[1]),
    )
    assert got == want


def _made_up_requests(spark):
    # Request bodies made up for the test, one per rule.
    def body(**changes):
        features = dict(GOOD)
        for k, v in changes.items():
            if v is KeyError:
                features.pop(k)
            else:
                features[k] = v
        return features

    batch = [
        {"customer_id": "10", "features": GOOD},
        {"customer_id": "cust_11", "features": body(days_since_active="21", tenure_days=" 940 ")},
        {"features": GOOD},  # absent id: unknown, fine
        {"customer_id": None, "features": GOOD},
        {"customer_id": 12, "features": GOOD},
        {"customer_id": "13"},
        {"customer_id": "14", "features": "abc"},
        {"customer_id": "15", "features": body(feature_breadth=1.5, plan_encoded=1.5, weekly_event_rate=-1)},
        {"customer_id": "16", "features": body(tenure_days="abc", total_session_mins=None, days_to_renewal=KeyError)},
        {"customer_id": "17", "features": body(plan_encoded=3, extra_key=5)},
        {"customer_id": "18", "features": body(plan_encoded=2.0, feature_breadth=1, days_to_renewal=-100000)},
    ]
    nan_body = json.dumps(GOOD).replace('"tenure_days": 100', '"tenure_days": NaN')
    inf_body = json.dumps([{"customer_id": "19", "features": GOOD}]).replace('"weekly_event_rate": 1.5', '"weekly_event_rate": -Infinity')
    rows = [
        (1, None, "/predict", "20", json.dumps(GOOD)),
        (2, None, "/predict", None, json.dumps(GOOD)),
        (3, None, "/predict", "21", nan_body),
        (4, None, "/predict", "22", json.dumps(GOOD)[:40]),  # cut off
        (5, None, "/predict", "23", json.dumps([GOOD])),  # wrong shape
        (6, None, "/predict/batch", None, json.dumps(batch)),
        (7, None, "/predict/batch", None, "[]"),
        (8, None, "/predict/batch", None, json.dumps(batch)[:100]),
        (9, None, "/predict/batch", None, inf_body),
        (10, None, "/predict/batch", None, json.dumps(GOOD)),
        (11, None, "/predict", "24", json.dumps(body(days_since_active=True))),
        # Text after the value, made to look like the rest of a list or an object around it.
        (12, None, "/predict", "25", json.dumps(GOOD) + '],"end":1,"z":['),
        (13, None, "/predict", "26", json.dumps(GOOD) + '},"end":1,"z":{"a":{}'),
        (14, None, "/predict", "27", json.dumps(GOOD) + "," + json.dumps(GOOD)),
        (15, None, "/predict/batch", None, json.dumps(batch) + ',"end":1,"z":[]'),
        (16, None, "/predict/batch", None, json.dumps(batch) + ",[]"),
        (17, None, "/predict/batch", None, json.dumps(batch) + " x"),
        # Keys given twice, and elements that are no objects.
        (18, None, "/predict", "28", json.dumps(GOOD)[:-1] + ', "extra": 1, "extra": {"a": 1, "a": 2}, "tenure_days": -5}'),
        (19, None, "/predict/batch", None, json.dumps([batch[0], 5, None, "abc", [1], {"customer_id": {"a": 1}, "features": [1]}])),
        (20, None, "/predict/batch", None, '[{"customer_id": {"a": 1, "a": 2}, "features": ' + json.dumps(GOOD) + "}]"),
    ]
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)


def test_rules_on_made_up_requests(spark):
    _check(spark, _made_up_requests(spark))


def test_parse_gives_numbers(spark):
    parsed = {(r["request_id"], r["position"]): r for r in R.parse_requests(_made_up_requests(spark)).collect()}
    assert parsed[(6, 1)]["days_since_active"] == 21.0 and parsed[(6, 1)]["tenure_days"] == 940.0
    assert parsed[(6, 2)]["customer_id"] == "unknown"
    assert parsed[(6, 4)]["customer_id"] is None
    assert math.isnan(parsed[(3, 0)]["tenure_days"])
    assert parsed[(9, 0)]["weekly_event_rate"] == -math.inf
    assert (4, 0) not in parsed and (7, 0) not in parsed


def test_first_errors_and_all_or_nothing(spark):
    validated = R.validated_items(_made_up_requests(spark))
    first = {r["request_id"]: r for r in R.batch_first_errors(validated).collect()}
    assert first[6]["position"] == 3 and first[6]["errors"] == ["customer_id:invalid"]
    assert first[8]["position"] == -1 and 7 not in first
    assert R.valid_batch_items(validated).count() == 0
    assert {r["request_id"] for r in R.valid_single_items(validated).collect()} == {1}
    assert {first[i]["position"] for i in (15, 16, 17)} == {-1} and first[19]["errors"] == ["features:missing"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_on_given_tables(spark, data_root, folder):
    path = table_path(os.path.join(data_root, folder), "score_requests")
    _check(spark, load_score_requests(spark, path))
