"""Tests for median imputation, scaling, categorical encoding and request parsing."""

import json

import pytest

from panelcast.columns import CATEGORY_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES
from panelcast.models.inputs import Preprocessor
from panelcast.operators.categories import CategoryEncoder
from panelcast.operators.requests import parse_requests
from panelcast.queries import preprocessing
from panelcast.queries.tables_sql import IS_TRAIN, PANEL_FEATURES
from tests.helpers import column, create_df, physical_plan, run_sql, settings

ROW_SCHEMA = "id int, x double, flat double, absent double, kind string"

# Synthetic request payload for the tests.
REQUEST = dict.fromkeys(NUMERIC_FEATURES, 1) | dict.fromkeys(CATEGORY_FEATURES, "")
REQUEST_BODY = json.dumps(REQUEST)


@pytest.fixture(scope="module")
def train(spark):
    values = zip([1, 2, 3, 4, None], ["b", "b", "a", None, None])
    return create_df(
        spark,
        ROW_SCHEMA,
        [(n, x, 0.1, None, kind) for n, (x, kind) in enumerate(values)],
    )


def test_reloaded_preprocessor_applies_fitted_state(spark, train, tmp_path):
    Preprocessor.fit(train, ["x", "flat", "absent"], ["kind"]).save(
        spark, str(tmp_path)
    )
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    assert preprocessor.scaler.scales == {"x": (2.5, 2.5, 1.0), "flat": (0.1, 0.1, 1.0)}
    assert preprocessor.encoder.cardinalities() == [4]

    new_rows = [(0, None, 2.1, 9, "a"), (1, 4.5, None, 9, "z"), (2, 2.5, 0.1, 9, None)]
    inputs = preprocessor.transform(create_df(spark, ROW_SCHEMA, new_rows))
    assert column(inputs, "x_num", "id") == [[0, 2], [2, 0], [0, 0]]
    assert column(inputs, "x_cat", "id") == [[1], [0], [3]]


@pytest.mark.usefixtures("as_if_huge")
def test_large_vocabularies_are_joined_in_one_panel_scan(spark, odd_market):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(preprocessing.ordinal_encode(spark, odd_market))
    assert "_salt" in plan
    assert plan.count("stock_panel.parquet") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_large_vocabulary_codes_are_contiguous(spark):
    df = spark.range(900).selectExpr("id", "lpad(greatest(id, 299), 4, '0') AS kind")
    codes = column(CategoryEncoder.fit(df, ["kind"]).encode(df), "kind_code", "id")
    assert codes == [1] * 299 + list(range(1, 602))


def test_approx_medians_are_within_rank_error_bound(spark, small_market):
    values = run_sql(
        f"FROM {PANEL_FEATURES} WHERE {IS_TRAIN}", small_market
    ).to_pandas()
    estimates = preprocessing.approx_train_medians(spark, small_market).collect()
    assert tuple(row.feature for row in estimates) == NUMERIC_FEATURES
    for feature, n_non_null, median in estimates:
        assert n_non_null == values[feature].count()
        assert (values[feature] < median - 1e-9).sum() <= 0.501 * n_non_null + 1
        assert (values[feature] > median + 1e-9).sum() <= 0.501 * n_non_null + 1


def test_oversized_extra_fields_are_ignored(spark):
    extras = [
        '"deep": ' + "[" * 1200 + "]" * 1200,
        '"n": ' + "7" * 1200,
        f'"{"x" * 60_000}": 1',
    ]
    bodies = [REQUEST_BODY.replace("{", f"{{{extra}, ") for extra in extras]
    bodies += [
        bodies[0].replace('"ret_5d": 1', f'"ret_5d": {v}')
        for v in ("true", "1e999", "NaN")
    ]
    requests = create_df(
        spark, "request_id long, body string", enumerate([*bodies, REQUEST_BODY])
    )
    bad_fields = column(parse_requests(requests), "bad_fields", "request_id")
    assert bad_fields == [[], [], [], ["ret_5d"], ["ret_5d"], sorted(MODEL_INPUTS), []]


def test_parse_requests_reports_invalid_fields(spark):
    all_fields = sorted(MODEL_INPUTS)
    # (request body, expected invalid fields) pairs; most bodies are deliberately malformed.
    cases = [
        (f" {REQUEST_BODY}\n", []),
        (REQUEST_BODY.replace("{", '{"extra": {"a": 1, "a": 2}, '), []),
        (json.dumps(REQUEST | {"ret_1d": "1", "market": 7}), ["market", "ret_1d"]),
        (
            json.dumps(REQUEST | {"vol_20d": True, "industry": ["x"]}),
            ["industry", "vol_20d"],
        ),
        (REQUEST_BODY.replace('"ret_5d": 1', '"ret_5d": 1e999'), ["ret_5d"]),
        (REQUEST_BODY.replace("ret_5d", "RET_5D"), ["ret_5d"]),
        (REQUEST_BODY.replace('"ret_5d": 1', '"ret_5d": NaN'), all_fields),
        (REQUEST_BODY.replace('"', "'"), all_fields),
        (json.dumps({"nested": REQUEST}), all_fields),
        *[
            (REQUEST_BODY + suffix, all_fields)
            for suffix in (
                " x",
                "]",
                REQUEST_BODY,
                f",{REQUEST_BODY}",
                f",{REQUEST_BODY}]",
            )
        ],
        *[
            (body, all_fields)
            for body in (None, "", "null", "7", f"[{REQUEST_BODY}]", REQUEST_BODY[:-1])
        ],
    ]
    requests = create_df(
        spark, "request_id long, body string", enumerate(body for body, _ in cases)
    )
    bad_fields = column(parse_requests(requests), "bad_fields", "request_id")
    assert bad_fields == [expected for _, expected in cases]
