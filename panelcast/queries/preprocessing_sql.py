"""Reference SQL for the preprocessing queries."""

from __future__ import annotations

from panelcast.columns import CATEGORY_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES
from panelcast.queries.tables_sql import (
    DATED_FEATURES,
    IS_TRAIN,
    finite,
    split_of,
    string_list_literal,
)


def _feature_statistics(name: str) -> str:
    return f"""
        SELECT '{name}' AS feature, count({name}) AS n_present,
               count(*) - count({name}) AS n_missing, any_value(middle) AS fill_value,
               avg(coalesce({name}, middle)) AS mean,
               CASE WHEN min({name}) = max({name}) THEN 1
                    ELSE stddev_pop(coalesce({name}, middle)) END AS scale
        FROM (SELECT {name}, median({name}) OVER () AS middle FROM dated WHERE {IS_TRAIN})
        HAVING count({name}) > 0"""


def _fitted(statistic: str, name: str) -> str:
    return f"(SELECT {statistic} FROM statistics WHERE feature = '{name}')"


def _category_code(name: str) -> str:
    return f"""coalesce((SELECT code FROM vocabulary
                         WHERE feature = '{name}' AND category = coalesce({name}, 'missing')), 0)"""


def _standardized(name: str) -> str:
    imputed = f"coalesce({name}, {_fitted('fill_value', name)})"
    return f"({imputed} - {_fitted('mean', name)}) / {_fitted('scale', name)}"


_CATEGORY_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name} AS category, {split_of()} AS split
        FROM stock_panel WHERE date IS NOT NULL""" for name in CATEGORY_FEATURES
)

_FITTED_CTES = f"""
    WITH dated AS MATERIALIZED {DATED_FEATURES},
    statistics AS MATERIALIZED ({" UNION ALL ".join(map(_feature_statistics, NUMERIC_FEATURES))}),
    vocabulary AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY category) AS code
        FROM (SELECT DISTINCT feature, coalesce(category, 'missing') AS category
              FROM ({_CATEGORY_VALUES}) WHERE split = 'train')
    )
"""

_INPUT_ARRAYS = f"""
    list_filter([{", ".join(map(_standardized, NUMERIC_FEATURES))}], lambda x: x IS NOT NULL)
        AS x_num,
    [{", ".join(map(_category_code, CATEGORY_FEATURES))}] AS x_cat
"""

TRAIN_STATISTICS = f"{_FITTED_CTES} SELECT * FROM statistics"

_IMPUTED_COLUMNS = [
    f"coalesce({n}, {_fitted('fill_value', n)}) AS {n}" for n in NUMERIC_FEATURES
]
_IMPUTED_FLAGS = [
    f"(dated.{name} IS NULL AND {_fitted('fill_value', name)} IS NOT NULL)::INT"
    for name in NUMERIC_FEATURES
]

IMPUTED_FEATURES = f"""{_FITTED_CTES}
    SELECT row_id, split, {", ".join(_IMPUTED_COLUMNS)}, {" + ".join(_IMPUTED_FLAGS)} AS n_filled FROM dated
"""

PANEL_INPUTS = f"{_FITTED_CTES} SELECT row_id, split, {_INPUT_ARRAYS}, y FROM dated"

CATEGORY_CODES = f"""{_FITTED_CTES}
    SELECT row_id, split, {", ".join(f"{_category_code(n)} AS {n}_code" for n in CATEGORY_FEATURES)}
    FROM dated
"""

CARDINALITIES = f"""
    SELECT feature, count(*) FILTER (in_train) + 1 AS cardinality,
           coalesce(sum(n_rows) FILTER (NOT in_train), 0)::BIGINT AS n_unseen_rows
    FROM unnest({string_list_literal(CATEGORY_FEATURES)}) names(feature)
    LEFT JOIN (SELECT feature, bool_or(split = 'train') AS in_train, count(*) AS n_rows
               FROM ({_CATEGORY_VALUES}) GROUP BY feature, coalesce(category, 'missing'))
    USING (feature)
    GROUP BY feature
"""

CATEGORY_LEVELS = f"""
    SELECT feature, category,
           CASE WHEN n_train > 0 THEN
               row_number() OVER (PARTITION BY feature, n_train > 0 ORDER BY category) - 1
           END AS level_index,
           n_train, n_valid, n_test
    FROM (SELECT feature, category, count(*) FILTER (split = 'train') AS n_train,
                 count(*) FILTER (split = 'valid') AS n_valid,
                 count(*) FILTER (split = 'test') AS n_test
          FROM ({_CATEGORY_VALUES}) WHERE category IS NOT NULL GROUP BY feature, category)
"""


def _ordered_target_statistic(name: str) -> str:
    return f"""(
        SELECT (coalesce(sum(past.y), 0) + 0.5)::DOUBLE / (count(*) + 1) FROM dated past
        WHERE coalesce(past.{name}, 'missing') = coalesce(own.{name}, 'missing')
          AND past.future_ret IS NOT NULL
          AND past.next_date < own.date AND past.next_date < TIMESTAMP '2021-01-01'
    ) AS {name}_stat"""


ORDERED_TARGET_STATISTICS = f"""
    WITH dated AS MATERIALIZED {DATED_FEATURES}
    SELECT row_id, date, {", ".join(map(_ordered_target_statistic, CATEGORY_FEATURES))} FROM dated own
"""


def _request_field(name: str) -> str:
    json_type = f"json_type(object, '$.{name}')"
    text = f"(object ->> '$.{name}')"
    if name in CATEGORY_FEATURES:
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {name}"
    number = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {number} END AS {name}"


_INVALID_FIELD_CHECKS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in sorted(MODEL_INPUTS)
)

_REQUESTS = f"""(
    SELECT *, list_filter([{_INVALID_FIELD_CHECKS}], lambda x: x IS NOT NULL) AS bad_fields
    FROM (SELECT request_id, {", ".join(map(_request_field, MODEL_INPUTS))}
          FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS object
                FROM score_requests))
)"""

REQUEST_VALIDATION = (
    f"SELECT request_id, len(bad_fields) = 0 AS is_valid, bad_fields FROM {_REQUESTS}"
)

REQUEST_INPUTS = f"""{_FITTED_CTES}
    SELECT request_id, {_INPUT_ARRAYS} FROM {_REQUESTS} WHERE len(bad_fields) = 0
"""
