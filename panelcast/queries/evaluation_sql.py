"""Reference SQL for the evaluation queries."""

from __future__ import annotations

from panelcast.columns import CATEGORY_FEATURES
from panelcast.queries.tables_sql import (
    DATED_FEATURES,
    IS_TEST,
    PANEL_FEATURES,
    RANK_IC_METRICS,
    TRADING_METRICS,
    TREE_SCORES,
    class_metrics,
    daily_rank_ic,
    finite,
    quantile_curve,
    split_of,
    string_list_literal,
)

MEAN_LOGITS = """
    SELECT row_id, coalesce(len(logits), 0)::INT AS n_members,
           CASE WHEN len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
                THEN list_sum(logits::DOUBLE[]) / len(logits) END AS logit,
           1 / (1 + exp(-logit)) AS net_prob
    FROM member_logits
"""

_TREE_AND_NET_SCORES = f"""(
    SELECT row_id, {finite("tree_prob")} AS tree_prob, net_prob
    FROM model_scores JOIN ({MEAN_LOGITS}) USING (row_id)
)"""

ALIGNED_SCORES = f"""
    SELECT row_id, date, stock_code, future_ret, y, tree_prob, net_prob
    FROM {PANEL_FEATURES} JOIN {_TREE_AND_NET_SCORES} USING (row_id)
"""

DEFAULT_BLEND = f"""
    SELECT *, 0.6 * tree_prob + 0.4 * net_prob AS prob_up, (prob_up >= 0.5)::INT AS label
    FROM {_TREE_AND_NET_SCORES} WHERE tree_prob IS NOT NULL AND net_prob IS NOT NULL
"""


def _blend_metrics(weights: str, split: str) -> str:
    """Build SQL that computes classification metrics on ``split`` for each blend weight in a list."""
    blends = f"""(
        SELECT *, weight * tree_prob + (1 - weight) * net_prob AS score
        FROM (SELECT *, unnest({weights}) AS weight FROM ({ALIGNED_SCORES})
              WHERE {split_of()} = '{split}')
    )"""
    return class_metrics(blends, "weight")


AUC_BY_WEIGHT = f"""
    WITH steps AS (SELECT step::INT AS step, step / 10 AS weight FROM range(11) numbers(step))
    SELECT step, weight, coalesce(n_rows, 0) AS n_rows, auc,
           auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, step) = 1 AS is_best
    FROM steps
    LEFT JOIN {_blend_metrics("(SELECT list(weight) FROM steps)", "valid")} USING (weight)
"""

TEST_METRICS_BY_BLEND = f"""
    WITH scorers(scorer, weight) AS (
        SELECT 'tuned', coalesce(max(weight), 0.6) FROM ({AUC_BY_WEIGHT}) WHERE is_best
        UNION ALL VALUES ('tree', 1), ('net', 0), ('default', 0.6)
    )
    SELECT scorer, weight, coalesce(n_rows, 0) AS n_rows, auc, accuracy, coalesce(f1, 0) AS f1
    FROM scorers
    LEFT JOIN {_blend_metrics("(SELECT list(DISTINCT weight) FROM scorers)", "test")} USING (weight)
"""

NUMBERED_PREDICTIONS = """
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS "Index",
           (tree_prob >= 0.5)::BIGINT AS "Prediction"
    FROM model_scores WHERE isfinite(tree_prob)
"""

METRICS_BY_SPLIT = f"SELECT * FROM {class_metrics(TREE_SCORES, 'split')}"

_SEGMENTS = f"""(
    SELECT score, y, future_ret, unnest({string_list_literal(CATEGORY_FEATURES)}) AS feature,
           unnest([{", ".join(f"coalesce({name}, 'missing')" for name in CATEGORY_FEATURES)}]) AS category
    FROM {TREE_SCORES} WHERE {IS_TEST}
)"""

METRICS_BY_SEGMENT = f"SELECT * FROM {class_metrics(_SEGMENTS, 'feature, category')}"

METRICS_BY_CLASS = f"""
    WITH kept AS (
        SELECT y, (score >= 0.5)::BIGINT AS guess FROM {TREE_SCORES}
        WHERE {IS_TEST} AND future_ret IS NOT NULL
    ), classes AS (
        SELECT class, count(*) FILTER (y = class) AS support,
               count(*) FILTER (guess = class) AS n_guessed, count(*) FILTER (y = guess) AS hits,
               coalesce(hits / nullif(n_guessed, 0), 0) AS "precision",
               coalesce(hits / nullif(support, 0), 0) AS recall,
               2 * hits / (n_guessed + support) AS f1
        FROM (SELECT *, unnest(list_distinct([y, guess])) AS class FROM kept) GROUP BY class
    )
    SELECT class::VARCHAR AS entry, "precision", recall, f1, support FROM classes
    UNION ALL
    SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted avg', sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
           sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'accuracy', NULL, NULL, avg((y = guess)::INT), count(*) FROM kept HAVING count(*) > 0
"""

LOG_LOSS_BY_SPLIT = f"""
    SELECT split, count(*) AS n_rows,
           avg(CASE WHEN logit > 30 THEN logit + exp(-logit) ELSE ln(1 + exp(logit)) END
               - y * logit) AS log_loss
    FROM {DATED_FEATURES} JOIN ({MEAN_LOGITS}) USING (row_id)
    WHERE future_ret IS NOT NULL AND logit IS NOT NULL
    GROUP BY split
"""

_MODELS = string_list_literal(("tree", "forest", "linear", "net", "blend"))

STORED_MODEL_RESULTS = f"""
    WITH scored AS MATERIALIZED (
        FROM (SELECT date, future_ret, y, unnest({_MODELS}) AS model,
                     unnest([tree_prob, forest_prob, linear_prob, net_prob,
                             0.6 * tree_prob + 0.4 * net_prob]) AS score
              FROM {PANEL_FEATURES}
              LEFT JOIN model_scores USING (row_id) LEFT JOIN ({MEAN_LOGITS}) USING (row_id)
              WHERE {IS_TEST})
        WHERE isfinite(score)
    )
    SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows)
    FROM unnest({_MODELS}) names(model)
    LEFT JOIN {class_metrics("scored", "model")} USING (model)
    LEFT JOIN (SELECT model, {RANK_IC_METRICS} FROM {daily_rank_ic("scored", "model")}
               GROUP BY model) USING (model)
    LEFT JOIN (SELECT model, {TRADING_METRICS} FROM {quantile_curve("scored", "model")}
               GROUP BY model) USING (model)
"""
