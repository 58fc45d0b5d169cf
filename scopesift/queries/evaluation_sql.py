"""DuckDB SQL equivalents of the deterministic ``evaluation`` queries."""

from scopesift.queries.text_sql import rule_labels_sql


def class_metrics_sql(table: str, group_by: str) -> str:
    """Build SQL for true positives (``hits``), support, precision, recall and F1 per group and observed class."""
    return f"""
    SELECT *, if(hits = 0, 0, hits / predicted) AS "precision", if(hits = 0, 0, hits / support) AS recall,
        if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM (
        SELECT {group_by}, class, count(*) FILTER (label = prediction) AS hits,
            count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (label = class) AS support
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM {table})
        GROUP BY ALL)"""


def macro_metrics_sql(table: str, group_by: str) -> str:
    """Build SQL for the row count, accuracy and macro-averaged metrics per group."""
    return f"""
    SELECT {group_by}, sum(support)::BIGINT AS n_rows, sum(hits) / sum(support) AS accuracy,
        avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
    FROM ({class_metrics_sql(table, group_by)})
    GROUP BY ALL"""


LOG = """
logged AS (SELECT DISTINCT * FROM prediction_log),
scored AS (SELECT * FROM logged WHERE label IN (0, 1) AND prediction IN (0, 1)),
finals AS (SELECT * FROM scored WHERE stage = 'final')"""

CONFUSION_MATRIX = f"""
WITH {LOG},
cells AS (
    SELECT run_id, model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT run_id, model FROM finals))
SELECT run_id, model, label, prediction, count(log_id) AS n
FROM cells LEFT JOIN finals USING (run_id, model, label, prediction)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {LOG},
classes AS ({class_metrics_sql("finals", "run_id, model")}),
macros AS ({macro_metrics_sql("finals", "run_id, model")})
SELECT run_id, model, class::VARCHAR AS entry, "precision", recall, f1, support FROM classes
UNION ALL SELECT run_id, model, 'accuracy', accuracy, accuracy, accuracy, n_rows FROM macros
UNION ALL SELECT run_id, model, 'macro avg', "precision", recall, f1, n_rows FROM macros
UNION ALL
SELECT run_id, model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY run_id, model"""

_WINNERS = f"""{LOG},
macros AS ({macro_metrics_sql("finals", "run_id, model")}),
winners AS (
    SELECT *
    FROM (SELECT * FROM macros QUALIFY max(f1) OVER (PARTITION BY run_id) - f1 <= 1e-9)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY
        model != 'logistic_regression', model != 'svm', model != 'network', model) = 1)"""

SELECT_BEST_MODEL = f"""
WITH {_WINNERS}
SELECT run_id, winners.model, winners.f1, count(*)::INT AS n_models,
    max(macros.f1) FILTER (macros.model != winners.model) AS runner_up_f1
FROM winners JOIN macros USING (run_id)
GROUP BY ALL"""

# Omits the summary column because this query does not reproduce the JSON rounding and whitespace.
RUN_SUMMARY_FIELDS = f"""
WITH {_WINNERS},
training AS (
    SELECT run_id, log_id, exchange
    FROM logged LEFT JOIN labeled_excerpts USING (excerpt_id)
    WHERE stage = 'cv' AND model = 'logistic_regression')
SELECT run_id, count(log_id) AS files_used_for_training,
    list_sort(list_distinct(list(exchange))) AS exchanges_in_dataset, accuracy, "precision", recall, f1
FROM winners LEFT JOIN training USING (run_id)
GROUP BY ALL"""

METRICS_BY_EXCHANGE = f"""
WITH {LOG},
placed AS (
    SELECT model, coalesce(exchange, '(none)') AS exchange, finals.label, prediction
    FROM finals LEFT JOIN labeled_excerpts USING (excerpt_id))
SELECT *
FROM ({macro_metrics_sql("placed", "model, exchange")})
JOIN (SELECT model, f1 AS overall_f1 FROM ({macro_metrics_sql("finals", "model")})) USING (model)"""

MISCLASSIFIED_EXCERPTS = f"""
WITH {LOG},
worst AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, label ORDER BY n_wrong DESC, n_predictions, excerpt_id)::INT AS error_rank
    FROM (
        SELECT model, label, excerpt_id, count(*) AS n_predictions,
            count(*) FILTER (prediction != label) AS n_wrong
        FROM finals
        GROUP BY ALL)
    WHERE n_wrong > 0
    QUALIFY error_rank <= 100),
texts AS (SELECT worst.*, text_excerpt FROM worst LEFT JOIN labeled_excerpts USING (excerpt_id))
SELECT model, label, error_rank, excerpt_id, n_predictions, n_wrong, text_excerpt, reason
FROM ({rule_labels_sql("texts")})"""

GRID_CHOICE = f"""
WITH {LOG},
tried AS (SELECT * FROM scored WHERE stage = 'grid' AND isfinite(c) AND fold IS NOT NULL),
means AS (
    SELECT run_id, model, c, count(*)::INT AS n_folds, avg(f1) AS mean_f1
    FROM ({macro_metrics_sql("tried", "run_id, model, c, fold")})
    GROUP BY ALL)
SELECT * EXCLUDE (behind), row_number() OVER (PARTITION BY run_id, model ORDER BY behind, c) = 1 AS chosen
FROM (SELECT *, max(mean_f1) OVER (PARTITION BY run_id, model) - mean_f1 > 1e-9 AS behind FROM means)"""

CROSS_VALIDATION_SUMMARY = f"""
WITH {LOG},
held_out AS (SELECT * FROM scored WHERE stage = 'cv' AND fold IS NOT NULL)
SELECT run_id, model, count(*)::INT AS n_folds, sum(n_rows)::BIGINT AS n_rows, avg(f1) AS mean_f1,
    min(f1) AS worst_f1, avg(f1) - 2 * stddev_pop(f1) AS low_f1, avg(f1) + 2 * stddev_pop(f1) AS high_f1
FROM ({macro_metrics_sql("held_out", "run_id, model, fold")})
GROUP BY run_id, model"""

EPOCH_LOSSES = f"""
WITH {LOG},
losses AS (
    SELECT *, if(label = 1, -score, score) AS against,
        if(against > 40, against, ln(1 + exp(least(against, 40)))) AS loss
    FROM logged
    WHERE model = 'network' AND stage IN ('epoch_train', 'epoch_validation') AND epoch IS NOT NULL
        AND label IN (0, 1) AND isfinite(score))
SELECT run_id, epoch, count(*) FILTER (stage = 'epoch_train') AS n_train,
    count(*) FILTER (stage = 'epoch_validation') AS n_validation,
    avg(loss) FILTER (stage = 'epoch_train') AS train_loss,
    avg(loss) FILTER (stage = 'epoch_validation') AS validation_loss
FROM losses
GROUP BY run_id, epoch"""

EARLY_STOPPING_CHOICE = f"""
WITH epochs AS MATERIALIZED (
    SELECT run_id, epoch, validation_loss AS loss
    FROM ({EPOCH_LOSSES})
    WHERE epoch <= 20 AND validation_loss IS NOT NULL),
judged AS (
    SELECT *, NOT EXISTS (
        FROM epochs AS earlier
        WHERE earlier.run_id = this.run_id AND earlier.epoch < this.epoch
            AND earlier.loss - this.loss <= 1e-9) AS improves
    FROM epochs AS this),
stops AS (
    SELECT run_id, coalesce(min(epoch) FILTER (stalls), max(epoch)) AS stop_epoch,
        bool_or(stalls) AS stopped_early
    FROM (
        SELECT *, NOT (improves OR lag(improves) OVER run OR lag(improves, 2) OVER run) AS stalls
        FROM judged
        WINDOW run AS (PARTITION BY run_id ORDER BY epoch))
    GROUP BY run_id)
SELECT run_id, stop_epoch, stopped_early, max(epoch) AS best_epoch, arg_max(loss, epoch) AS best_loss
FROM judged JOIN stops USING (run_id)
WHERE improves AND epoch <= stop_epoch
GROUP BY ALL"""
