"""DuckDB reference queries for the ``evaluation`` jobs."""

from reviewlens.plans.inputs_sql import CONFUSION_AGGREGATES, LENGTH_BIN, SCORES

_CURVE_POINTS = f"""{SCORES},
points AS (
    SELECT model_name, probability AS threshold,
        (sum(sum(label)) OVER downwards)::BIGINT AS tp, (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
        (sum(sum(label)) OVER model)::BIGINT AS positives, (sum(sum(1 - label)) OVER model)::BIGINT AS negatives
    FROM scores GROUP BY model_name, probability
    WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY probability DESC)
)"""

CONFUSION_COUNTS = f"WITH {SCORES} SELECT model_name, {CONFUSION_AGGREGATES} FROM scores GROUP BY model_name"

CLASSIFICATION_METRICS = f"""
WITH per_class AS (
    SELECT *, unnest([tp, tn]) AS correct, unnest([tp + fn, tn + fp]) AS actual,
        unnest([tp + fp, tn + fn]) AS predicted
    FROM ({CONFUSION_COUNTS})
),
ratios AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(actual, 0), 0) AS r
    FROM per_class
)
SELECT model_name, tp, tn, fp, fn, sum(correct) / sum(actual) AS accuracy,
    sum(actual * p) / sum(actual) AS weighted_precision, sum(actual * r) / sum(actual) AS weighted_recall,
    sum(actual * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(actual) AS f1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS helpful_recall, max(actual) / sum(actual) AS baseline_accuracy
FROM ratios GROUP BY model_name, tp, tn, fp, fn
"""

CURVE_AREAS = f"""
WITH {_CURVE_POINTS},
rates AS (SELECT *, fp / negatives AS fpr, tp / positives AS tpr, tp / (tp + fp) AS ppv FROM points),
trapezoids AS (
    SELECT *,
        (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS roc,
        (tpr - lag(tpr, 1, 0) OVER curve) * (ppv + coalesce(lag(ppv) OVER curve, ppv)) / 2 AS pr
    FROM rates WINDOW curve AS (PARTITION BY model_name ORDER BY threshold DESC)
)
SELECT model_name, positives, negatives,
    CASE WHEN positives = 0 THEN 0 WHEN negatives = 0 THEN 1 ELSE sum(roc) END AS auc_roc,
    CASE WHEN positives = 0 THEN 0 WHEN negatives = 0 THEN 1 ELSE sum(pr) END AS auc_pr
FROM trapezoids GROUP BY model_name, positives, negatives
"""

ROC_AREA_INTERVALS = f"""
WITH {SCORES},
placed AS (
    SELECT model_name, label,
        CASE WHEN label = 1
            THEN (sum(1 - label) OVER upwards - sum(1 - label) OVER ties / 2) / nullif(sum(1 - label) OVER model, 0)
            ELSE 1 - (sum(label) OVER upwards - sum(label) OVER ties / 2) / nullif(sum(label) OVER model, 0)
        END AS beaten
    FROM scores
    WINDOW model AS (PARTITION BY model_name), upwards AS (PARTITION BY model_name ORDER BY probability),
        ties AS (PARTITION BY model_name, probability)
)
SELECT model_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    coalesce(avg(beaten), max(label)) AS auc_roc,
    sqrt(var_samp(beaten) FILTER (label = 1) / positives + var_samp(beaten) FILTER (label = 0) / negatives)
        AS std_error,
    if(std_error IS NULL, NULL, greatest(auc_roc - 1.959963984540054 * std_error, 0)) AS auc_low,
    if(std_error IS NULL, NULL, least(auc_roc + 1.959963984540054 * std_error, 1)) AS auc_high
FROM placed GROUP BY model_name
"""

ROC_CURVE = f"""
WITH {_CURVE_POINTS}
SELECT model_name, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr FROM points
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM points
"""

PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_POINTS}
SELECT model_name, threshold, tp, fp, positives - tp AS fn, tp / (tp + fp) AS helpful_precision,
    coalesce(tp / nullif(positives, 0), 0) AS helpful_recall, 2 * tp / (2 * tp + fp + fn) AS helpful_f1
FROM points
"""

BEST_F1_THRESHOLD = f"""
SELECT * FROM ({PRECISION_RECALL_CURVE})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY helpful_f1 DESC, threshold DESC) = 1
"""

CALIBRATION_TABLE = f"""
WITH {SCORES}
SELECT model_name, least(floor(probability * 10), 9)::INT AS score_bin, count(*) AS review_count,
    avg(probability) AS avg_probability, avg(label) AS helpful_rate,
    avg((probability - label) ^ 2) AS brier_score
FROM scores GROUP BY ALL
"""

ERRORS_BY_TEXT_LENGTH = f"""
WITH {SCORES},
bins AS (SELECT DISTINCT review_id, {LENGTH_BIN} AS text_length_bin FROM reviews),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, text_length_bin ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, text_length_bin, probability) - 1) / 2 AS mid_rank
    FROM scores LEFT JOIN bins USING (review_id)
)
SELECT model_name, text_length_bin, {CONFUSION_AGGREGATES},
    CASE WHEN sum(label) = 0 THEN 0 WHEN sum(1 - label) = 0 THEN 1
        ELSE (sum(mid_rank * label) / sum(label) - (sum(label) + 1) / 2) / sum(1 - label) END AS auc_roc
FROM ranked GROUP BY model_name, text_length_bin
"""

PRODUCT_RANKING_QUALITY = f"""
WITH {SCORES},
latest AS (
    FROM scores QUALIFY row_number() OVER (
        PARTITION BY model_name, review_id ORDER BY scored_at DESC NULLS LAST, probability DESC, label DESC) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, parent_asin ORDER BY probability DESC) AS place,
        avg(label) OVER (PARTITION BY model_name, parent_asin, probability) AS tied_label,
        row_number() OVER (PARTITION BY model_name, parent_asin ORDER BY label DESC) AS best_place
    FROM latest JOIN (SELECT DISTINCT review_id, parent_asin FROM reviews) USING (review_id)
    WHERE parent_asin IS NOT NULL
),
pages AS (
    SELECT model_name, avg(label) AS share, max(tied_label) FILTER (place = 1) AS first_label,
        sum(tied_label / log2(place + 1)) FILTER (place <= 3)
            / sum(label / log2(best_place + 1)) FILTER (best_place <= 3) AS gain
    FROM ranked GROUP BY model_name, parent_asin HAVING min(label) < max(label)
)
SELECT model_name, count(*) AS product_count, avg(gain) AS ndcg, avg(first_label) AS first_helpful_rate,
    avg(share) AS chance_rate
FROM pages GROUP BY model_name
"""

EXPORT_METRICS_JSON = f"""
SELECT model_name, auc_roc, auc_pr, accuracy, weighted_precision, weighted_recall, f1, tp, tn, fp, fn
FROM ({CURVE_AREAS}) JOIN ({CLASSIFICATION_METRICS}) USING (model_name)
"""
