"""DuckDB SQL equivalents of the exact queries in ``recfeat.plans.evaluation``."""

JUDGED_SCORES = """
    SELECT ranking_scores.*, label, ((score > 0.5) = (label = 1))::INT AS hit,
           -ln(if(label = 1, clipped, 1 - clipped)) AS loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped FROM ranking_scores) ranking_scores
    JOIN ranking_samples USING (sample_id)
    WHERE NOT isnan(score) AND score BETWEEN 0 AND 1 AND label IN (0, 1)"""

RANKING_METRICS = f"""
WITH ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision,
           sum(1 - label) OVER (PARTITION BY model_name ORDER BY score)
               - sum(1 - label) OVER (PARTITION BY model_name, score) / 2 AS beaten
    FROM ({JUDGED_SCORES})
)
SELECT model_name, count(*) AS score_count, avg(loss) AS log_loss, avg(hit) AS accuracy,
       avg(beaten) FILTER (label = 1) / nullif(sum(1 - label), 0) AS roc_auc,
       avg(precision) FILTER (label = 1) AS pr_auc
FROM ranked GROUP BY model_name
"""

RANKING_THRESHOLD_CURVE = f"""
WITH tried AS (
    SELECT *, CASE threshold_no WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE threshold_no / 199 END AS threshold
    FROM (SELECT model_name, score, label, unnest(range(200))::INT AS threshold_no FROM ({JUDGED_SCORES}))
)
SELECT model_name, threshold_no, threshold,
       count(*) FILTER (score > threshold AND label = 1) AS true_positives,
       count(*) FILTER (score > threshold AND label = 0) AS false_positives,
       count(*) FILTER (score <= threshold AND label = 1) AS false_negatives,
       count(*) FILTER (score <= threshold AND label = 0) AS true_negatives
FROM tried GROUP BY ALL
"""

RANKING_PREDICTION_REPORT = f"""
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY sample_id, score))::INT AS position, sample_id,
       printf('%.2f%%', score * 100) AS predicted_text, if(label = 1, 'Good Rating', 'Bad Rating') AS verdict
FROM ({JUDGED_SCORES}) QUALIFY position <= 12
"""

_PREDICTIONS = """
    SELECT *, list_position(probs, confidence) - 1 AS predicted
    FROM (
        SELECT image_id, model_name, probs, split, label,
               CASE WHEN len(probs) = 10 AND len(list_filter(probs, lambda p: isfinite(p))) = 10
                    THEN list_max(probs) END AS confidence
        FROM digit_scores LEFT JOIN digit_images USING (image_id)
    )"""
_JUDGED_PREDICTIONS = f"SELECT * FROM ({_PREDICTIONS}) WHERE confidence IS NOT NULL AND label BETWEEN 0 AND 9"

DIGIT_METRICS = f"""
SELECT model_name, split, count(*) AS score_count, avg((predicted = label)::INT) AS accuracy,
       avg(list_avg(list_transform(probs, lambda p, i: (p::DOUBLE - (i - 1 = label)::INT) ** 2))) AS mse,
       avg(-ln(least(greatest(probs[label + 1]::DOUBLE, 1e-7), 1 - 1e-7))) AS cross_entropy
FROM ({_JUDGED_PREDICTIONS}) GROUP BY ALL
"""

DIGIT_PREDICTION_CHECK = f"""
SELECT image_id, model_name, digit AS predicted, confidence, label, digit = label AS correct
FROM (SELECT *, if(confidence IS NULL, NULL, predicted) AS digit FROM ({_PREDICTIONS}))
"""

DIGIT_CONFUSION_COUNTS = f"""
SELECT model_name, label, predicted, count(*) AS score_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS label_share
FROM ({_JUDGED_PREDICTIONS}) GROUP BY model_name, label, predicted
"""
