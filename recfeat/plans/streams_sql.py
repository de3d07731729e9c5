"""DuckDB SQL queries that reproduce the final results of ``recfeat.plans.streams``."""

from recfeat.plans.evaluation_sql import JUDGED_SCORES
from recfeat.plans.features_sql import MOVIE_STATS, USER_SERVING_FEATURES
from recfeat.plans.ingest_sql import RATING_CSV_INGEST
from recfeat.plans.logs_sql import LOG_METRICS

LOG_METRICS_STREAM = LOG_METRICS

LATEST_METRICS_STREAM = f"""
SELECT job_id, metric, max(line_no) AS last_line_no, arg_max(value, line_no) AS final_value, max(value) AS max_value
FROM ({LOG_METRICS}) GROUP BY ALL
"""

RATING_INGEST_STREAM = f"""
SELECT * EXCLUDE (accepted), coalesce(rating >= 3.5, false)::INT AS label FROM ({RATING_CSV_INGEST}) WHERE accepted
"""

MOVIE_STATS_STREAM = MOVIE_STATS

USER_FEATURES_STREAM = f"""
SELECT * EXCLUDE (user_genre1, user_genre2, user_genre3, user_genre4, user_genre5) FROM ({USER_SERVING_FEATURES})
"""

RANKING_QUALITY_STREAM = f"""
SELECT model_name, scored_at::DATE AS day, count(*) AS score_count, avg(hit) AS accuracy, avg(loss) AS log_loss
FROM ({JUDGED_SCORES}) GROUP BY ALL
"""
