"""DuckDB reference queries for the scoring streams' aggregate tables after all input has been processed."""

from tierfit.plans.serving_sql import FORM_PREDICTIONS
from tierfit.plans.training_sql import WITH_PREDICTIONS

DAILY_USAGE = f"""
    SELECT submitted_at::DATE AS submitted_on, tier, count(*) AS n_submissions, count(prediction) AS n_accepted,
           avg(prediction) AS mean_prediction
    FROM ({FORM_PREDICTIONS})
    JOIN (SELECT DISTINCT submission_id, submitted_at FROM form_submissions) USING (submission_id)
    GROUP BY ALL"""

MONTHLY_ERRORS = f"""{WITH_PREDICTIONS}
    SELECT date_trunc('month', received_at)::DATE AS received_month, tier, count(*) AS n_records,
           sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error, rmse > 1.8 AS over_benchmark
    FROM estimates WHERE side = 'test' GROUP BY received_month, tier"""
