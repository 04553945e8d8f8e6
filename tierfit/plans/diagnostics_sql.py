"""DuckDB reference queries for the residual diagnostics jobs that need no distribution functions."""

from tierfit.plans.training_sql import WITH_PREDICTIONS

TRAINING_RESIDUALS = f"""{WITH_PREDICTIONS}
    SELECT record_id, estimate AS fitted, error AS residual FROM estimates WHERE tier = 'full' AND side = 'train'"""

DURBIN_WATSON = f"""{WITH_PREDICTIONS}
    SELECT tier, count(*) AS n_train, sum(step * step) / sum(error * error) AS statistic
    FROM (
        SELECT tier, error, error - lag(error) OVER (PARTITION BY tier ORDER BY country, year, record_id) AS step
        FROM estimates WHERE side = 'train'
    )
    GROUP BY tier"""

RESIDUAL_HISTOGRAM = f"""{WITH_PREDICTIONS},
    residuals AS (
        SELECT error, min(error) OVER () AS low, max(error) OVER () - low AS span
        FROM estimates WHERE tier = 'full' AND side = 'train'
    ),
    binned AS (SELECT least(floor((error - low) / span * 40), 39)::INT AS bin_no, error FROM residuals),
    bins AS (SELECT low, span, unnest(range(40))::INT AS bin_no FROM (SELECT DISTINCT low, span FROM residuals))
    SELECT bin_no, low + bin_no * span / 40 AS lower_edge, low + (bin_no + 1) * span / 40 AS upper_edge,
           count(error) AS n_records
    FROM bins LEFT JOIN binned USING (bin_no) GROUP BY ALL"""
