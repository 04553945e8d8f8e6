"""DuckDB reference query for the fitted parameters of the health index."""

from tierfit.plans.records_sql import WITH_SPLITS, unpivot_finite_values
from tierfit.schema import SENSITIVE_MEASURES

INDEX_PARAMETERS = f"""{WITH_SPLITS}
    SELECT column_name AS measure, avg(value) AS mean, stddev_pop(value) AS deviation,
           IF(isfinite(corr(value, target)), corr(value, target), 0) AS correlation
    FROM ({unpivot_finite_values(SENSITIVE_MEASURES, "train")}) GROUP BY column_name"""
