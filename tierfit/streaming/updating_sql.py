"""DuckDB reference queries for the output of the refit and upsert streams after all input has been processed."""

from tierfit.plans.ingestion_sql import WITH_LINES
from tierfit.plans.training_sql import WITH_PREDICTIONS

LATEST_COEFFICIENTS = f"""{WITH_PREDICTIONS}
    SELECT tier, term, coefficient, n_train, n_test, test_rmse
    FROM coefficients JOIN scores USING (tier) WHERE tier <> 'coarse'"""

LATEST_LINES = f"{WITH_LINES} SELECT * FROM newest"
