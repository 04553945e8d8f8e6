"""Brute-force reference implementation of the study: every model is fitted by least squares on in-memory rows.

It shares no code with the library.
"""

import hashlib
import math
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TARGET = "life_expectancy"
REGIONS = [
    "Africa",
    "Asia",
    "Central America and Caribbean",
    "European Union",
    "Middle East",
    "North America",
    "Oceania",
    "Rest of Europe",
    "South America",
]
REGION_DUMMIES = {
    "region_" + region.lower().replace(" ", "_"): region for region in REGIONS[1:]
}
BANDED_COLUMNS = ["adult_mortality", "under_five_deaths", "incidents_hiv"]
TIERS = ["minimal", "coarse", "full"]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def is_test(key):
    return int(md5(f"42|{key}")[:8], 16) / 2**32 < 0.2


def rms(values):
    return math.sqrt(np.mean(np.square(values)))


def passes(records):
    """Return a boolean mask of the valid values in each data column."""
    is_valid = np.isfinite(records.loc[:, "year":TARGET].astype(float))
    for column in ("infant_deaths", "gdp_per_capita", "population_mln", "schooling"):
        is_valid[column] &= records[column] > 0
    is_valid["adult_mortality"] &= records.adult_mortality >= 0
    return is_valid.assign(
        country=records.country.notna(), region=records.region.isin(REGIONS)
    )


def compute_band_edges(values, bands=10):
    sorted_values = np.sort(np.asarray(values, float))
    return np.interp(
        np.arange(1, bands) * (len(sorted_values) - 1) / bands,
        np.arange(len(sorted_values)),
        sorted_values,
    )


def assign_band_codes(values, edges):
    return (np.asarray(values, float)[:, None] > edges).sum(axis=1)


def add_region_dummies(rows):
    return rows.assign(
        **{
            name: 1.0 * (rows.region == region)
            for name, region in REGION_DUMMIES.items()
        }
    )


def basic_inputs(rows):
    inputs = add_region_dummies(rows)[
        [
            "year",
            "economy_status_developed",
            "population_mln",
            "schooling",
            *REGION_DUMMIES,
        ]
    ]
    return inputs.assign(gdp_per_capita_log=np.log(rows.gdp_per_capita))


def build_candidate_features(rows):
    inputs = add_region_dummies(rows)[
        [*rows.loc[:, "year":"schooling"], "economy_status_developing", *REGION_DUMMIES]
    ]
    return inputs.drop(columns="gdp_per_capita").assign(
        adult_mortality=np.sqrt(rows.adult_mortality),
        infant_deaths=np.log(rows.infant_deaths),
        population_mln=np.log(rows.population_mln),
        gdp_per_capita_log=np.log(rows.gdp_per_capita),
    )


class Ols:
    """Ordinary least squares, solved with the pseudo-inverse of the design matrix."""

    def __init__(self, inputs, target, intercept=True):
        self.features = list(inputs)
        self.intercept = intercept
        design = self.design(inputs)
        self.target = np.asarray(target, float)
        scale = np.where(design.any(axis=0), np.linalg.norm(design, axis=0), 1)
        # Mask all-zero columns: in an ill-conditioned design, rounding error would give them nonzero coefficients.
        pinv = (
            np.linalg.pinv(design / scale, rcond=1e-10)
            * (design.any(axis=0) / scale)[:, None]
        )
        self.terms = ["const"] * intercept + self.features
        self.rank = np.linalg.matrix_rank(design / scale, tol=1e-10)
        self.coefficients = pd.Series(pinv @ self.target, self.terms)
        self.residuals = self.target - self.predict(inputs)
        self.n, self.df, self.ssr = (
            len(design),
            len(design) - self.rank,
            self.residuals @ self.residuals,
        )
        self.covariance = pinv @ pinv.T * self.ssr / self.df
        self.errors = pd.Series(np.sqrt(np.diag(self.covariance)), self.terms)
        self.t = self.coefficients / self.errors
        self.sst = np.square(self.target - self.target.mean() * intercept).sum()
        self.r2 = 1 - self.ssr / self.sst

    def design(self, inputs):
        values = inputs[self.features].to_numpy(float)
        return (
            np.column_stack([np.ones(len(inputs)), values])
            if self.intercept
            else values
        )

    def predict(self, inputs):
        return self.design(inputs) @ self.coefficients.to_numpy()

    def mean_se(self, inputs):
        return np.sqrt([row @ self.covariance @ row for row in self.design(inputs)])

    def give_or_take(self, inputs):
        return t_quantile(self.df) * np.sqrt(
            self.mean_se(inputs) ** 2 + self.ssr / self.df
        )

    def scores(self, inputs, target):
        """Return the out-of-sample RMSE and R-squared."""
        rmse = rms(target - self.predict(inputs))
        return rmse, 1 - rmse**2 / np.var(target)


class Tier:
    """The model for one of the three tiers, with band edges and coefficients fitted on ``train``."""

    def __init__(self, name, train, bands=10):
        self.name = name
        self.edges = {
            column: compute_band_edges(train[column], bands)
            for column in BANDED_COLUMNS
        }
        self.fit = Ols(self.inputs(train), train[TARGET])

    def inputs(self, rows):
        """Build the tier's features from raw values, using ``_band`` columns instead where present."""
        rows = add_region_dummies(rows)
        if self.name == "full":
            dummies = [
                dummy
                for dummy in REGION_DUMMIES
                if dummy not in ("region_middle_east", "region_rest_of_europe")
            ]
            raw_columns = [
                "under_five_deaths",
                "alcohol_consumption",
                "bmi",
                "schooling",
                "incidents_hiv",
                "year",
            ]
            return rows[[*raw_columns, "economy_status_developing", *dummies]].assign(
                adult_mortality=np.sqrt(rows.adult_mortality),
                infant_deaths=np.log(rows.infant_deaths),
                population_mln=np.log(rows.population_mln),
            )
        base_df = rows[["year", "schooling", *REGION_DUMMIES]].assign(
            gdp_per_capita_log=np.log(rows.gdp_per_capita)
        )
        if self.name == "minimal":
            return base_df.join(rows[["economy_status_developing", "gdp_per_capita"]])
        codes = {
            c: (
                rows[f"{c}_band"] - 1
                if f"{c}_band" in rows
                else assign_band_codes(rows[c], self.edges[c])
            )
            for c in BANDED_COLUMNS
        }
        return base_df.assign(population_mln=rows.population_mln, **codes)

    def predict(self, rows):
        return self.fit.predict(self.inputs(rows))

    def errors(self, rows):
        return rows[TARGET].to_numpy() - self.predict(rows)


class Study:
    """The reference study for a data directory: valid records, their train/test split and the fitted tiers."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.records = pd.read_parquet(f"{data_dir}/country_years.parquet")
        self.usable = self.records[passes(self.records).all(axis=1)]
        test_mask = self.usable.record_id.map(is_test)
        self.train, self.test = self.usable[~test_mask], self.usable[test_mask]
        self.tiers = {name: Tier(name, self.train) for name in TIERS}
        self.test_rmse = {
            name: rms(tier.errors(self.test)) for name, tier in self.tiers.items()
        }

    def rows(self, table_name):
        return pq.read_table(f"{self.data_dir}/{table_name}.parquet").to_pylist()

    @cached_property
    def folds(self):
        """The ``(train, validation)`` pairs for five-fold cross-validation on the training set."""
        shuffled_ids = sorted(
            self.train.record_id, key=lambda key: (md5(f"fold|42|{key}"), key)
        )
        validation_masks = (
            self.train.record_id.isin(fold_ids)
            for fold_ids in np.array_split(shuffled_ids, 5)
        )
        return [(self.train[~mask], self.train[mask]) for mask in validation_masks]

    @cached_property
    def stepwise(self):
        return stepwise(build_candidate_features(self.train), self.train[TARGET])

    def refit(self, features):
        """Fit the given candidate features and return the model, training RMSE, test RMSE and test R-squared."""
        fit = Ols(
            build_candidate_features(self.train)[list(features)], self.train[TARGET]
        )
        return (
            fit,
            rms(fit.residuals),
            *fit.scores(build_candidate_features(self.test), self.test[TARGET]),
        )


def leave_one_group_out_errors(rows, group_col, error_fn):
    """Hold out each group in turn and summarize the errors from ``error_fn(train_df, holdout_df)``."""
    metrics = []
    for key, holdout_df in rows.groupby(group_col, dropna=False):
        errors = error_fn(rows.drop(holdout_df.index), holdout_df)
        metrics.append(
            {
                group_col: key,
                "n_records": len(holdout_df),
                "rmse": rms(errors),
                "mean_error": np.mean(errors),
            }
        )
    return pd.DataFrame(metrics)


def tier_holdout_errors(name, rows, group_col="country"):
    return leave_one_group_out_errors(
        rows,
        group_col,
        lambda train_df, holdout_df: Tier(name, train_df).errors(holdout_df),
    )


def stepwise(inputs, target):
    """Run stepwise selection and return the selected features and a ``(round, action, feature, t)`` tuple per step."""
    selected, steps, seen = [], [], []
    while set(selected) not in seen:
        seen.append(set(selected))
        candidate_fits = {
            name: Ols(inputs[[*selected, name]], target)
            for name in sorted(inputs)
            if name not in selected
        }
        abs_t = {
            name: abs(fit.t[name])
            for name, fit in candidate_fits.items()
            if fit.rank == len(selected) + 2
        }
        best = first_argmax(abs_t)
        if best and t_tail(abs_t[best], candidate_fits[best].df) < 0.01:
            selected = [*selected, best]
            steps.append((len(seen), "add", best, candidate_fits[best].t[best]))
        fit = Ols(inputs[selected], target)
        worst = first_argmax({name: -abs(fit.t[name]) for name in sorted(selected)})
        if worst and t_tail(fit.t[worst], fit.df) > 0.05:
            selected = [name for name in selected if name != worst]
            steps.append((len(seen), "drop", worst, fit.t[worst]))
    return selected, steps


def reference_vif_pruning(inputs, limit, intercept, drop_no=1):
    """Prune by variance inflation factor (VIF) and return one row per feature, indicating whether it was kept."""
    vifs = dict.fromkeys(inputs, 1.0)
    if len(vifs) > 1:
        vifs = {
            name: 1 / (1 - Ols(inputs.drop(columns=name), inputs[name], intercept).r2)
            for name in inputs
        }
    worst = first_argmax(vifs)
    if vifs[worst] <= limit:
        return [
            {"feature": name, "kept": True, "drop_no": None, "vif": vif}
            for name, vif in vifs.items()
        ]
    dropped = {"feature": worst, "kept": False, "drop_no": drop_no, "vif": vifs[worst]}
    return [
        dropped,
        *reference_vif_pruning(
            inputs.drop(columns=worst), limit, intercept, drop_no + 1
        ),
    ]


def first_argmax(scores):
    return next(
        (
            name
            for name, score in scores.items()
            if math.isclose(score, max(scores.values()))
        ),
        None,
    )


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def integrate(density, upper_bound):
    return float(_WEIGHTS @ density((_NODES + 1) * upper_bound / 2)) * upper_bound / 2


def t_tail(statistic, dof):
    """Return the two-sided p-value of a t statistic by numerically integrating the density."""
    norm_const = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - 2 * integrate(
        lambda t: norm_const * (1 + t * t / dof) ** (-(dof + 1) / 2),
        min(abs(statistic), 60),
    )


def t_quantile(dof):
    low, high = 1.0, 20.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if t_tail(mid, dof) > 0.05 else (low, mid)
    return low


def chi2_tail(statistic, dof):
    """Return the upper-tail p-value of a chi-squared statistic by integrating the density of its square root."""
    norm_const = 2 ** (dof / 2 - 1) * math.gamma(dof / 2)
    return 1 - integrate(
        lambda x: x ** (dof - 1) * np.exp(-x * x / 2) / norm_const,
        min(math.sqrt(statistic), 60),
    )
