"""Save trained models and load them for scoring without the training data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tierfit.model import Model, ModelSpec, Term
from tierfit.numerics.least_squares import Fit
from tierfit.numerics.moments import Moments
from tierfit.operators.absorbed import LevelModel
from tierfit.operators.levels import Levels
from tierfit.operators.quantiles import ValueRange
from tierfit.sources.outputs import Output, Version

_FORMAT_VERSION = 2
_MODELS_KEY = "models"
_RANGES_KEY = "ranges"
_LEVELS_KEY = "levels"
_LEVEL_MODELS_KEY = "level_models"
_TRAINED_ON_KEY = "trained_on"


class ModelStoreError(ValueError):
    """Raised when the model store is missing or does not match the expected model specs or training data."""


def save_models(
    version: Version, models: Iterable[Model], table_fingerprint: str | None = None
) -> None:
    """Add the models to a version being published. State learned by custom steps must be JSON-serializable.

    ``table_fingerprint`` identifies the table used to train and test them.
    """
    version.documents[_MODELS_KEY] = {
        model.name: _serialize_model(model) for model in models
    }
    version.documents[_TRAINED_ON_KEY] = table_fingerprint


def load_models(
    spark: SparkSession,
    store_dir: str,
    specs: Iterable[ModelSpec] | None = None,
    table_fingerprint: str | None = None,
) -> dict[str, Model]:
    """Load the model for each spec from the latest version, defaulting to all models in that version.

    If ``table_fingerprint`` is given, raise ``ModelStoreError`` when the models were trained on a different table.
    """
    version = Output(spark, store_dir).latest()
    if version is None or _MODELS_KEY not in version.documents:
        raise ModelStoreError(f"No models have been published in {store_dir}")
    if (
        table_fingerprint
        and version.documents.get(_TRAINED_ON_KEY) != table_fingerprint
    ):
        raise ModelStoreError(
            f"{version.path} was trained on other records than these; train it again"
        )
    return load_models_from_version(
        version, _load_specs(version) if specs is None else specs
    )


def load_models_from_version(
    version: Version, specs: Iterable[ModelSpec]
) -> dict[str, Model]:
    """Load models from a version, raising ``ModelStoreError`` unless they were trained with exactly these specs."""
    stored_models = version.documents.get(_MODELS_KEY, {})
    models = {}
    for spec in specs:
        if spec.name not in stored_models:
            raise ModelStoreError(f"{version.path} holds no model named {spec.name!r}")
        if stored_models[spec.name]["definition"] != _serialize_spec(spec):
            raise ModelStoreError(
                f"{version.path} holds {spec.name!r} for another definition; train it again"
            )
        models[spec.name] = _deserialize_model(spec, stored_models[spec.name])
    return models


def save_ranges(version: Version, ranges: Mapping[str, ValueRange]) -> None:
    """Add the median, minimum and maximum of the given input columns to a version being published."""
    version.documents[_RANGES_KEY] = _to_json_compatible(ranges)


def load_ranges(version: Version) -> dict[str, ValueRange]:
    """Load the per-column median, minimum and maximum saved in a version."""
    return {
        column: ValueRange(*_to_float_array(values).tolist())
        for column, values in version.documents[_RANGES_KEY].items()
    }


def save_levels(version: Version, name: str, levels: Levels) -> None:
    """Add learned levels to a version being published, as the table ``<name>_levels``."""
    version.write(f"{name}_levels", levels.table)
    version.documents.setdefault(_LEVELS_KEY, {})[name] = {
        "column": levels.column,
        "count": levels.count,
    }


def load_levels(version: Version, name: str) -> Levels:
    """Load the levels saved under ``name`` without collecting them to the driver."""
    if name not in version.documents.get(_LEVELS_KEY, {}):
        raise ModelStoreError(f"{version.path} holds no levels named {name!r}")
    return Levels(
        table=version.read(f"{name}_levels"), **version.documents[_LEVELS_KEY][name]
    )


def save_level_models(version: Version, models: Iterable[LevelModel]) -> None:
    """Add the models to a version being published, each with a table of its levels and their coefficients."""
    stored_models = version.documents[_LEVEL_MODELS_KEY] = {}
    for model in models:
        save_levels(version, model.spec.name, model.levels)
        payload = {
            name: value
            for name, value in vars(model).items()
            if name not in ("spec", "levels")
        }
        payload["within"] = asdict(model.within)
        stored_models[model.spec.name] = {
            "definition": _serialize_spec(model.spec),
            **_to_json_compatible(payload),
        }


def load_level_models(spark: SparkSession, store_dir: str) -> dict[str, LevelModel]:
    """The newest stored models with learned levels, by name."""
    version = Output(spark, store_dir).latest()
    if version is None or _LEVEL_MODELS_KEY not in version.documents:
        raise ModelStoreError(
            f"No models with learned levels have been published in {store_dir}"
        )
    if any(
        "within" not in payload
        for payload in version.documents[_LEVEL_MODELS_KEY].values()
    ):
        raise ModelStoreError(
            f"{version.path} holds its levels in an older format; train it again"
        )
    return {
        name: LevelModel(
            spec=_deserialize_spec(name, payload["definition"]),
            levels=load_levels(version, name),
            baseline=payload["baseline"],
            coefficients={
                term: float(_to_float_array(value))
                for term, value in payload["coefficients"].items()
            },
            within=_deserialize_fit(payload["within"]),
            train_rmse=float(_to_float_array(payload["train_rmse"])),
            test_rmse=float(_to_float_array(payload["test_rmse"])),
        )
        for name, payload in version.documents[_LEVEL_MODELS_KEY].items()
    }


def _serialize_spec(spec: ModelSpec) -> dict:
    return {
        "format": _FORMAT_VERSION,
        "terms": [asdict(term) for term in spec.terms],
        "target": spec.target,
        "intercept": spec.intercept,
        "has_own_steps": spec.steps is not None,
    }


def _deserialize_spec(name: str, definition: dict) -> ModelSpec:
    """Rebuild a spec from ``_serialize_spec`` output. Custom steps are code, so they are not stored or restored."""
    terms = tuple(Term(**term) for term in definition["terms"])
    return ModelSpec(name, terms, definition["target"], definition["intercept"])


def _load_specs(version: Version) -> list[ModelSpec]:
    return [
        _deserialize_spec(name, payload["definition"])
        for name, payload in version.documents[_MODELS_KEY].items()
    ]


def _serialize_model(model: Model) -> dict:
    payload = {
        "coefficients": model.fit.coefficients,
        "test_rmse": model.test_rmse,
        "edges": model.edges,
        "band_medians": model.band_medians,
        "fit": asdict(model.fit),
        "train": asdict(model.train),
        "test": asdict(model.test),
        "state": model.state,
    }
    return {"definition": _serialize_spec(model.spec), **_to_json_compatible(payload)}


def _to_json_compatible(value: Any) -> Any:
    """Recursively convert arrays to lists, and NaN and infinities (unsupported in JSON) to null."""
    if isinstance(value, Mapping):
        return {key: _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_to_json_compatible(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def _deserialize_model(spec: ModelSpec, payload: dict) -> Model:
    return Model(
        spec=spec,
        fit=_deserialize_fit(payload["fit"]),
        train=_deserialize_moments(payload["train"]),
        test=_deserialize_moments(payload["test"]),
        edges={
            term: tuple(_to_float_array(edges).tolist())
            for term, edges in payload["edges"].items()
        },
        band_medians={
            term: tuple(_to_float_array(values).tolist())
            for term, values in payload["band_medians"].items()
        },
        state=payload["state"],
    )


def _deserialize_fit(payload: dict) -> Fit:
    n_features = len(payload["features"])
    return Fit(
        features=tuple(payload["features"]),
        target=payload["target"],
        has_intercept=payload["has_intercept"],
        n=payload["n"],
        constant=float(_to_float_array(payload["constant"])),
        slopes=_to_float_array(payload["slopes"]),
        centre=_to_float_array(payload["centre"]),
        whitener=_to_float_array(payload["whitener"]).reshape(n_features, n_features),
        ssr=float(_to_float_array(payload["ssr"])),
        sst=float(_to_float_array(payload["sst"])),
    )


def _deserialize_moments(payload: dict) -> Moments:
    columns = tuple(payload["columns"])
    return Moments(
        columns,
        payload["n"],
        _to_float_array(payload["mean"]),
        _to_float_array(payload["root"]).reshape(-1, len(columns)),
    )


def _to_float_array(values: Any) -> np.ndarray:
    return np.array(values, dtype=float)
