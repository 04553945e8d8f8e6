"""Checking JSON values against the common part of JSON Schema, as Column expressions over ``variant``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

# A schema that refers to itself is followed this many times. A value that nests deeper is reported, not passed.
MAX_RECURSION = 4

# How the canonical JSON text of each type begins.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "integer": r"-?\d+$",
    "number": r"-?\d",
    "boolean": "true|false",
    "null": "null",
}
_VALIDATION_KEYWORDS = {
    *(
        "type",
        "enum",
        "const",
        "minimum",
        "maximum",
        "exclusiveMinimum",
        "exclusiveMaximum",
    ),
    *("minLength", "maxLength", "pattern", "items", "minItems", "maxItems"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        "$ref",
    ),
}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
    "$comment",
    "$defs",
    "definitions",
}


def has_type(value: Column, *types: str) -> Column:
    """Whether a variant has one of the JSON types. An absent value gives null."""
    return F.to_json(value).rlike(
        f"^({'|'.join(_TYPE_PATTERNS[name] for name in types)})"
    )


def find_violations(value: Column, schema: Mapping, path: str) -> Column:
    """An array of ``<path>: <keyword>`` for every keyword of ``schema`` that the value breaks, at any depth.

    An absent value breaks nothing. A keyword that cannot be checked raises an error instead of being ignored, and
    so does a ``$ref`` to anything outside ``schema``.
    """
    return _find_violations(value, schema, path, schema, ())


def _find_violations(
    value: Column, schema: Mapping, path: str, root: Mapping, followed: tuple[str, ...]
) -> Column:
    if unknown := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"The schema of {path} uses unsupported keywords: {', '.join(sorted(unknown))}"
        )

    def within(part: Column, its_schema: Mapping, step: str = "") -> Column:
        return _find_violations(part, its_schema, path + step, root, followed)

    def within_each(parts: Column, their_schema: Mapping, step: str) -> Column:
        found = F.flatten(
            F.transform(parts, lambda part: within(part, their_schema, step))
        )
        return F.coalesce(F.array_distinct(found), F.array())

    def n_met(options: Iterable[Mapping]) -> Column:
        return F.when(
            value.isNotNull(),
            sum((F.size(within(value, option)) == 0).cast("int") for option in options),
        )

    def typed(name: str, kind: str) -> Column:
        return F.when(has_type(value, name), F.try_variant_get(value, "$", kind))

    def canonical(option: object) -> Column:
        return F.to_json(F.parse_json(F.lit(json.dumps(option))))

    fields, items = (
        F.try_variant_get(value, "$", kind)
        for kind in ("map<string, variant>", "array<variant>")
    )
    breaks = {
        "type": lambda names: ~has_type(
            value, *([names] if isinstance(names, str) else names)
        ),
        "enum": lambda options: ~F.to_json(value).isin(list(map(canonical, options))),
        "const": lambda only: F.to_json(value) != canonical(only),
        "minimum": lambda least: typed("number", "double") < least,
        "maximum": lambda most: typed("number", "double") > most,
        "exclusiveMinimum": lambda below: typed("number", "double") <= below,
        "exclusiveMaximum": lambda above: typed("number", "double") >= above,
        "minLength": lambda least: F.length(typed("string", "string")) < least,
        "maxLength": lambda most: F.length(typed("string", "string")) > most,
        "pattern": lambda pattern: ~typed("string", "string").rlike(pattern),
        "minItems": lambda least: F.array_size(items) < least,
        "maxItems": lambda most: F.array_size(items) > most,
        "anyOf": lambda options: n_met(options) == 0,
        "oneOf": lambda options: n_met(options) != 1,
        "not": lambda option: n_met([option]) == 1,
    }
    own = [
        F.when(breaks[word](schema[word]), f"{path}: {word}")
        for word in breaks
        if word in schema
    ]
    own += [
        F.when(~F.map_contains_key(fields, key), f"{path}.{key}: required")
        for key in schema.get("required", ())
    ]
    properties = schema.get("properties", {})
    further = schema.get("additionalProperties", True)
    nested = [within(fields[key], part, f".{key}") for key, part in properties.items()]
    nested += [within(value, part) for part in schema.get("allOf", ())]
    if further is not True:
        others = F.map_values(
            F.map_filter(fields, lambda key, _: ~key.isin(list(properties)))
        )
        if further is False:
            own.append(
                F.when(F.array_size(others) > 0, f"{path}: additionalProperties")
            )
        else:
            nested.append(within_each(others, further, ".*"))
    if "items" in schema:
        nested.append(within_each(items, schema["items"], "[]"))
    if pointer := schema.get("$ref"):
        if followed.count(pointer) < MAX_RECURSION:
            nested.append(
                _find_violations(
                    value,
                    _resolve_pointer(pointer, root),
                    path,
                    root,
                    (*followed, pointer),
                )
            )
        else:
            own.append(F.when(value.isNotNull(), f"{path}: $ref"))
    return F.concat(F.array_compact(F.array(*own).cast("array<string>")), *nested)


def _resolve_pointer(pointer: str, root: Mapping) -> Mapping:
    start, *steps = pointer.split("/")
    if start != "#":
        raise ValueError(
            f"Only references within a schema can be followed, not {pointer}"
        )
    return reduce(
        getitem, (step.replace("~1", "/").replace("~0", "~") for step in steps), root
    )
