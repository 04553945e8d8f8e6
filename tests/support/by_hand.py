"""Plain-Python reference implementation that parses uploads, requests and form submissions one value at a time."""

import csv
import math
import re

import pandas as pd

from tests.support.brute_force import BANDED_COLUMNS, REGIONS, assign_band_codes
from tierfit.schema import DATA_COLUMNS

NULL_MARKERS = ("", "NA", "N/A", "NaN")
BAND_CODE_COLUMNS = [f"{column}_band" for column in BANDED_COLUMNS]
HEALTH_COLUMNS = [
    "infant_deaths",
    "under_five_deaths",
    "adult_mortality",
    "alcohol_consumption",
    "bmi",
    "incidents_hiv",
]
ANSWER_FIELDS_BY_TIER = {
    "minimal": [
        "region",
        "year",
        "schooling",
        "economy_status_developing",
        "gdp_per_capita",
    ],
    "coarse": [
        "region",
        "year",
        "schooling",
        "population_mln",
        "gdp_per_capita",
        *BAND_CODE_COLUMNS,
    ],
    "full": [
        "region",
        "year",
        "schooling",
        "economy_status_developing",
        "population_mln",
        *HEALTH_COLUMNS,
    ],
}


def whole(text, bits=32):
    if re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        return int(text)
    return None


def decimal(text):
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def clean(name):
    return re.sub("[ /]", "_", name.strip())


def parse_csv_line(line):
    """Return the fields of a CSV line, or None if they do not round-trip to it with the original quoting."""
    fields, remaining = next(csv.reader([line.replace("\r", "\0")])), line + ","
    fields = [field.replace("\0", "\r") for field in fields]
    for field in fields:
        serialized = (
            '"' + field.replace('"', '""') + '",'
            if remaining.startswith('"') or '"' in field
            else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining[len(serialized) :]
    return fields


def parse_upload(upload):
    """Return the header's column names and a ``(line_no, fields)`` pair for each non-empty data line."""
    header, *lines = (
        (upload["csv_text"] or "")
        .removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .split("\n")
    )
    return parse_csv_line(header) or [], [
        (line_no, parse_csv_line(line)) for line_no, line in enumerate(lines, 2) if line
    ]


def ingest_uploads(uploads):
    parsers = {"string": str, "int": whole, "double": decimal}
    rows = []
    for upload in uploads:
        header, lines = parse_upload(upload)
        for line_no, fields in (
            lines
            if [clean(name).lower() for name in header] == list(DATA_COLUMNS)
            else ()
        ):
            if fields and len(fields) == len(DATA_COLUMNS):
                non_null = {
                    column: field
                    for column, field in zip(DATA_COLUMNS, fields)
                    if field not in NULL_MARKERS
                }
                values = {
                    column: parsers[DATA_COLUMNS[column]](field)
                    for column, field in non_null.items()
                }
                if None not in values.values():
                    key_fields = {"file_id": upload["file_id"], "line_no": line_no}
                    rows.append(key_fields | dict.fromkeys(DATA_COLUMNS) | values)
    return rows


def get_latest_lines(uploads):
    latest_by_key = {}
    for upload in sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["file_id"])
    ):
        file_lines_by_key = {}
        for line in ingest_uploads([upload]):
            file_lines_by_key.setdefault((line["country"], line["year"]), []).append(
                line
            )
        latest_by_key |= file_lines_by_key
    return [
        line
        for key, lines in latest_by_key.items()
        if None not in key
        for line in lines
    ]


def parse_yes_no(answer):
    return {"y": True, "yes": True, "n": False, "no": False}.get(
        "n" if answer is None else answer.strip().lower()
    )


def parse_region(answer):
    return next(
        (
            region
            for region in REGIONS
            if region.lower() == (answer or "").strip().lower()
        ),
        None,
    )


def parse_request(request):
    """Return the request's tier, its parsed values and the rejection reason for each invalid field."""
    has_consent = parse_yes_no(request["consent"])
    shares_ranges = parse_yes_no(request["share_ranges"])
    if has_consent is None or (not has_consent and shares_ranges is None):
        return (
            None,
            {},
            {"consent" if has_consent is None else "share_ranges": "not_yes_no"},
        )
    tier = "full" if has_consent else "coarse" if shares_ranges else "minimal"
    parsed = {
        field: parse_answer(field, request[field])
        for field in ANSWER_FIELDS_BY_TIER[tier]
    }
    return (
        tier,
        {f: value for f, (value, _) in parsed.items()},
        {f: reason for f, (_, reason) in parsed.items() if reason},
    )


def parse_answer(field, answer):
    text = (answer or "").strip()
    if not text:
        return None, "missing"
    if field == "region":
        return parse_region(text), None if parse_region(text) else "unknown_region"
    if field in BAND_CODE_COLUMNS:
        return (
            (whole(text), None) if whole(text) in range(1, 11) else (None, "bad_band")
        )
    value = decimal(text)
    if value is None:
        return None, "not_a_number"
    is_log_field = field in ("gdp_per_capita", "infant_deaths", "population_mln")
    return value, (
        "out_of_range"
        if (is_log_field and value <= 0) or (field == "adult_mortality" and value < 0)
        else None
    )


def completed_forms(study):
    rows = []
    for submission in {
        row["submission_id"]: row for row in study.rows("form_submissions")
    }.values():
        has_consent, shares_ranges = (
            (submission[field] or "")[:3] == "Yes"
            for field in ("consent", "share_ranges")
        )
        tier = "full" if has_consent else "coarse" if shares_ranges else "minimal"
        row = {
            "submission_id": submission["submission_id"],
            "tier": tier,
        } | dict.fromkeys(list(submission)[4:])
        row |= {"n_filled": 0, "n_clamped": 0}
        for field in (
            answer.removesuffix("_developing") for answer in ANSWER_FIELDS_BY_TIER[tier]
        ):
            default = {
                "economy_status": "Developed",
                "region": "Africa",
                **dict.fromkeys(BAND_CODE_COLUMNS, 2),
            }.get(field)
            value = submission[field]
            if pd.isna(value):
                value = default or study.usable[field].median()
                row["n_filled"] += 1
            elif not default:
                value = min(
                    max(value, study.usable[field].min()), study.usable[field].max()
                )
                row["n_clamped"] += int(value != submission[field])
            row[field] = round(value) if field == "year" else value
        rows.append(row)
    return rows


def score_answers(study, answers_df):
    """Add predictions and error estimates to a DataFrame of parsed answers with ``tier`` and ``accepted`` columns."""
    for column in BANDED_COLUMNS:
        train_bands = (
            assign_band_codes(study.train[column], study.tiers["coarse"].edges[column])
            + 1
        )
        answers_df["accepted"] &= (answers_df.tier != "coarse") | answers_df[
            f"{column}_band"
        ].isin(train_bands)
    for name, tier in study.tiers.items():
        tier_mask = answers_df.accepted & (answers_df.tier == name)
        inputs = tier.inputs(answers_df[tier_mask])
        answers_df.loc[tier_mask, "prediction"] = tier.fit.predict(inputs)
        answers_df.loc[tier_mask, "give_or_take"] = tier.fit.give_or_take(inputs)
        answers_df.loc[tier_mask, "typical_error"] = study.test_rmse[name]
    return answers_df


def score_requests(study):
    rows = []
    for request in study.rows("console_requests"):
        tier, values, errors = parse_request(request)
        metadata = {"request_id": request["request_id"], "country": request["country"]}
        rows.append(metadata | values | {"tier": tier, "accepted": not errors})
    return score_answers(study, pd.DataFrame(rows))


def score_forms(study):
    forms_df = pd.DataFrame(completed_forms(study))
    has_valid_economy = forms_df.economy_status.isin(["Developed", "Developing"]) | (
        forms_df.tier == "coarse"
    )
    forms_df["accepted"] = has_valid_economy & forms_df.region.isin(REGIONS)
    return score_answers(
        study,
        forms_df.assign(
            economy_status_developing=1.0 * (forms_df.economy_status == "Developing")
        ),
    )
