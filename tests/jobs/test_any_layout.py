"""Test loading arbitrary CSV layouts from table rows and files against a character-by-character reference parser."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.compare import assert_same_rows, published
from tests.support.frames import files_split_every
from tests.support.odd_tables import make_edge_case_tables, write_table
from tierfit.functions.csv_text import MISSING_MARKERS
from tierfit.plans.ingestion import load_csv_any_layout, load_files_any_layout

KEY = "file_id row_no column_no"


def make_malformed_files():
    """Generate synthetic CSV texts: random mixes of quotes, delimiters and line endings, plus fixed edge cases."""
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "1",
        "é",
        "NA",
    ]
    texts = [
        "a,b b,a\n" * (n % 2) + "".join(rng.choices(tokens, k=rng.randint(0, 90)))
        for n in range(120)
    ]
    texts += [
        "x,y\n1,2\n3,text,surplus\n 4e1 \n",
        "x\n1\n1e999\n",
        'x\n1\n"2"\n""\n"open',
        '"x,y\n1,2\n',
    ]
    texts += [
        "\ufeff\n\t\nx/y\n-0\n" + "\n".join(MISSING_MARKERS),
        "x\n1\n NA\n",
        'x\n"\n\n \n"\n\ufeff1',
    ]
    return texts + [
        upload["csv_text"] for upload in make_edge_case_tables()["csv_uploads"][3:]
    ]


def reference_parse_records(text):
    """Parse CSV text into a list of fields per record, or None for a record with an unclosed quote."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for character in (text or "").removeprefix("\ufeff") + "\n":
        if state != "quoted" and character in "\r\n":
            records += [fields] * bool(raw_record.strip(" \t"))
            fields, raw_record, state = [""], "", "start"
            continue
        raw_record += character
        if character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return records + [None] * (state == "quoted")


def reference_load_files(texts):
    cells, rejected = [], set()
    for file_id, text in enumerate(texts):
        records, valid_rows = reference_parse_records(text), {}
        for row_no, fields in enumerate(records):
            if fields is None or len(fields) > len(records[0]):
                rejected.add(
                    (
                        file_id,
                        row_no,
                        "surplus_fields" if fields else "unclosed_quoting",
                    )
                )
            elif row_no:
                valid_rows[row_no] = [
                    None if field in MISSING_MARKERS else field
                    for field in fields + [""] * 30
                ]
        for col_idx, name in enumerate(records[0] if valid_rows else ()):
            numbers = {
                fields[col_idx]: by_hand.decimal(fields[col_idx])
                for fields in valid_rows.values()
                if fields[col_idx] is not None
            }
            numbers = {} if None in numbers.values() else numbers
            for row_no, fields in valid_rows.items():
                position = {
                    "file_id": file_id,
                    "row_no": row_no,
                    "column_no": col_idx + 1,
                    "column_name": by_hand.clean(name),
                }
                cells.append(
                    position
                    | {
                        "text_value": fields[col_idx],
                        "number_value": numbers.get(fields[col_idx]),
                    }
                )
    return cells, rejected


@pytest.mark.parametrize("limit", [1 << 20, 0], ids=["in place", "spread"])
def test_loaded_uploads_match_reference_parser(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr("tierfit.sources.csv_records.LONG_FILE_BYTES", limit)
    monkeypatch.setattr("tierfit.operators.joins.MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr("tierfit.operators.joins.HOT_KEY_ROWS", 10)
    texts = make_malformed_files()
    metadata = {"file_name": "a.csv", "uploaded_at": datetime(2019, 1, 1)}
    write_table(
        tmp_path,
        "csv_uploads",
        [
            metadata | {"file_id": file_id, "csv_text": text}
            for file_id, text in enumerate(texts)
        ],
    )
    expected_cells, expected_rejected = reference_load_files(texts)

    assert_same_rows(
        load_csv_any_layout(spark, str(tmp_path), str(tmp_path / "out")),
        expected_cells,
        KEY,
        rel=0,
        near_zero=0,
    )
    assert {
        row[:3] for row in published(spark, tmp_path / "out", "quarantine").collect()
    } == expected_rejected


@pytest.mark.parametrize("split_bytes", [1 << 20, 23])
def test_directory_load_is_independent_of_split_size(spark, tmp_path, split_bytes):
    texts = make_malformed_files()
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for file_id, text in enumerate(texts):
        (input_dir / f"{file_id}.csv").write_bytes((text or "").encode())
    expected_cells, expected_rejected = reference_load_files(texts)

    def with_file_id(df):
        return df.select(
            F.regexp_extract("file", r"(\d+)\.csv$", 1).cast("int").alias("file_id"),
            *df.columns[1:],
        )

    with files_split_every(spark, split_bytes):
        loaded_df = load_files_any_layout(spark, str(input_dir), str(tmp_path / "out"))
    assert_same_rows(with_file_id(loaded_df), expected_cells, KEY, rel=0, near_zero=0)
    assert {
        row[:3]
        for row in with_file_id(
            published(spark, tmp_path / "out", "quarantine")
        ).collect()
    } == expected_rejected
