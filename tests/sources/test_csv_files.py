"""CSV files on a file system. Their contents are made up for the tests."""

import gzip
import math

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_row_dicts
from tests.support.frames import files_split_every
from tests.support.traffic import watching
from tierfit.sources.csv_files import csv_scan, read_typed_csv
from tierfit.sources.csv_records import read_files
from tierfit.sources.tables import SchemaError


@pytest.fixture
def csv_path(tmp_path):
    path = tmp_path / "figures.csv"
    path.write_text('Name,Year ,HIV/AIDS\n"A ""B"", C",2001,0.5\nD,2002,\n')
    return str(path)


def test_infers_types_and_unescapes_doubled_quotes(spark, csv_path):
    df = csv_scan(spark, csv_path)
    assert [dtype for _, dtype in df.dtypes] == ["string", "int", "double"]
    assert df.collect() == [('A "B", C', 2001, 0.5), ("D", 2002, None)]


def test_resolves_declared_columns_by_normalized_name(spark, csv_path):
    typed_df = read_typed_csv(spark, csv_path, {"hiv_aids": "int", "year": "double"})
    assert typed_df.select("hiv_aids", "year").collect() == [(None, 2001), (None, 2002)]
    with pytest.raises(SchemaError, match="bmi is absent"):
        read_typed_csv(spark, csv_path, {"bmi": "double"})


def test_null_markers_do_not_prevent_numeric_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "a,b,c,d,e\n1,NA,N/A,x,\nNA,2.5,3000000000,NA,NaN\n"
    )
    (tmp_path / "b.csv").write_bytes(b"\xef\xbb\xbfa,b,c,d,e\r\n\r\n -2 ,-inf,1,7,\r\n")
    df = csv_scan(spark, str(tmp_path))

    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "bigint",
        "string",
        "string",
    ]
    expected = {
        (1, None, None, "x", None),
        (None, 2.5, 3 * 10**9, None, None),
        (-2, -math.inf, 1, "7", None),
    }
    assert (
        set(df.collect())
        == set(csv_scan(spark, str(tmp_path), df.schema).collect())
        == expected
    )


def test_large_integers_keep_full_precision(spark, tmp_path):
    over_bigint, over_decimal = 2**64 - 1, 10**45 + 1
    (tmp_path / "a.csv").write_text(
        f"long,longer,mixed\n{over_bigint},{over_decimal},{over_decimal}\n +1 ,2,0.5\n"
    )
    df = csv_scan(spark, str(tmp_path))

    assert [dtype for _, dtype in df.dtypes] == ["decimal(38,0)", "string", "double"]
    assert df.collect() == [(over_bigint, str(over_decimal), 1e45), (1, "2", 0.5)]


def test_rejects_records_with_misaligned_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Country,Year,BMI,Life\nA,2001,20.5,70\nB,2002,21,5,71.2\nC,2003\n"D,2004,1,2\n'
    )
    typed_df = read_typed_csv(spark, str(tmp_path), {"bmi": "double", "life": "double"})

    rejected_rows = [
        (reason, None, None)
        for reason in ("wrong_field_count", "wrong_field_count", "bad_quoting")
    ]
    assert typed_df.select("reason", "bmi", "life").collect() == [
        (None, 20.5, 70),
        *rejected_rows,
    ]
    assert typed_df.first().file.endswith("a.csv")
    with pytest.raises(
        SparkRuntimeException, match="wrong_field_count: B,2002,21,5,71.2"
    ):
        csv_scan(spark, str(tmp_path))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_scan(spark, str(tmp_path))


@pytest.mark.parametrize(
    "content",
    [
        'Country,Year\n"North\nLand",2001\n"A\r\n\r\n""B""",2002\n',
        "Country,Year,BMI\nA,2001,20.5\nB,2002\nC\n",
        'Item,Count\n5" disk,3\n"a"b"c,4\n "x,5\n',
        "Country,BMI\nA,NULL\nB,nan\nC,#N/A\nNone,20.5\n",
        "\n \t\na,a,,a.1,flag,mixed\r1,2,3,4,True,true\r\r5,6,7,8,FALSE,1",
    ],
    ids=[
        "line breaks",
        "short lines",
        "stray quotes",
        "markers",
        "names and truth values",
    ],
)
def test_csv_scan_matches_pandas(spark, tmp_path, content):
    (path := tmp_path / "a.csv").write_bytes(content.encode())
    assert to_row_dicts(csv_scan(spark, str(path))) == to_row_dicts(pd.read_csv(path))


def test_large_multiline_file_stays_partitioned_with_minimal_shuffle(spark, tmp_path):
    names = [
        f'Land {n},\n"upper"\r\n' + "1,2\n" * (900 if n == 77 else n % 4)
        for n in range(3000)
    ]
    pd.DataFrame({"id": range(3000), "name": names}).to_csv(
        path := tmp_path / "a.csv", index=False
    )
    with files_split_every(spark, 3000), watching(spark) as io_metrics:
        df = csv_scan(spark, str(path), "id int, name string")
        assert (
            sorted(df.collect()) == list(enumerate(names))
            and df.rdd.getNumPartitions() > 4
        )
    assert io_metrics.rows_shuffled < 600


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'a,b\n"x\ny",1\n'))
    assert csv_scan(spark, str(tmp_path)).collect() == [("x\ny", 1)]


def test_unclosed_quote_does_not_pull_rest_of_file_into_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tierfit.sources.csv_records.MAX_RECORD_BYTES", 500)
    (tmp_path / "a.csv").write_text('a,b\n1,2\n"3,4\n' + "5,6\n" * 500)
    with files_split_every(spark, 200):
        valid_row, rejected_row = (
            read_typed_csv(spark, str(tmp_path), {"a": "int"})
            .orderBy("row_no")
            .collect()
        )
    assert (valid_row.a, rejected_row.row_no, rejected_row.reason) == (
        1,
        2,
        "bad_quoting",
    ) and len(rejected_row.line) <= 200


def test_blank_file_raises_missing_header_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n \n")
    with pytest.raises(SchemaError, match="no header"):
        csv_scan(spark, str(tmp_path))


@pytest.mark.parametrize(
    "line_ends", ["\r", "\r\n\n", "\n\r\r"], ids=["CR", "mostly LF", "mostly CR"]
)
def test_large_files_stay_partitioned_with_any_line_ending(spark, tmp_path, line_ends):
    records = [
        "id,name",
        *(f'{n},"a\nb\r\nc\r"' if n % 50 == 0 else f"{n},plain" for n in range(900)),
    ]
    for file_no, line_end in enumerate(line_ends):
        (tmp_path / f"part {file_no}.csv").write_bytes(line_end.join(records).encode())
    with files_split_every(spark, 2000):
        actual = (
            read_files(spark, str(tmp_path))
            .records.withColumn("task", F.spark_partition_id())
            .toPandas()
        )

    assert actual.file.nunique() == len(line_ends)
    for _, file_records in actual.sort_values("row_no").groupby("file"):
        assert list(zip(file_records.row_no, file_records.record)) == list(
            enumerate(records)
        )
        assert file_records.task.value_counts().max() < 0.9 * len(records)


@pytest.mark.parametrize(
    "split_bytes", [1 << 20, 7], ids=["whole", "split within the headers"]
)
def test_union_by_name_matches_pandas_concat(spark, tmp_path, split_bytes):
    csv_with_leading_blanks = "\n" * 9 + 'x,new,id,"a\nb"\n0.5,text,3,NA\n'
    contents = [
        'id,"a\nb",x,x\n1,2,3,4\n2,5\n',
        csv_with_leading_blanks,
        "last,id\n",
        " \n",
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / f"{file_no}.csv").write_text(content)
    expected = pd.concat(
        pd.read_csv(tmp_path / f"{file_no}.csv").astype(object) for file_no in range(3)
    )

    with files_split_every(spark, split_bytes):
        df = csv_scan(spark, str(tmp_path), by_name=True)
        assert_same_rows(df, expected, "id")
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "int",
        "double",
        "int",
        "string",
        "string",
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_resolves_columns_per_file_and_rejects_invalid_headers(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tierfit.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    headers = [
        "Year,BMI,note",
        " bmi,other,YEAR",
        "year,note,note",
        "year,bmi,BMI",
        'year,bmi,"note',
    ]
    for file_no, header in enumerate(headers):
        (tmp_path / f"{file_no}.csv").write_text(f"{header}\n1,2,3\n")
    typed_df = read_typed_csv(
        spark, str(tmp_path), {"year": "int", "bmi": "double"}
    ).orderBy("file")

    rejected_rows = [
        (0, reason, None, None)
        for reason in ("missing_columns", "clashing_columns", "bad_quoting")
    ]
    assert typed_df.select("row_no", "reason", "year", "bmi").collect() == [
        (1, None, 1, 2),
        (1, None, 3, 1),
        *rejected_rows,
    ]


def test_rejects_records_with_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "name\nCôte\n".encode() + "Côte\n".encode("latin-1")
    )
    typed_df = read_typed_csv(spark, str(tmp_path), {"name": "string"}).select(
        "reason", "line", "name"
    )

    assert typed_df.collect() == [
        (None, "Côte", "Côte"),
        ("bad_encoding", "C\ufffdte", None),
    ]
    with pytest.raises(SparkRuntimeException, match="2: bad_encoding"):
        csv_scan(spark, str(tmp_path))


def test_infers_types_for_numeric_edge_cases(spark, tmp_path):
    dtypes = {
        "999999999": "int",
        "2147483647": "int",
        "2147483648": "bigint",
        "5.": "double",
        ".5": "double",
    }
    dtypes |= {
        "1e3": "double",
        "-0.5": "double",
        ".": "string",
        "1.2.3": "string",
        "1..2": "string",
        "1-2": "string",
    }
    (tmp_path / "a.csv").write_text(f"{','.join(dtypes)}\n" * 2)
    assert dict(csv_scan(spark, str(tmp_path)).dtypes) == dtypes
