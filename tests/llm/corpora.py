"""Small test corpora. All words, texts and languages are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk ul ven dra ost hjo rik bla mør".split(),
    "south": "za pi que llo ña tu ce bi gó".split(),
    "east": "ко ми шу та ры но зе ва".split(),
}
# Names that collide with the operators' temporary columns (including case variants) or that need quoting.
CONFLICTING_COLUMNS = (
    "_found",
    "_Fields",
    "_salt",
    "_draw",
    "_SLICE",
    "_amount",
    "_start",
    "_lane",
    "_size",
    "_offset",
    "_copy",
)
CONFLICTING_COLUMNS += (
    "node",
    "root",
    "cell",
    "runs",
    "text_hash",
    "size",
    "rank",
    "label",
    "count",
    "key",
    "a.b",
    "c`d",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !",
    "one",
    "Two words",
    "ÉCOLE İ ǅ x y \x1c\x85 😀 a\x00b",
)


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="north", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def create_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df, *extra_names):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name.replace('`', '``')}`"
            for name in (*CONFLICTING_COLUMNS, *extra_names)
        ),
    )


def extra_columns_preserved(rows):
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def edge_case_documents():
    """Return regular documents plus duplicates, shared passages, nulls, blank and very large texts, and extreme ids."""
    langs = list(SYLLABLES)
    passage = generate_text("passage", 70)
    rows = [
        make_document(
            n, generate_text(n, 60 + 7 * n, langs[n % 3]), langs[n % 3], f"site{n % 4}"
        )
        for n in range(45)
    ]
    rows += [make_document(100 + n, rows[3]["text"]) for n in range(25)]
    rows += [
        make_document(
            200 + n,
            f"{generate_text(200 + n, n)}\n{passage}\t {generate_text(300 + n, 3 * n)}",
        )
        for n in range(20)
    ]
    rows += [
        make_document(300, rows[42]["text"].upper() + " end"),
        make_document(301, rows[39]["text"].replace(" ", "\r\n")),
    ]
    rows += [
        make_document(400 + n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        make_document(
            500 + n, "echo " * (45 + 20 * n) + "\nsame line\n\n \nsame line\nsame line "
        )
        for n in range(3)
    ]
    rows += [
        make_document(-(2**62), generate_text("huge", 120_000) + " " + rows[6]["text"]),
        make_document(2**62, "x" * 700_000),
    ]
    return rows
