"""Small test corpora and assertions shared by the operator tests. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, make_df

DOCUMENT_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGE_DDL = "page_id bigint, url string, html string"
# Column names that the operators use internally, and names that need quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "doc",
        "key",
        "count",
        "words",
        "lines",
        "marks",
        "part",
        "keeper",
        "deleted",
        "fingerprint",
        "lane",
        "site",
    ),
    *(
        "symbols",
        "group_0",
        "_carried_0",
        "_carried_7",
        "_lookup_doc",
        "a.b",
        "tick`mark",
        "with space",
    ),
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` pseudowords, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀB İ \N{KELVIN SIGN} straße\N{NO-BREAK SPACE}x\N{LINE SEPARATOR}y \N{GRINNING FACE} 漢字\x00\x1c\x85 end",
    "a\r\na\na\r\n\n\n \nb\n",
    "#*$%&|<> @ " * 5,
    "again " * 40,
    "x" * 100_000,
    "\n".join(generate_text(seed, 60) for seed in range(1000, 1500)),
)


def make_document_rows(rows):
    """Build full document rows from (id, text) or (id, text, lang, source) tuples."""
    return [
        (
            doc_id,
            text,
            *(metadata or ("en", "web")),
            None if text is None else len(text),
        )
        for doc_id, text, *metadata in rows
    ]


def documents(spark, rows):
    return make_df(spark, DOCUMENT_DDL, make_document_rows(rows))


def write_table(output_dir, name, ddl, rows):
    pq.write_table(make_arrow_table(ddl, rows), Path(output_dir, f"{name}.parquet"))
    return str(output_dir)


def write_documents(output_dir, texts):
    return write_table(
        output_dir, "documents", DOCUMENT_DDL, make_document_rows(enumerate(texts))
    )


def with_colliding_columns(df, *extra_names):
    """Add a literal column for each of ``COLLIDING_COLUMN_NAMES`` and ``extra_names``, with its name as the value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)),
    )


def assert_colliding_columns_preserved(rows, *extra_names):
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in (*COLLIDING_COLUMN_NAMES, *extra_names)
    )
