"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.llm.tables import DOCUMENTS_SCHEMA

SYLLABLES = {
    "en": "th er on an ing ed st ly wh ble sh ou".split(),
    "de": "sch ung keit ü ä ver ein pf tz lich ß ge".split(),
    "ru": "жа ко ни ст ов ые щи пр ый да ле му".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "a b c a b c a b",
    "no\xa0break here \x00 \x1c \x85 \U0001f600\U0001f600 İstanbul ÀB",
    "same\nsame\n\n\nsame\r\n \n \nsame ",
    "x" * 30_000,
    " " * 30_000 + "end",
    "#1 *$% & a|b <p> 100%",
]


def generate_prose(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences in `lang` with a few frequent words and many rare ones."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        starts_sentence = not parts or parts[-1][-2] == "."
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).strip()


def generate_low_quality_text(seed: int, lang: str = "en") -> str:
    """Generate text that is symbol-heavy, all caps or list-like, depending on the seed."""
    words = generate_prose(seed, 150, lang).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single source and language, and ids starting at 0."""
    rows = [
        (doc_id, text, "en", "src0", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def add_edge_cases(docs: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Add a duplicate of the row with id 0, an all-null row, and columns with conflicting names."""
    duplicate_row = docs.where(f"{docs.columns[0]} = 0")
    null_row = duplicate_row.selectExpr(
        *(f"cast(NULL AS {dtype})" for _, dtype in docs.dtypes)
    )
    extra_columns = (f"'clash' AS `{name}`" for name in conflicting_columns)
    return docs.union(duplicate_row).union(null_row).selectExpr("*", *extra_columns)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
