"""Helpers for building small test corpora. All texts, hosts and vectors are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.frames import BROADCAST_BYTES_CONF
from tests.builders import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

NO_BROADCASTS = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "block",
    "node",
    "count",
    "rank",
    "identity",
    "part",
    "_salt",
    "doc",
    "a.b",
    "odd `name`",
]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly wh".split(),
    "de": "en er ch sch ung ein keit ver ge ü ä ß tz pf".split(),
    "fr": "ou é è eau ai ment que tre oi eux ç elle ier".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, word_count: int, lang: str = "en") -> str:
    return " ".join(generate_words(rng, word_count, lang))


def table(schema: str, records) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing columns with nulls."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return make_dataframe(
        schema, [dict(zip(column_names, record)) for record in records]
    )


def documents(records) -> DataFrame:
    return table(DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def preserves_conflicting_columns(records: list[dict]) -> bool:
    return all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


def sql_rows(sql: str, export_dir: str, table_name: str) -> list[tuple]:
    path = Path(export_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
        return sorted(connection.execute(sql).fetchall())
