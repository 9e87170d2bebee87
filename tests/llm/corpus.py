"""Small corpora for the tests. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names that the operators use for temporary or output columns, and one that needs quoting.
CLASHING_NAMES = (
    "_work0 bad block bucket id ids kept key label lines matches n_words row_count Score shard "
    "shared size vector verdict version weight a.b"
).split()


def prose(seed: int, words: int = 60) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(400)}" for _ in range(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  words ",
    "ÄÖ naïve 東京\N{NO-BREAK SPACE}x \N{GRINNING FACE}\x00 \x1c\x85 <s> #1 & 50%",
    "\N{LOWER ONE EIGHTH BLOCK}a\N{LOWER ONE EIGHTH BLOCK} b" + " " * 37 + "c\r\n",
    "same line\n\nsame line\n \n \nsame line \nsame line",
    "la " * 40,
    "x" * 70_000,
    prose(0, 60_000),
]


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the four corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
