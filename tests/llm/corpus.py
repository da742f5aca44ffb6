"""Small test corpora. All of their text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import data_folder

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key kept ids length spans score node digest run bucket rank id_hash text_hash _added "
    "group layout host lot piece offset lang_pred fingerprint toxic vector"
).split()

EDGE_CASE_TEXT = strategies.text(
    strategies.sampled_from("aaest'' ..,,\n\t\r1<|>éß́  　\x85\x1c\x00Σİ語😀"),
    max_size=60,
)


def generate_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(1, 90)),
        (None, None),
        (5, generate_text(2, 90)),
        (5, generate_text(2, 90)),
        (6, generate_text(3, 90)),
        (6, generate_text(4, 90)),
        (7, generate_text(5, 60_000)),
        (8, "a" * 30_000),
        (-9, "Ünï çödé, it's 語😀 <|endoftext|>\x00."),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_documents(
    rows, num_partitions: int = 3, schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(make_df(schema, rows)).repartition(num_partitions)


def sample(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(f"{data_folder(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
