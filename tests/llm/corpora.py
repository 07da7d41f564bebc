"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "skar vind hol fjel trom ny bek sund".split(),
    "south": "ma lu ci pa ro ze lla no".split(),
    "east": "жи ва ро ди мо сть на ку".split(),
    "west": "ough wy th ae llan gw ry dd".split(),
}

CONFLICTING_COLUMN_NAMES = (
    "key row kept digest spans score length offset class node other rejected first cut template is_query _word _bits"
).split()


def generate_words(seed: int, num_words: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 120, language: str = "north") -> str:
    return " ".join(generate_words(seed, num_words, language))


def create_df(spark, rows, **dtypes: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    columns = list(zip(*rows)) or [[] for _ in dtypes]
    table = pa.table(
        [pa.array(values, dtype) for values, dtype in zip(columns, dtypes.values())],
        list(dtypes),
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def documents(spark, rows) -> DataFrame:
    return create_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def create_pages_df(spark, rows) -> DataFrame:
    return create_df(
        spark, list(rows), page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def preserves_columns(result_df: DataFrame, input_df: DataFrame) -> bool:
    extra_values = result_df.select(*CONFLICTING_COLUMN_NAMES).distinct().collect()
    return result_df.dtypes == input_df.dtypes and all(
        set(row) == {"extra"} for row in extra_values
    )
