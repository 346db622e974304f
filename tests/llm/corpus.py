"""Small test corpora with synthetic text generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = "ka lo mi ne su ta ri vo pe du ba shi ren mol tik".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id doc row row_key digest content salt size bucket chunk component kept label draw block total"
    " weight epoch n_tokens words at shingle vector node score found segment index start"
).split()


def prose(words: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition (doc_id, text, ...) DataFrame with ``CLASHING_COLUMNS`` added."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_clashing_columns(make_df(spark, schema, rows).repartition(3))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
