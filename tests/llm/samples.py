"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe

DOCS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """salt change copies count digest draw fingerprint kept key_0 label lot payload repeats
row_hash rule sample size slot source_key term to weight a.b""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_text(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    tokens = []
    while len(tokens) < words:
        sentence = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(8)
        ]
        tokens += [
            sentence[0].capitalize(),
            *sentence[1:4],
            f"{sentence[4]},",
            f"{sentence[5]}.",
        ]
    return " ".join(tokens[:words])


def documents(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each conflicting name."""
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
