"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from dockledger.session import create_local_df

_SYLLABLES = "ka lo mi ne su ta ri vo é ün".split()
_VOCABULARY = [
    *_SYLLABLES,
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]),
]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "key row id node size count copies bucket draw data spans group score length offset position".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences from a synthetic vocabulary."""
    words = random.Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=num_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, a very long text and word, and duplicate rows and ids."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n", "b"),
        (None, generate_text(903, 40), "a"),
        (904, generate_text(904, 30_000), "b"),
        (905, "one", "c"),
        (906, generate_text(906, 90), "c"),
        (906, generate_text(906, 90), "c"),
        (907, generate_text(907, 25), None),
        (907, generate_text(908, 25), "a"),
        (-5, "ÀB 😀 x\x00y " + generate_text(909, 300).replace(" ", ""), "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_colliding_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, source string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    colliding_columns = {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    return df.withColumns(
        {
            **colliding_columns,
            "a.b": lit(None).cast("int"),
            "tags": create_map(lit("k"), lit(1)),
        }
    )


def get_component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. `edges` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
