"""Small synthetic corpora covering the edge cases that the operators must handle."""

import random
import re

import pyarrow as pa

from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "document",
        "lane",
        "size",
        "score",
        "fingerprint",
        "findings",
        "component_id",
    ),
    *(
        "uniform",
        "copies",
        "n",
        "start",
        "spans",
        "anchors",
        "new_text",
        "weight",
        "part",
        "a.b",
    ),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, n_words):
    """Generate text from random synthetic words, a few of which occur frequently."""
    syllables = ["ba", "de", "fü", "go", "ké", "lu", "mi", "no", "pa", "ri", "su", "ve"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows(n_long_words=60_000):
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    first_text = random_text(rng, 120)
    second_text = random_text(rng, 80)
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r", "web"),
        (903, "One", ""),
        (
            904,
            "\ufeffÄ\u00a0b \U0001f642\x00 e\u0301 \x1c İ <|endoftext|> it's 12. ΟΣ.",
            "Ünï",
        ),
        (905, first_text, "web"),
        (905, first_text, "web"),
        (905, second_text, "books"),
        (None, second_text, None),
        (None, None, None),
        (-3, first_text.upper(), "books"),
        (2**62, random_text(rng, n_long_words), "web"),
        (906, "x" * 100_000, "web"),
    ]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text, source) rows, adding clashing columns."""
    types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_clashing_columns(spark.createDataFrame(table, SCHEMA).repartition(3))


def assert_runs_no_python(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def connected_components(nodes, are_linked):
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            c for c in components if any(are_linked(node, other) for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: c for c in components for node in c}
