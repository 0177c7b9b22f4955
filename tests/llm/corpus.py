"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "  two  spaces ,  and . stops \n\n\nend ",
    "don't; it's 3.14, e.g.,so\u00a0 \u2003\n x\u0085 y",
    "naïve café ß 字漢字 😀😀 é\u0301 \x00 nul \ufffd",
    "<|endoftext|> <s>x</s> <unk> <0x41> back\\slash ▁ marker ▁",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "count",
    "kept",
    "node",
    "kind",
    "value",
    "weight",
    "order",
    "pool",
    "sketch",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "Ro", "mi", "ñe", "sto", "la", "ber", "ou", "then", "ki"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5)))
        + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0]
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_document_table(rows) -> pa.Table:
    rows = list(rows)
    ids, texts = ([row[i] for row in rows] for i in range(2))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from `(doc_id, text)` rows, with extra columns to expose name collisions."""
    table = make_document_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null id."""
    duplicate = (900, generate_text(900, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        (899, generate_text(899, long_words)),
        duplicate,
        duplicate,
        (None, "no id"),
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_component_ids(rows: list[tuple], width: int) -> list[int | None]:
    """Return the lowest `doc_id` in each row's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    labeled_ids = [
        (doc_id, component)
        for (doc_id, _), component in zip(rows, components)
        if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_id, label in labeled_ids if label == component),
            default=None,
        )
        for component in components
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
        return connection.sql(statement).to_arrow_table()
