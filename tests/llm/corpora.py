"""Small test corpora and related helpers. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "size",
    "bucket",
    "doc_no",
    "fingerprint",
    "lines",
    "removed",
    "length",
    "_lane",
    "a.b",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_text(1, rng.getrandbits(32))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, blank and very long texts, null, extreme and repeated ids, and exact and near duplicates."""
    base_text = generate_text(300, 1)
    long_text = generate_text(30_000, 2)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, "one Two"),
        (6, "ÉCOLE 🌱 é <|endoftext|> it's 12\x00"),
        (7, base_text),
        (7, base_text),
        (7, generate_text(40, 3)),
        (None, base_text),
        (None, generate_text(40, 4)),
        (None, None),
        (-(2**63), base_text.replace(" ", "  ")),
        (2**63 - 1, replace_random_words(base_text, 1, 5)),
        (8, long_text),
        (9, long_text),
        (10, long_text + " tail"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def find_connected_components(nodes: list, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component, using brute-force pairwise comparison."""
    labels = list(range(len(nodes)))
    for right in range(len(nodes)):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(nodes[left], nodes[right]):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
