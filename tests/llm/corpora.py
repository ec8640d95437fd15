"""Small test corpora. All words, insults and benchmark items are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "lines",
    "dropped",
    "spans",
    "cut",
    "guess",
    "first",
    "rows",
    "position",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def generate_prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka ro mu ne sha te vo di pu gé",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1])] = generate_prose(
            rng, rng.choice([0, 1, 1])
        ).split()
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Generate documents with exact and near duplicates, shared lines and passages, and edge-case rows."""
    rng = random.Random(5)
    passage = generate_prose(rng, 110)
    base = generate_prose(rng, 150)
    texts = [generate_prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [
        f"{generate_prose(rng, n)}\n{passage}\n{generate_prose(rng, 30)}"
        for n in range(25)
    ]
    texts += [
        f"{generate_prose(rng, 20)}\n{variant}\r\n\n "
        for variant in ["Sign UP", " sign up\t", "SIGN UP"] * 4
    ]
    texts += [
        f"{variant}\nnine\nnine\n{generate_prose(rng, 9)}"
        for variant in ["Élan"] * 5 + ["élan"] * 4
    ] + ["élan"]
    texts += (
        [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(40)]
        + texts[:5]
        + [texts[7]] * 30
    )
    texts += [
        None,
        None,
        "",
        "",
        " ",
        "\n\n",
        "a",
        "A\x0b",
        "a b",
        "a\u00a0b",
        "\x00",
        "😀 中文",
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        "ab" * 900,
        "z" * 70_000,
        f"{generate_prose(rng, 12_000)} {texts[9]} {passage}",
        texts[3].replace(" ", " \t"),
    ]
    ids = rng.sample(range(-50, 10_000), len(texts))
    rows = list(zip(ids, texts))
    id_edge_cases = [
        (None, texts[11]),
        (None, generate_prose(rng, 50)),
        (None, None),
        (ids[12], generate_prose(rng, 80)),
    ]
    return (
        rows
        + id_edge_cases
        + [(2**63 - 1, "b"), rows[13], rows[13], rows[41], (ids[14], ""), (ids[14], "")]
    )


def to_dataframe(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def to_arrow_table(rows: Iterable[Document]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def add_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal or output columns, each holding its own name as a literal."""
    return docs_df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def check_and_drop_conflicting_columns(result_df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns passed through unchanged, and return the rows without them."""
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [
        tuple(
            row[name] for name in result_df.columns if name not in CONFLICTING_COLUMNS
        )
        for row in rows
    ]


def write_documents(
    corpus_dir: Path, rows: list[Document], file_stem: str = "part"
) -> str:
    """Add a Parquet file to the ``documents`` table in ``corpus_dir``."""
    Path(corpus_dir, "documents.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows),
        Path(corpus_dir, "documents.parquet", f"{file_stem}.parquet"),
    )
    return str(corpus_dir)
