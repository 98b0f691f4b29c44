"""Small test corpora. All texts and IDs are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "a b block bucket carried chunk component counts document fingerprint first found group hash"
    " kept leader length line lines n_words offset part piece place point row score shard size"
    " slot start text_hash threshold toxic words _block _salt odd.name"
).split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wi xo yu zß".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return dict(zip(SCHEMA.names, (doc_id, text, lang, source, n_chars)))


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and very long texts, ties, and duplicates.

    Duplicates include both repeated IDs and identical rows.
    """
    duplicate_doc = document(9001, generate_text("twice", 60))
    return [
        dict.fromkeys(SCHEMA.names),
        document(None, generate_text("nameless", 50)),
        document(-(2**63), None, None, None),
        document(2**63 - 1, ""),
        document(9000, " \t\n\v\f\r\n"),
        duplicate_doc,
        duplicate_doc,
        document(9001, generate_text("same id", 45), "de", None),
        document(9002, duplicate_doc["text"], None, "mirror"),
        document(9003, "\n".join(generate_text(line, 1000) for line in range(130))),
        document(9004, "x" * 5000),
        document(9005, "Ünï CODE  \u0085 🙂\x00 漢字　 \x1f  it's <|endoftext|> \n\n"),
        document(9006, "Two  Words"),
    ]


def make_dataframe(
    spark: SparkSession, rows: list[dict], clashing: bool = True
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
