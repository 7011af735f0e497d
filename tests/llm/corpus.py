"""Synthetic test documents and helpers for building tables and DataFrames from them."""

import random
from importlib import resources

import duckdb
import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

_SYLLABLES = [
    "an",
    "ber",
    "co",
    "da",
    "el",
    "fin",
    "go",
    "ha",
    "ing",
    "ka",
    "lo",
    "mé",
    "nu",
    "or",
    "st",
    "th",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "it's  they're\n\n\n we'll   go \n",
    "École ÉCOLE école ß İ ǅ",
    "no break em　wide\u0085next \x1c\x00 ▁mark▁▁ x",
    "漢字だけの長い文章には空白がありません。" * 40,
    "😀👩‍👩‍👧 \U000e0fff � é",
    "a <|endoftext|> b  <|endoftext|><|endoftext|> <s> </s> <unk> <0x41>",
    "Привет мир, это длинный текст на другом языке. " * 30,
    " " * 77 + "x" * 3_000 + "\n" * 40 + "12345" * 50 + "!?" * 90,
    "a a a a\nb\n \n \nb\na a a a\r\n#*$%&|<>",
]

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = "text_hash kept score words lines label categories held_out distance row copy rate id size part".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text using one of three corruption patterns."""
    words = prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def make_docs_table(texts, ids=None, sources=None, langs=None) -> pa.Table:
    """Build an Arrow table of documents, with sequential IDs from 0 unless ``ids`` is given."""
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=SCHEMA)


def make_docs_df(spark, texts, **columns):
    """Build a DataFrame of documents that also includes all ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_docs_table(texts, **columns)).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def collect_by_doc_id(df) -> dict:
    """Collect a DataFrame's rows as dictionaries, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_duckdb_statement(name: str, **tables: pa.Table) -> dict:
    """Run one of the package's SQL files in DuckDB and return the rows keyed by ``doc_id``."""
    with duckdb.connect() as conn:
        for view, table in tables.items():
            conn.register(view, table)
        rows = conn.sql(
            (resources.files("crmweave.llm") / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
    return {row["doc_id"]: row for row in rows.to_pylist()}
