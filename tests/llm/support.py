"""Small test corpora and reference tokenizers. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from ledgerloom.llm.vocabulary import SPLIT_PATTERN, read_ranks, resolve_vocabulary_path
from tests.support import make_df

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "node toxic score fingerprint fingerprints component component_id kept identity row count copies width point cell "
    "ids start length offset shard stretch curve_key doc_tokens spans sections key part _key_0 a.b"
).split()


def make_prose(
    num_words: int, seed: int = 0, syllables: str = "ba ke li mo nu ra se ti vo za"
) -> str:
    """Generate synthetic text in sentences of eight random words."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + "." * (i % 8 == 7)
        for i in range(num_words)
    )


EDGE_CASE_DOCS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, "the QUICK  brown fox\njumps over the lazy dog."),
    (3, None),
    (4, ""),
    (5, " \t\n\x0b\x0c\r "),
    (6, "one"),
    (7, "Größe ÉTÉ naïve 漢字かな 😀 J̌x ΟΔΟΣ"),
    (8, "first line\n\n\nfourth line  \r\n   last\n"),
    (9, "<|endoftext|> it's 12,345.6 \x00 \x1c!"),
    (10, make_prose(40_000)),
    (11, "x" * 30_000),
    (12, "la " * 50),
    (-7, make_prose(30, seed=1)),
    (2**62, make_prose(300, seed=2)),
    (None, "a text that has no id"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def document_rows(records: Iterable[tuple]) -> list[tuple]:
    """Expand (id, text) pairs into full document rows with a null language."""
    return [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in records
    ]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, TABLES["documents"], document_rows(records)).repartition(3)
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        row_dicts = [
            dict(zip(schema.names, record, strict=True))
            for record in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def sample_rows(folder: Path, table: str) -> list[tuple]:
    """Read a sample table's rows, selecting the columns declared in `TABLES`."""
    column_names = [column.split()[0] for column in TABLES[table].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            folder / f"{table}.parquet", columns=column_names
        ).to_pylist()
    ]


def word_ids(text: str | None) -> list[int]:
    return _word_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def byte_encoding() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return components


@cache
def _word_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer
