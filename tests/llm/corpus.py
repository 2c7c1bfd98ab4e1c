"""Small test corpora. All texts, pages and toxic words are synthetic."""

import math
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Column names that collide with those the operators create, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block component_id content copies digest host ids kept key length n_words node offset payload root row rule "
    "scope score terms toxic quality a.b"
).split()

TOXIC_WORDS = ("blorf", "snarg", "gribbler", "gribblers", "zonk")
_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "té", "ra", "vi")
_WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", *_SYLLABLES)
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, twelve per line."""
    words = rng.choices(_WORDS, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def generate_toxic_text(rng: random.Random, n_words: int) -> str:
    """Return the output of ``generate_text`` with three toxic words appended."""
    return f"{generate_text(rng, n_words)} {' '.join(rng.choices(TOXIC_WORDS, k=3))}"


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase A-Z only, then apply ``split_words``."""
    return split_words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "  leading, inner   and trailing  ",
    "line\r\nline\n\nline\n \nline\n",
    "It's 12,345 o'clock; THEY'LL pay $6.70!!! <b>&amp;</b> #1|2",
    "ÉTÉ İstanbul ΟΔΟΣ straße cafe\N{COMBINING ACUTE ACCENT} \N{LATIN SMALL LIGATURE FI}n",
    "no\xa0break\N{EM SPACE}em\x85next\x1cseparator\x00null \N{LOWER ONE EIGHTH BLOCK}mark",
    "日本語のテキスト 😍😍 עברית \U000e0fff",
    "a<|endoftext|>b <|startoftext|>  <|endoftext|> <|ENDOFTEXT|> <s></s> <unk> </w>",
    "a" * 5001,
    "x" + " " * 70 + "y" + "\n" * 5 + " z",
    "again " * 3000,
    generate_text(random.Random(1), 30_000),
]
# Every edge-case text, followed by a duplicate row, a duplicate ID, a duplicate text and rows with a null ID.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (8, EDGE_CASE_TEXTS[8]),
    (5, "other"),
    (-1, "one"),
    (None, "one"),
    (None, "no id"),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables mixing edge cases with labelled clean, toxic and spam documents. About a third share one text."""
    rng = random.Random(2)
    clean = [(100 + n, generate_text(rng, 60)) for n in range(60)]
    toxic = [(200 + n, generate_toxic_text(rng, 60)) for n in range(40)]
    spam = [(300 + n, generate_text(rng, 60).replace(" ", "$$$ ")) for n in range(30)]
    duplicates = [(400 + n, clean[0][1]) for n in range(70)]
    labels = [
        (doc_id, int(doc_id < 300), int(200 <= doc_id < 300))
        for doc_id, _ in clean + toxic + spam
    ]
    article = "<nav>Menu</nav><article><p>Body &amp; soul</p></article>"
    return {
        "documents": [
            *EDGE_CASE_DOCUMENTS,
            *clean,
            *toxic,
            *spam,
            *duplicates,
            clean[1],
            (None, generate_text(rng, 60)),
        ],
        "labels": [
            *labels,
            labels[0],
            (101, 0, 1),
            (102, None, None),
            (103, 7, 7),
            (None, 0, 1),
            (999, 0, 1),
        ],
        "pages": [
            *((n, f"https://example.org/{n}", article) for n in (5, 3, 3, 4, None)),
            *(
                (10 + n, "not a url\r\nWARC-Type: x", text)
                for n, text in enumerate(EDGE_CASE_TEXTS)
            ),
            (None, None, "WARC/1.1\r\n\r\nonly\r\n\r\n"),
        ],
        "embeddings": [
            *((n, [1.0, 0.0], 1) for n in (7, 6, 6, None)),
            *(
                (10 + n, vector, 1)
                for n, vector in enumerate(
                    [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan]] * 2
                )
            ),
            *(
                (20 + n, vector, 1)
                for n, vector in enumerate(
                    [[math.inf, 1.0], [2.0, 0.1], [1.0, 0.0, 0.0]]
                )
            ),
            *((30 + n, [1.0, 0.0], label) for n, label in enumerate([None, None, 2])),
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` with ``CONFLICTING_COLUMNS`` added. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            if column not in schema.names:
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows as tuples, selecting only the columns declared in ``SCHEMAS``."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=columns)
            .to_pydict()
            .values()
        )
    )
