"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ter", "on", "sha", "ve", "ul", "ré", "ñi", "an", "tion"]

# Edge-case inputs for the text operators.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "\n\nA  b\u00a0c\u2581d \n",
    "É é İ ß 😀 漢字 \x00 end",
    "x" * 70_000,
    "again and " * 3000,
    "same line\nsame line\n \n \nsame line\r\n",
]


def words(rng, num_words):
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words=60):
    return " ".join(words(random.Random(seed), num_words))


def table(spark, schema, rows):
    """Build a DataFrame through Arrow, which needs no Python worker. `schema` maps column names to Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def make_documents(spark, texts, ids=None, sources=None):
    """Build a `documents` DataFrame from `texts`. Ids default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    schema = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    sources = sources or ["a"] * len(texts)
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return table(spark, schema, rows)


def collect_sorted_by_id(df):
    """Collect rows sorted by their first column."""
    return sorted(df.collect(), key=lambda row: row[0])
