"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "kept",
    "score",
    "spans",
    "text_hash",
    "found",
    "block",
    "partition",
    "content",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé \U0001f31e x\x00y",
    "a\n\na\r\na",
    "12 34",
]

_SYLLABLES = {
    "en": "th er an ing ou ed st ly wh tion".split(),
    "de": "sch ein ung keit ü ö ge pf tz ach".split(),
    "es": "ción ñ que os ado í ll rr ez ja".split(),
}


def generate_text(n_words, seed, lang="en"):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").encode().lower().decode())


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(text, n_edits, rng, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *rng.choices(alphabet, k=2)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def documents(texts, **columns):
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def table(spark, rows, schema=DOCUMENTS):
    """Create a multi-partition DataFrame with extra columns to test for column name collisions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def write_corpus(output_dir, documents=(), embeddings=(), pages=()):
    tables = {
        "documents": (documents, DOCUMENTS),
        "embeddings": (embeddings, EMBEDDINGS),
        "pages": (pages, PAGES),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
