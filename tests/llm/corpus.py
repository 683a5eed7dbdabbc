"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ján mér".split()
_FUNCTION_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "It's   they'LL  we've\t\ttabs \n mixed\r\nends  ",
    "  leading and trailing     　 \u0085 spaces  \n",
    "separators\x1c \x1d\x1f \x00 \x0b\x0c here",
    "日本語のテキスト 한국어 Ελληνικά ÉCOLE İstanbul ǅ 🙂👩‍👩‍👧 é ½ ٣٤",
    "12345678901234567890 3.14 ### $$$ a|b <tag> &amp; 100% *",
    "before<|endoftext|> between  <|endoftext|>after",
    "a" * 700 + " " * 300 + "=" * 513 + " " + "ab" * 400,
    "same line\nsame line\n \n \nother line\nsame line",
]


def generate_prose(seed, n_words):
    """Generate multiline text from sentences of pseudowords. Different seeds share no phrases."""
    rng = random.Random(seed)
    words = []
    for position in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if position % 3 == 1 else word
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        words.append((word.capitalize() if position % 12 == 0 else word) + separator)
    return "".join(words).strip()


def table(spark, records, schema):
    struct_type = StructType.fromDDL(schema)
    columns = dict(
        zip(struct_type.names, zip(*records) if records else [()] * len(struct_type))
    )
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(struct_type)), struct_type
    ).repartition(3)


def create_documents_df(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    records = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return table(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that could break a transform: output name collisions, a map column and a dotted column name."""
    extra_columns = {name: lit("clash") for name in names} | {
        "a.b": lit(1),
        "tags": create_map(lit(1), lit(2)),
    }
    return df.withColumns(extra_columns)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def expected_components(nodes, edges):
    """Map each node to the lowest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def insert_words(text, words, seed=0):
    """Return ``text`` with ``words`` inserted at random positions."""
    rng, parts = random.Random(seed), text.split(" ")
    for word in words:
        parts.insert(rng.randrange(len(parts) + 1), word)
    return " ".join(parts)


def junk(seed):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(seed, 120).split()
    corrupted_texts = (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:30] * 4),
        " | ".join(words),
        " ".join(word for word in words[:3] for _ in range(40)),
    )
    return corrupted_texts[seed % 4]
