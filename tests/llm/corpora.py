"""Small synthetic test corpora and helpers for collecting results."""

import random

from tillhouse.session import create_local_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Names that could collide with an operator's internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "row",
        "rank",
        "count",
        "digest",
        "salt",
        "node",
        "length",
        "kept",
    ),
    *(
        "spans",
        "score",
        "label",
        "shard",
        "slot",
        "place",
        "_block",
        "_cut",
        "offset",
        "a.b",
    ),
)


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits=1):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blanks, very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, random_text(4, 60)),
        (4, random_text(4, 60)),
        (5, random_text(4, 60)),
        (6, random_text(6, 40)),
        (6, random_text(66, 40)),
        (None, random_text(7, 40)),
        (None, random_text(6, 40)),
        (None, None),
        (-8, "Ünï\u00a0çödé 😀 İstanbul \x00 \x1c end"),
        (9, random_text(9, 120_000)),
        (10, "x" * 300_000),
        (2**63 - 1, "one"),
    ]


def documents(spark, rows, num_partitions=3):
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def make_df_with_conflicting_columns(spark, rows, schema=DOCUMENT_SCHEMA):
    extra_schema = dict.fromkeys(CONFLICTING_COLUMNS, "string")
    return create_local_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema | extra_schema
    ).repartition(3)


def listed(df, *columns):
    """Collect rows as tuples in ``sort_rows`` order, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def by_id(doc_id):
    return (doc_id is None, doc_id or 0)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
