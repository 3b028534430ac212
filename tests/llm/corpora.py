"""Small synthetic corpora for tests."""

import random

COLLIDING_COLUMNS = (
    "score",
    "spans",
    "overlap",
    "text_key",
    "sketch",
    "n_lines",
    "kept",
    "drawn",
    "bitmap",
    "node",
    "a.b",
)


def random_words(seed: int, num_words: int, prefix: str = "w") -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices("ghijklmn", k=3)) for _ in range(num_words)]


# Null, empty, blank and very long texts, a null id, a duplicate row, and two texts with the same id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "no id \N{GRINNING FACE} Ünï"),
    (9004, "told twice"),
    (9004, "told twice"),
    (9004, "told otherwise"),
    (9005, " ".join(random_words(-1, 30_000, "long"))),
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns whose names collide with output and intermediate columns."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", *[f"'x' AS `{c}`" for c in COLLIDING_COLUMNS]
    )


def make_labels_df(spark, rows, label_col: str):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")
