"""Small test corpora. All words, insults and addresses in them are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "source",
    "row",
    "id",
    "segment",
    "text_hash",
    "n_words",
    "size",
    "score",
    "ids",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vel", "or", "é", "ßu", "an", "dri")
_STOP_WORDS = ("the", "of", "and", "to", "in")


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int, line_words: int = 15) -> str:
    tokens = words(rng, n_words)
    lines = (
        tokens[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return " ".join(tokens)


def make_edge_case_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate duplicates, near-duplicates, shared passages and null, empty and very long rows."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(30, 250)) for _ in range(25)]
    passage = generate_text(rng, 90)
    frequent_text = generate_text(rng, 120)
    texts = [
        *originals,
        *rng.choices(originals, k=8),
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(1, 6))
            for _ in range(25)
        ),
        *(
            f"{generate_text(rng, rng.randint(1, 60))}\n{passage}\n{generate_text(rng, 20)}"
            for _ in range(12)
        ),
        *[frequent_text] * 20,
        *(apply_random_edits(rng, frequent_text, rng.randint(1, 4)) for _ in range(30)),
        originals[0].upper(),
        originals[1].replace(" ", " \t ").replace("\n", "\r\n\n"),
        f"{passage}\n{passage}",
        generate_text(rng, 30_000),
        *("echo " * count for count in (300, 60, 120)),
        "z" * 1500,
        "\n".join(["again and again"] * 9),
        *[
            "one",
            "ONE",
            "one two",
            "two one",
            "nul\x00byte   😀 漢字",
            " \n\t",
            "",
            "",
            None,
            None,
        ],
    ]
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        *rows[:2],
        (ids[2], originals[3]),
        (ids[4], generate_text(rng, 70)),
        (None, originals[5]),
        (None, generate_text(rng, 70)),
        (None, None),
    ]


def create_df(
    spark: SparkSession, rows: list, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def create_df_with_conflicting_columns(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame with each of ``CONFLICTING_COLUMNS`` set to its own name."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
