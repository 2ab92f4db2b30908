"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score label size spans term fingerprint component_id node shard slot group topic tokens "
    "sampled probability item_id terms payload refers_to content vector leaf rank turn count"
).split()

LONG_TEXT = " ".join(f"w{n % 5003}x" for n in range(120_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "İ ẞ\N{TAXI}\x00 東京。",
    "z" * 300_000,
    LONG_TEXT,
]


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def create_labels_df(spark, labels, label_type="int"):
    return table(spark, f"doc_id long, label {label_type}", enumerate(labels))


def with_conflicting_columns(df):
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("not ours")))


def make_edge_case_rows():
    """Return (doc_id, text) for `EDGE_CASE_TEXTS`, repeating row 4 with the same and a new id."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (-(2**62), "one")]


def create_edge_case_documents(spark):
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )


class TextGenerator:
    """Generates text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, seed, syllables="ka lo mi su te ra no vi du pe sha gor"):
        self.random = random.Random(seed)
        parts = syllables.split()
        self._words = [
            *parts,
            *(a + b + c for a in parts for b in parts for c in parts),
        ]
        self._weights = [1 / (3 + rank) ** 0.8 for rank in range(len(self._words))]

    def words(self, count):
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, min_words=30, max_words=90):
        return " ".join(self.words(self.random.randint(min_words, max_words)))
