"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hardwood.schemas import Schema
from tests.support import create_dataframe

DOCUMENTS_SCHEMA = Schema.of("doc_id bigint, text string, lang string, source string")
EMBEDDINGS_SCHEMA = Schema.of("vec_id bigint, embedding array<float>, label int")
LABELS_SCHEMA = Schema.of("doc_id bigint, toxic int")

SYLLABLES = {
    "aa": "ka ro mi tu ne sa lo vi pe da gu fo".split(),
    "bb": "sch ung ei ber keit ach tz ö lich ver".split(),
    "cc": "при вет ко ма ли ну ст да же ро".split(),
}

# Names that collide with the operators' output or intermediate columns, and some that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "SIZE",
        "copies",
        "rejected",
        "removed_lines",
        "removed_bytes",
        "segmentations",
    ),
    *(
        "doc_order",
        "node",
        "at",
        "count",
        "rank",
        "row",
        "_spare_0",
        "_SPARE_1",
        "a.b",
        "x`y",
    ),
]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def table(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with conflicting columns, padding short rows with nulls."""
    df = create_dataframe(spark, schema, [dict(zip(schema.names, row)) for row in rows])
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
