"""Small synthetic corpora and edge-case rows that every document operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "block count end findings id ids key kind lang_pred n_words pos score shard spans start words".split()


def generate_text(seed, count):
    """Generate ``count`` random words, giving a distinct sequence for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnoprstuvwz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "x"),
    (
        904,
        "Ünïcödé 日本語 text   with 🙂 and \x00 and ▁ marks <|endoftext|> <s>  \n\n end ",
    ),
    (905, " ".join(generate_text("long", 60_000))),
    (906, "z" * 30_000),
    (907, " ".join(generate_text("twice", 30))),
    (907, " ".join(generate_text("twice", 30))),
    (908, " ".join(generate_text("one id", 30))),
    (908, " ".join(generate_text("two texts", 30))),
    (None, " ".join(generate_text("no id", 30))),
    (None, None),
    (-5, "A negative id."),
]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns that must not affect operators."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "source"], lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sorted_rows(rows):
    """Return the rows of an iterable or DataFrame as tuples, in a deterministic order based on their values."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(nodes, edges):
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
