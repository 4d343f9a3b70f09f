"""Incremental maintenance of the customer dimension from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.customers import customer_type, display_label
from tallystar.operators.frames import union_all
from tallystar.operators.joins import lookup
from tallystar.plans.lines import valid_lines
from tallystar.streaming.runtime import (
    LARGE_STATE_CONF,
    await_queries,
    replay_extract,
    start,
)
from tallystar.streaming.upserts import UpsertTable
from tallystar.workspace import checkpoint, new_scratch_dir, scratch_scope, stage

# The table holds one entry per customer and one per name, updated atomically. A name entry stores the number of
# customers with that name (``holders``) and the XOR of their keys (``folded_keys``), which is the key itself when
# there is only one.
_SCHEMA = (
    "entry string, customer_key bigint, first_record_no bigint, customer_code string, customer_name string,"
    " customer_type string, customer_label string, order_lines bigint, holders bigint, folded_keys bigint"
)
_CUSTOMER_ENTRY = "concat('customer ', customer_key) AS entry"
_NAME_ENTRY = "concat('name ', customer_name) AS entry"


def read_customers(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored customer dimension."""
    return _select_customers(_get_customer_table(spark, location).read())


def start_customer_upsert(
    sales: DataFrame, location: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each micro-batch's customers and relabel those whose name became shared or unique.

    The state holds each customer's earliest order line so far, which a late-arriving line can still replace.
    """
    spark = sales.sparkSession
    table = _get_customer_table(spark, location)
    customers = (
        valid_lines(sales)
        .groupBy("customer_key")
        .agg(
            expr(
                "min(struct(record_no AS first_record_no, customer_code, customer_name)) AS earliest"
            ),
            count("*").alias("order_lines"),
        )
        .select("customer_key", "earliest.*", "order_lines")
        .withColumn("customer_type", customer_type())
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark) as scratch_dir:
            # Read back through the caller's session, because AQE is disabled in a stateful query's session.
            batch_df.write.parquet(f"{scratch_dir}/changed")
            table.upsert(
                _build_upsert_entries(
                    spark.read.schema(batch_df.schema).parquet(
                        f"{scratch_dir}/changed"
                    ),
                    table,
                )
            )

    writer = customers.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return [
        start(
            spark,
            writer,
            f"{location}/checkpoints/customers",
            interval,
            LARGE_STATE_CONF,
        )
    ]


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the sales extract into a labelled customer table and return that table."""
    location = location or new_scratch_dir(spark, "stream")
    await_queries(
        *start_customer_upsert(replay_extract(spark, data_dir, location), location)
    )
    return read_customers(spark, location).drop("customer_name")


def _get_customer_table(spark: SparkSession, location: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{location}/customers",
        _SCHEMA,
        ["entry"],
        spark.sparkContext.defaultParallelism,
    )


def _select_customers(entries: DataFrame) -> DataFrame:
    return entries.filter("startswith(entry, 'customer ')").drop(
        "entry", "holders", "folded_keys"
    )


def _build_upsert_entries(updates: DataFrame, table: UpsertTable) -> DataFrame:
    """Build the entries for updated customers, their names, and other customers whose name became shared or unique."""
    stored_customers = table.read(updates.selectExpr(_CUSTOMER_ENTRY))
    name_deltas = union_all(
        df.selectExpr(
            _NAME_ENTRY, f"{delta}L AS holders", "customer_key AS folded_keys"
        )
        for df, delta in ((updates, 1), (stored_customers, -1))
    ).dropna()
    stored_names = table.read(name_deltas.select("entry").distinct()).selectExpr(
        *name_deltas.columns, "holders AS holders_before", "folded_keys AS keys_before"
    )
    name_entries = (
        union_all([name_deltas, stored_names])
        .groupBy("entry")
        .agg(
            F.sum("holders").alias("holders"),
            bit_xor("folded_keys").alias("folded_keys"),
            expr(
                """CASE WHEN sum(holders_before) = 1 AND sum(holders) > 1 THEN max(keys_before)
                    WHEN sum(holders_before) > 1 AND sum(holders) = 1 THEN bit_xor(folded_keys) END AS affected"""
            ),
        )
    )
    name_entries = stage(name_entries, "names")
    relabel_keys = (
        name_entries.selectExpr("affected AS customer_key")
        .dropna()
        .join(updates, "customer_key", "left_anti")
    )
    customers = union_all(
        [
            updates,
            _select_customers(table.read(relabel_keys.selectExpr(_CUSTOMER_ENTRY))),
        ]
    )
    with_name_counts = lookup(
        customers.selectExpr("*", _NAME_ENTRY),
        name_entries.select("entry", "holders"),
        ["entry"],
        stored=True,
    )
    label = display_label(
        "customer_name", "customer_code", "customer_type", "holders > 1"
    )
    customer_entries = with_name_counts.withColumn("customer_label", label).selectExpr(
        _CUSTOMER_ENTRY, *customers.columns
    )
    return checkpoint(union_all([customer_entries, name_entries.drop("affected")]))
