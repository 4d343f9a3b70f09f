"""Native Spark column expressions shared by the operators that avoid Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_list,
    lit,
    log2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits per character."""

    def compute_entropy(characters: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - try_divide(
                size(array_remove(characters, character)), size(characters)
            )
            return acc - _bind_once(probability, lambda p: p * log2(p))

        return aggregate(array_distinct(characters), lit(0.0), add_term)

    return _bind_once(split(text, ""), compute_entropy)


def merge_spans(
    spans_df: DataFrame, key: str, output_col: str, *aggregates: Column
) -> DataFrame:
    """Per ``key``, merge overlapping or adjacent spans into the array ``output_col`` and compute ``aggregates``."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("reach").isNull() | (col("start") > col("reach"))
    starts = sort_array(collect_list(when(is_new_span, col("start"))))
    ends = array_append(
        sort_array(collect_list(when(is_new_span, col("reach")))), F.max("end")
    )
    merged_spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return (
        spans_df.withColumn("reach", F.max("end").over(preceding_window))
        .groupBy(key)
        .agg(merged_spans.alias(output_col), *aggregates)
    )


def replace_spans(tokens: Column, spans: Column, replacement: str) -> Column:
    """Concatenate ``tokens``, substituting ``replacement`` for each of the sorted, non-overlapping ``spans``."""

    def join_tokens(bound_tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(bound_tokens))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: array_join(
                F.slice(bound_tokens, start + 1, end - start), ""
            ),
        )
        return array_join(segments, replacement)

    return _bind_once(tokens, join_tokens)


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), fn)[0]
