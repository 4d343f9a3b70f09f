"""Apply the load's validation rules per file so one invalid delivery does not block the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from tallystar.deliveries.reading import read_deliveries
from tallystar.operators.cleaning import trim_text
from tallystar.operators.joins import lookup
from tallystar.plans.lines import line_error_conditions, valid_lines
from tallystar.sources.extracts import SALES_FIELDS
from tallystar.sources.json_arrays import read_entries, select_records
from tallystar.sources.releases import Releases, write_table, write_tables
from tallystar.workspace import new_scratch_dir, scratch_scope, stage

# In priority order: a file is rejected for the first reason that applies to any record, and accepted if none does.
REJECTION_REASONS = (
    "unreadable",
    "day_first",
    "bad_date",
    "missing_value",
    "not_positive",
    "two_continents",
    "shared_code",
)

# Cross-record checks for functional dependency violations: one key maps to multiple values of another column.
_CONFLICTS = {
    "two_continents": ("country_region", "continent"),
    "shared_code": ("customer_code", "customer_key"),
}


def validate_files(entries: DataFrame) -> DataFrame:
    """Return each file's record count (``records``) and validation result (``verdict``)."""
    trimmed = trim_text(
        entries, [field.column for field in SALES_FIELDS if field.data_type == "string"]
    )
    is_record = col("record_pos").isNotNull()
    file_checks = trimmed.groupBy(
        "file_id", "file_name", expr("NOT readable AS unreadable")
    ).agg(
        count("record_pos").alias("records"),
        *(
            bool_or(is_record & condition).alias(reason)
            for reason, condition in line_error_conditions().items()
        ),
    )
    for reason, (key, dependent_col) in _CONFLICTS.items():
        conflicts = trimmed.groupBy("file_id", key).agg(
            (F.min(dependent_col) != F.max(dependent_col)).alias(reason)
        )
        file_checks = file_checks.join(
            conflicts.filter(reason).drop(key).distinct(), "file_id", "left"
        )
    status = coalesce(
        *(when(col(reason), reason) for reason in REJECTION_REASONS), lit("accepted")
    )
    return file_checks.select(
        "file_id",
        "file_name",
        expr("IF(unreadable, NULL, records) AS records"),
        status.alias("verdict"),
    )


def validate_deliveries(deliveries: DataFrame, location: str) -> dict[str, DataFrame]:
    """Validate deliveries and publish ``verdicts``, cleaned ``accepted_lines`` and complete ``quarantined_files``."""
    spark = deliveries.sparkSession
    with scratch_scope(spark), Releases(spark, location).publish() as release_dir:
        files = deliveries.select("file_id", "file_name", "json_text")
        entries = stage(read_entries(files, SALES_FIELDS), "entries")
        validation_results = write_table(
            validate_files(entries), f"{release_dir}/verdicts"
        )
        rejected_files = validation_results.filter("verdict != 'accepted'").select(
            "file_id", "verdict"
        )
        outputs = {
            "accepted_lines": valid_lines(
                lookup(
                    select_records(entries), rejected_files, ["file_id"], "left_anti"
                )
            ),
            "quarantined_files": deliveries.join(rejected_files, "file_id"),
        }
        return {
            "verdicts": validation_results,
            **write_tables(spark, outputs, release_dir),
        }


def delivery_gate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load or reject each sales delivery as a unit, and return its validation result and loaded sales total."""
    tables = validate_deliveries(
        read_deliveries(spark, data_dir, "sales"),
        location or new_scratch_dir(spark, "gate"),
    )
    loaded_sales = (
        tables["accepted_lines"]
        .groupBy("file_id")
        .agg(F.sum("sales_amount").alias("sales"))
    )
    return (
        tables["verdicts"]
        .join(loaded_sales, "file_id", "left")
        .selectExpr("* EXCEPT (sales)", "coalesce(sales, 0) AS loaded_sales")
    )
