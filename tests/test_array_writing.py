"""Tests that writing an extract as JSON arrays avoids unnecessary sorts and shuffles."""

import json

from pyspark.sql import DataFrameWriter

from tallystar.operators.sizing import repartition_if_small
from tallystar.sources.extracts import RECORD_NO, sales_extract
from tallystar.sources.json_exports import write_json_arrays


def test_writes_valid_json_arrays_without_sorting(spark, tmp_path, monkeypatch, capsys):
    write_text = DataFrameWriter.text
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda writer, path: writer._df.explain() or write_text(writer, path),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    records_df = (
        session.range(15, numPartitions=3).toDF("record_no").filter("record_no < 6")
    )
    write_json_arrays(records_df, [RECORD_NO], str(tmp_path / "export"))
    arrays = [
        json.loads(file.read_text())
        for file in sorted((tmp_path / "export").glob("part-*"))
    ]
    assert [[record["record_no"] for record in array] for array in arrays] == [
        [],
        [0, 1, 2, 3, 4],
        [5],
    ]
    assert "Sort" not in capsys.readouterr().out


def test_skips_repartition_when_every_core_has_an_input_split(spark, generated_dir):
    session = spark.newSession()
    sales_df = sales_extract(session, generated_dir)
    assert (
        repartition_if_small(sales_df, "record_no").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    assert repartition_if_small(sales_df, "record_no") is sales_df
