"""Export jobs: write result tables as CSV and read them back to confirm the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.plans import recipe
from tabforge.session import scratch_path
from tabforge.sources.csv import read_csv_schema, write_csv
from tabforge.sources.tables import read_table


def write_predictions_csv(
    spark: SparkSession, data_dir: str, output_path: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write (passenger_id, name) of the test half as CSV, replacing the folder, and read it back.

    Quotes, commas, tabs, leading/trailing spaces and NULLs survive the round
    trip; the read-back uses the written table's schema.
    """
    rows = read_table(spark, data_dir, recipe.TEST_TABLE).select(recipe.ID, "name")
    out = output_path or scratch_path(spark, "predictions-csv")
    write_csv(rows, out, single_file=single_file)
    return read_csv_schema(spark, out, rows.schema, multiline=True)


def exchange_documents_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write all documents as CSV, replacing the folder, and load them back unchanged.

    Whole texts survive: line breaks of every kind, quotes, blanks at either end,
    NULL and empty text.  Files hold at most 20,000 documents, so that many tasks
    can read them.
    """
    rows = read_table(spark, data_dir, "documents")
    out = output_path or scratch_path(spark, "documents-csv")
    write_csv(rows, out, max_file_rows=20_000)
    return read_csv_schema(spark, out, rows.schema, multiline=True)
