"""Read and write results as tab-terminated text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milewatt.functions.text import concat_with_terminator


def export_delimited(
    df: DataFrame, output_dir: str, columns: Sequence[str] | None = None
) -> None:
    """Write ``columns`` (all by default) as UTF-8 text files in a new directory, one record per row.

    Each value is followed by a tab and nulls are omitted. There is no header. Values are not quoted, so a record
    containing a line feed spans multiple lines.
    """
    df.select(
        concat_with_terminator([df[name] for name in columns or df.columns])
    ).write.text(output_dir)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in ``input_dir`` as one ``line`` per row, splitting only on line feeds."""
    return spark.read.text(input_dir, lineSep="\n").toDF("line")
