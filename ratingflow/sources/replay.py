"""Replay archived tables, unmodified, as their original input files and streams."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_micros

from ratingflow.operators.ordering import add_row_numbers
from ratingflow.session import run_concurrently
from ratingflow.sources.folders import join_path
from ratingflow.sources.lines import stream_lines
from ratingflow.sources.outputs import Quarantine
from ratingflow.sources.scratch import create_scratch_folder
from ratingflow.sources.tables import read_table

_FILE_NAMES = {
    "rating_lines": "train.csv",
    "request_lines": "requests.csv",
    "user_lines": "user.json",
    "business_lines": "business.json",
}


class RestoredFiles:
    """Tables of archived lines, restored as text files in a scratch ``folder``."""

    def __init__(self, spark: SparkSession, data_dir: str, *tables: str) -> None:
        self.folder = create_scratch_folder(spark)
        self.quarantine = Quarantine(join_path(self.folder, "quarantine"))
        self._lines = {
            table: read_table(spark, data_dir, table) for table in tables or _FILE_NAMES
        }
        run_concurrently(
            spark, *[lambda table=table: self._restore(table) for table in self._lines]
        )

    def _restore(self, table: str) -> None:
        self._lines[table].orderBy("line_no").select("line").write.text(
            self.path(table)
        )

    def path(self, table: str) -> str:
        """Return the path of the restored file for ``table``."""
        return join_path(self.folder, _FILE_NAMES[table])

    def with_archived_line_numbers(self, df: DataFrame, table: str) -> DataFrame:
        """Map ``line_no`` from a position in the restored file to the archived line number, which may have gaps."""
        archived_df = self._lines[table].select(col("line_no").alias("archived_no"))
        min_no, max_no, count = archived_df.agg(
            F.min("archived_no"), F.max("archived_no"), F.count("*")
        ).first()
        if count and max_no - min_no + 1 == count:
            return df.withColumn("line_no", col("line_no") - 1 + min_no)
        joined_df = df.join(
            add_row_numbers(archived_df, ["archived_no"], "line_no", start=1), "line_no"
        )
        return joined_df.withColumn("line_no", col("archived_no")).select(*df.columns)


class ReplayedFeed:
    """An archived table replayed in arrival order as a file stream in a scratch folder.

    Attributes:
        stream: The streaming DataFrame that reads from the folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str) -> None:
        self._rows = read_table(spark, data_dir, table)
        self._inbox = create_scratch_folder(spark)
        self._is_text = table in _FILE_NAMES
        self._order = (
            unix_micros("received_at") if table == "rating_events" else self._rows[0]
        )
        if self._is_text:
            self.stream = stream_lines(spark, self._inbox)
        else:
            self.stream = spark.readStream.schema(self._rows.schema).parquet(
                self._inbox
            )

    def deliveries(self, num_chunks: int) -> Iterator[None]:
        """Write the table in ``num_chunks`` consecutive chunks of roughly equal size, yielding after each."""
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        bounds = (
            self._rows.agg(percentile_approx(self._order, quantiles, 100)).first()[0]
            or [0] * num_chunks
        )
        for lower, upper in pairwise([None, *bounds[:-1], None]):
            chunk_df = (
                self._rows if lower is None else self._rows.filter(self._order > lower)
            )
            chunk_df = (
                chunk_df if upper is None else chunk_df.filter(self._order <= upper)
            )
            if self._is_text:
                chunk_df.select("line").write.mode("append").text(self._inbox)
            else:
                chunk_df.write.parquet(self._inbox, mode="append")
            yield
