"""Backfill streaming jobs by replaying a stored table in arrival order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.files import TempDirectory
from panelcast.functions.labels import bucketize
from panelcast.operators.quantiles import quantile_probabilities, sketched_quantiles
from panelcast.runtime import get_shared_folder
from panelcast.sources.station_text import escape_leading_bom
from panelcast.streaming.ingest import inbox_reader


def run_available_now(writers: Iterable[DataStreamWriter], checkpoint_dir: str) -> None:
    """Resume each query from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for i, writer in enumerate(writers):
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{checkpoint_dir}/{i}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class Replay:
    """Replay a table into `inbox` as batches of roughly equal size, ordered by `arrival_column`.

    If `text_column` is set, batches are text files of that column; otherwise they are Parquet.
    Batches and query checkpoints are stored in `folder`, which is deleted when the context exits.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_column: str,
        n_batches: int = 3,
        text_column: str | None = None,
    ):
        self._rows = df
        self._files = TempDirectory(df.sparkSession, get_shared_folder(df.sparkSession))
        self.folder = self._files.path
        self.inbox = f"{self.folder}/inbox"
        self._waiting = f"{self.folder}/waiting"
        self._files.make_folder(self.inbox)

        epoch_seconds = F.timestamp_diff(
            "SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), F.col(arrival_column)
        )
        timestamped_df = df.withColumn("_second", epoch_seconds)
        cuts = sketched_quantiles(
            timestamped_df, "_second", quantile_probabilities(n_batches)
        )
        batch_column = bucketize("_second", cuts).cast("int").alias("delivery")
        columns = [escape_leading_bom(text_column)] if text_column else df.columns
        file_format = "text" if text_column else "parquet"
        if cuts:
            timestamped_df.select(*columns, batch_column).write.save(
                self._waiting, file_format, partitionBy="delivery"
            )
        else:
            # Write one batch even for an empty table, so the queries create their empty outputs.
            df.select(*columns).write.save(f"{self._waiting}/delivery=0", file_format)

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self._files.remove()

    def stream(self) -> DataFrame:
        """Read the Parquet batches in the inbox as a streaming DataFrame."""
        return (
            inbox_reader(self._rows.sparkSession)
            .schema(self._rows.schema)
            .parquet(self.inbox)
        )

    def run(self, *writers: DataStreamWriter) -> None:
        """Process each pending batch as one micro-batch, restarting the queries between batches."""
        pending_batches = (
            int(name.partition("=")[2]) for name in self._files.names(self._waiting)
        )
        for batch_no in sorted(pending_batches):
            self._files.move(
                f"{self._waiting}/delivery={batch_no}", f"{self.inbox}/{batch_no}"
            )
            run_available_now(writers, f"{self.folder}/checkpoints")
