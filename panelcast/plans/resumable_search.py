"""Grid search that checkpoints its scores, so an interruption loses only in-progress fits."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.files import Files
from panelcast.models.preparation import Preparation, feature_columns
from panelcast.models.search import (
    ParameterGrid,
    Search,
    evaluate_families,
    group_into_families,
    fit_families,
)
from panelcast.models.settings import TERCILES, Classes
from panelcast.operators.splitting import DEFAULT_SEED
from panelcast.runtime import create_small_dataframe
from panelcast.sources.stored_table import StoredTable


class ResumableSearch:
    """Grid search on a stored forecast table, with progress saved in `checkpoint_dir`.

    The first attempt saves the class thresholds, the holdout seed and a checksum of the data. Later
    attempts reuse the thresholds and raise an error if the data, grid or seed has changed.
    """

    def __init__(
        self,
        table: DataFrame,
        grid: ParameterGrid,
        checkpoint_dir: str,
        classes: Classes = TERCILES,
        seed: int = DEFAULT_SEED,
    ):
        self.table = table
        self.grid = grid
        self.classes = classes
        self.seed = seed
        self._spark = table.sparkSession
        self._setup_path = f"{checkpoint_dir}/setup.json"
        self._recorded = StoredTable(self._spark, f"{checkpoint_dir}/scores")

    def run(self, max_fits: int | None = None, fits_per_commit: int = 3) -> None:
        """Evaluate candidates with no saved score, stopping after `max_fits` fits if given."""
        train_df, holdout_df = self.grid.divide(self.table, self.seed)
        setup = self._setup(train_df)
        preparation = Preparation(feature_columns(self.table), tuple(setup["cuts"]))
        completed = {
            row["candidate_id"]: row["attempt"] for row in self._recorded_rows()
        }
        metadata_cols = {
            "attempt": F.lit(max(completed.values(), default=0) + 1),
            "table_rows": F.lit(setup["table_rows"]).cast("bigint"),
        }

        candidates = self.grid.candidates()
        pending = group_into_families(
            {n: candidates[n] for n in candidates if n not in completed}
        )[:max_fits]
        for start in range(0, len(pending), fits_per_commit):
            batch = {
                n: c
                for family in pending[start:][:fits_per_commit]
                for n, c in family.items()
            }
            fitted_families = fit_families(train_df, batch, preparation, self.seed)
            results = evaluate_families(holdout_df, fitted_families, preparation)
            scores_df = Search(self._spark, self.grid, results).scores()
            self._recorded.append(
                scores_df.drop("rank").withColumns(metadata_cols).coalesce(1)
            )

    def scores(self) -> DataFrame:
        """Return the saved candidates ranked by accuracy, with the attempt that scored each."""
        rows = self._recorded_rows()
        rows.sort(key=lambda row: (-(row["accuracy"] or 0), row["candidate_id"]))
        return create_small_dataframe(
            self._spark,
            (row | {"rank": rank} for rank, row in enumerate(rows, start=1)),
            f"candidate_id int, {self.grid.point_schema}, attempt int, table_rows bigint, "
            "holdout_rows bigint, majority_share double, accuracy double, rank int",
        )

    def _recorded_rows(self) -> list[dict]:
        if not self._recorded.exists():
            return []
        return [row.asDict() for row in self._recorded.read().collect()]

    def _setup(self, train_df: DataFrame) -> dict:
        table_rows, checksum = self.table.selectExpr(
            "count(*)", "bit_xor(xxhash64(*))"
        ).first()
        fingerprint = {
            "table_rows": table_rows,
            "checksum": checksum,
            "seed": self.seed,
            "search": json.dumps([asdict(self.grid), asdict(self.classes)]),
        }
        fs = Files(self._spark)
        if not fs.exists(self._setup_path):
            cuts = Preparation.fit(train_df, self.classes).cuts
            fs.publish_text(self._setup_path, json.dumps(fingerprint | {"cuts": cuts}))
        setup = json.loads(fs.read_text(self._setup_path))
        if changed := [
            name for name, value in fingerprint.items() if setup[name] != value
        ]:
            raise ValueError(
                f"the search cannot be resumed, since these have changed: {changed}"
            )
        return setup
