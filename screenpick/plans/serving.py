"""A co-occurrence model prepared once for scoring and reused across batches and runs.

The store keeps counts as rows, which suits incremental updates. Scoring needs them in blocks and, for a large
catalogue, partitioned into panels with their bounds. The conversion takes a full shuffle and several passes over
the model, which costs far more than serving a small batch of users.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from screenpick.matrix.blocks import Matrix
from screenpick.matrix.pruning import PanelIndex
from screenpick.matrix.scoring import count_panels
from screenpick.operators.collaborative import recommend_from_model
from screenpick.operators.content import GenreModel
from screenpick.operators.ratings import RatingSet
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources import files
from screenpick.sources.scratch import short_lived_scratch


@dataclass(frozen=True)
class ServingModel:
    """A snapshot of the co-occurrence model, packed for scoring.

    ``<model_dir>/matrix`` holds the packed counts. ``<model_dir>/index`` holds the panel index, which is omitted
    if one task can score the whole model. Publish a new snapshot after refreshing the store or erasing data from it.
    """

    matrix: Matrix
    index: PanelIndex | None

    @classmethod
    def publish(
        cls,
        matrix: Matrix,
        model_dir: str,
        k: int = DEFAULT_TOP_K,
        genres: GenreModel | None = None,
    ) -> Self:
        """Atomically write a model to a new directory.

        Results are exact for any list length, but pruning is most effective up to ``k``. If ``genres`` is given,
        the index also supports hybrid scoring with that same genre model.
        """
        spark = matrix.blocks.sparkSession
        with files.new_output(spark, model_dir) as staging_dir, short_lived_scratch(
            spark
        ):
            models = [matrix.save(f"{staging_dir}/matrix"), genres and genres.matrix]
            if count_panels(models, n_entries=0) > 1:
                PanelIndex.of(models, k).save(f"{staging_dir}/index")
        return cls.load(spark, model_dir)

    @staticmethod
    def is_in(spark: SparkSession, model_dir: str) -> bool:
        return files.exists(spark, f"{model_dir}/matrix")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        index = (
            PanelIndex.load(spark, f"{model_dir}/index")
            if files.exists(spark, f"{model_dir}/index")
            else None
        )
        return cls(Matrix.load(spark, f"{model_dir}/matrix"), index)

    def recommend(self, histories: RatingSet, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return collaborative recommendations for rating histories, which need not be in the training data."""
        return recommend_from_model(histories, self.matrix, k, index=self.index)
