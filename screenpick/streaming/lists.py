"""Streaming jobs that update per-user recommendation lists as ratings or scores arrive."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from screenpick.functions.numbers import product
from screenpick.operators.content import GenreModel
from screenpick.operators.hybrid import recommend_from_models
from screenpick.operators.ranking import rank_recommendations
from screenpick.operators.ratings import PAIR_KEYS, RatingSet, current_ratings
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.rating_store import get_current_ratings_table
from screenpick.plans.serving import ServingModel
from screenpick.settings import DEFAULT_SETTINGS, DEFAULT_TOP_K, Settings
from screenpick.sources.files import allocate_path
from screenpick.sources.lines import extract_valid_scores
from screenpick.sources.scratch import scratch_path, short_lived_scratch
from screenpick.sources.stored import StoredTable, UserTable
from screenpick.streaming.job import StreamJob

_PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def _multiply_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy(PAIR_KEYS).agg(
        product("score").alias("score"), F.sum("n_scores").alias("n_scores")
    )


class BlendedLists(StreamJob):
    """Ranks movies by the running product of their scores, from a stream of both recommenders' score lines.

    The product is stored for every user-movie pair, so a movie that drops out of the top k can re-enter it.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, folder)
        self.k = k
        schema = f"{_PAIR_SCHEMA}, score double, n_scores bigint"
        self.products = StoredTable(
            spark, f"{folder}/products", schema, _multiply_scores, by_user=True
        )
        self.lists = UserTable(
            spark,
            f"{folder}/lists",
            f"{_PAIR_SCHEMA}, score double, rank int, n_scores bigint",
        )
        self.tidied += [self.products, self.lists]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_valid_scores(stream).withColumn("n_scores", lit(1))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.products.add(_multiply_scores(batch), version)
        users = self.products.added(version).select("user_id").distinct()
        self.lists.replace_users(
            users,
            rank_recommendations(self.products.read(version, only=users), self.k),
            version,
        )

    def copy_tables(self, users: DataFrame, target: Self) -> None:
        self.products.copy_without(users, target.products)
        self.lists.copy_without(users, target.lists)

    def result(self) -> DataFrame:
        return self.lists.read()


class _ListsFromRatings(StreamJob):
    """Stores all current ratings and refreshes the recommendations of users with ratings in each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        settings: Settings,
        list_columns: str,
    ):
        super().__init__(spark, folder)
        self.genres = GenreModel.of(movies, settings)
        self.ratings = get_current_ratings_table(spark, f"{folder}/ratings")
        self.lists = UserTable(
            spark, f"{folder}/lists", f"{_PAIR_SCHEMA}, {list_columns}"
        )
        self.tidied += [self.lists]

    def seed(self, rating_log: DataFrame) -> None:
        """Load the raw ratings that predate the stream. This is a no-op if the job is already seeded."""
        self.ratings.replace(current_ratings(rating_log), version=0)

    def histories(self, version: int) -> RatingSet:
        """Return the full rating history of each user with ratings added in ``version``."""
        return RatingSet.of(
            self.ratings.read(
                version, only=self.ratings.added(version).select("user_id")
            )
        )

    def publish(
        self, histories: RatingSet, recommendations: DataFrame, version: int
    ) -> None:
        self.lists.replace_users(
            histories.frame.select("user_id").distinct(), recommendations, version
        )

    def result(self) -> DataFrame:
        return self.lists.read()


class ContentLists(_ListsFromRatings):
    """Refreshes a user's content-based recommendations whenever one of their ratings arrives."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        k: int = DEFAULT_TOP_K,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder, movies, settings, "score double, rank int")
        self.k = k
        self.tidied += [self.ratings]

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ratings.add(current_ratings(batch), version)
        histories = self.histories(version)
        self.publish(histories, self.genres.recommend(histories, self.k), version)

    def copy_tables(self, users: DataFrame, target: Self) -> None:
        self.ratings.copy_without(users, target.ratings)
        self.lists.copy_without(users, target.lists)


class LiveHybridLists(_ListsFromRatings):
    """Refreshes a user's hybrid recommendations as their ratings arrive, updating the model in the background.

    Every ``renew_every`` batches, a background thread counts their co-occurrences, and the updated model
    starts serving ``lag`` batches later. A batch blocks only if the refresh takes longer than that.
    ``model_version`` is the last batch included in the model. It is derived from the batch number
    rather than from timing, so a retried batch produces the same recommendations.

    A refresh also packs and indexes the model so that batches don't have to. That copy is deleted once it stops serving.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        k: int = DEFAULT_TOP_K,
        settings: Settings = DEFAULT_SETTINGS,
        *,
        renew_every: int = 20,
        lag: int = 10,
    ):
        columns = "content_score double, collab_score double, score double, rank int, model_version int"
        super().__init__(spark, folder, movies, settings, columns)
        self.k = k
        self.renew_every = renew_every
        self.lag = lag
        self.model = CooccurrenceStore(spark, f"{folder}/model")
        self._published = scratch_path(spark, "live-models")
        self._background = ThreadPoolExecutor(
            max_workers=1, thread_name_prefix="model-renewal"
        )
        self._models: dict[int, Future[ServingModel]] = {}
        self._removers: dict[int, Callable[[], object]] = {}

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ratings.add(current_ratings(batch), version)
        serving_version = (
            max(version - self.lag, 0) // self.renew_every * self.renew_every
        )
        self._models = {
            model_version: self._models.get(model_version)
            or self._background.submit(self._renew, model_version)
            for model_version in range(serving_version, version + 1, self.renew_every)
        }
        self._remove_retired()
        histories = self.histories(version)
        model = self._await_model(serving_version)
        recommendations = recommend_from_models(
            histories, self.genres, model.matrix, self.k, model.index
        )
        self.publish(
            histories,
            recommendations.withColumn("model_version", lit(serving_version)),
            version,
        )

    def close(self) -> None:
        """Wait for any running model refresh and clean up. Call after the query stops and before reusing the folder."""
        self._background.shutdown(cancel_futures=True)
        self._models.clear()
        self._remove_retired()

    def _renew(self, version: int) -> ServingModel:
        last_counted_version = max(self.model.counts.versions(), default=-1)
        with short_lived_scratch(self.spark):
            if last_counted_version < version:
                self.model.refresh(
                    self.ratings.added(*range(last_counted_version + 1, version + 1)),
                    version,
                )
            path, self._removers[version] = allocate_path(
                self.spark, f"{self._published}/v{version}-"
            )
            return ServingModel.publish(
                self.model.matrix(version), path, self.k, self.genres
            )

    def _remove_retired(self) -> None:
        for version in self._removers.keys() - self._models.keys():
            self._removers.pop(version)()

    def _await_model(self, version: int) -> ServingModel:
        """Wait for a model version. A failed refresh fails the batch and is evicted so that the restarted batch retries it."""
        if self._models[version].exception():
            return self._models.pop(version).result()
        return self._models[version].result()
