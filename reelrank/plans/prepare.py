"""From the raw feed and catalogue to stored training and holdout tables.

``build_split`` runs the preparation every model, profile and sweep starts
from:

1. quarantine feed rows that cannot be real ratings (written as a table);
2. keep the newest valid rating per (user, movie), the rating set R
   (written as a table, sorted by key);
3. split R into a seeded, stratified 10% holdout and training rows (written
   as a table, so the repair's several reads don't rank the rows again);
4. move holdout rows whose user or movie is unseen in training into
   training;
5. attach the raw catalogue title and genres and the release year (left join, so
   uncatalogued movies stay) and write one table partitioned by ``split``, so a reader of
   either side prunes the other's files.

Each written table is read back, which cuts the lineage and means a lost
executor re-reads files instead of recomputing the split.

Within one Spark application the prepared tables are reused by later jobs
over the same unchanged inputs (``prepared_split``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.titles import release_year
from reelrank.operators.cleaning import current_ratings, validate_rating_events
from reelrank.operators.split import cold_start_repair, stratified_holdout
from reelrank.sources.tables import movie_catalog, rating_events, table_path
from reelrank.store import Store

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "split"]


@dataclass
class PreparedSplit:
    """The stored outputs of the preparation job."""

    store: Store
    quarantine: DataFrame
    ratings: DataFrame
    assigned: DataFrame
    table: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def holdout(self) -> DataFrame:
        return self.table.where(F.col("split") == "holdout")

    def split_rows(self) -> DataFrame:
        return self.table.select(*SPLIT_COLUMNS)


def enrich_ratings(ratings: DataFrame, catalog: DataFrame, columns: tuple[str, ...] = ("title", "genres")) -> DataFrame:
    """Left join of ratings to the catalogue's ``columns``, by default the raw title and genres.

    The catalogue key is unique, so no rating is lost or repeated. Adaptive
    execution broadcasts the catalogue when its measured size is small and
    otherwise sort-merges with skew splitting of hot movies.
    """
    joined = ratings.join(catalog.select("movie_id", *columns), "movie_id", "left")
    return joined.select(*ratings.columns, *columns)


def build_split(
    spark: SparkSession, data_dir: str, store: Store, seed: int = 1, p: float = 0.1
) -> PreparedSplit:
    events = rating_events(spark, data_dir)
    quarantine = store.write(validate_rating_events(events), "quarantine")
    ratings = store.write(
        current_ratings(events), "current_ratings", sort_by=["user_id", "movie_id"]
    )
    assigned = store.write(
        stratified_holdout(ratings, seed=seed, p=p), "assigned", partition_by=["split"]
    )
    repaired = cold_start_repair(assigned.drop("stratum"))
    # Titles are parsed here, once for each movie, and not by every reader for each rating.
    catalog = movie_catalog(spark, data_dir).withColumn("release_year", release_year(F.col("title")))
    enriched = enrich_ratings(repaired, catalog, ("title", "genres", "release_year"))
    table = store.write(
        enriched.select(*SPLIT_COLUMNS, "moved", "release_year"), "train_holdout", partition_by=["split"]
    )
    return PreparedSplit(store, quarantine, ratings, assigned, table)


def _input_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """Number, bytes and newest change of the tables' files, sub-folders included."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())


_PREPARED: dict[tuple, PreparedSplit] = {}


def prepared_split(
    spark: SparkSession, data_dir: str, seed: int = 1, p: float = 0.1
) -> PreparedSplit:
    """``build_split`` once per application and unchanged input tables."""
    inputs = [table_path(data_dir, "rating_events"), table_path(data_dir, "movie_catalog")]
    key = (
        spark.sparkContext.applicationId,
        data_dir,
        seed,
        p,
        _input_signature(spark, inputs),
    )
    if key not in _PREPARED:
        store = Store.for_run(spark, "prepare")
        _PREPARED[key] = build_split(spark, data_dir, store, seed, p)
    return _PREPARED[key]


# DuckDB statement of the preparation, as common table expressions over the
# views rating_events and movie_catalog. Each query's reference SQL starts
# with "WITH " + PREPARE_CTES and reads the CTE train_holdout.
PREPARE_CTES = """
validated AS (
  SELECT user_id, movie_id, rating, ts, received_at,
    CASE WHEN rating IS NULL THEN 'null_rating'
         WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
         WHEN ts < 788918400 OR ts > epoch(received_at) THEN 'bad_ts' END AS reject_reason
  FROM rating_events),
current_ratings AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY ts DESC, received_at DESC, rating DESC) AS rn
    FROM validated WHERE reject_reason IS NULL) WHERE rn = 1),
breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b
  FROM current_ratings),
stratified AS (
  SELECT r.*, 1 + len(list_filter(b[2:len(b) - 1], lambda x: x < r.rating)) AS stratum
  FROM current_ratings r, breaks),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum
      ORDER BY md5(concat_ws('|', '1', user_id, movie_id)), user_id, movie_id) AS rk,
    count(*) OVER (PARTITION BY stratum) AS sn
  FROM stratified),
holdout_split AS (
  SELECT user_id, movie_id, rating, ts, stratum,
    CASE WHEN rk <= ceil(0.1 * sn) THEN 'holdout' ELSE 'train' END AS split
  FROM ranked),
train_users AS (SELECT DISTINCT user_id FROM holdout_split WHERE split = 'train'),
train_movies AS (SELECT DISTINCT movie_id FROM holdout_split WHERE split = 'train'),
repaired AS (
  SELECT s.user_id, s.movie_id, s.rating, s.ts,
    s.split = 'holdout' AND (tu.user_id IS NULL OR tm.movie_id IS NULL) AS moved,
    CASE WHEN s.split = 'holdout' AND (tu.user_id IS NULL OR tm.movie_id IS NULL)
         THEN 'train' ELSE s.split END AS split
  FROM holdout_split s
  LEFT JOIN train_users tu ON s.user_id = tu.user_id
  LEFT JOIN train_movies tm ON s.movie_id = tm.movie_id),
train_holdout AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title, c.genres, r.split, r.moved
  FROM repaired r LEFT JOIN movie_catalog c ON r.movie_id = c.movie_id),
train AS (SELECT * FROM train_holdout WHERE split = 'train'),
holdout AS (SELECT * FROM train_holdout WHERE split = 'holdout'),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train)
"""

VALIDATE_RATING_EVENTS_SQL = (
    "WITH " + PREPARE_CTES + "SELECT user_id, movie_id, rating, ts, received_at, reject_reason "
    "FROM validated WHERE reject_reason IS NOT NULL"
)

CURRENT_RATINGS_SQL = "WITH " + PREPARE_CTES + "SELECT * FROM current_ratings"

STRATIFIED_HOLDOUT_SQL = "WITH " + PREPARE_CTES + "SELECT * FROM holdout_split"

COLD_START_REPAIR_SQL = (
    "WITH " + PREPARE_CTES + "SELECT user_id, movie_id, rating, ts, split, moved FROM repaired"
)

BUILD_TRAIN_HOLDOUT_SQL = (
    "WITH " + PREPARE_CTES
    + "SELECT user_id, movie_id, rating, ts, title, genres, split FROM train_holdout"
)

ENRICH_RATINGS_SQL = (
    "WITH " + PREPARE_CTES + "SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title, c.genres "
    "FROM current_ratings r LEFT JOIN movie_catalog c ON r.movie_id = c.movie_id"
)


def validate_rating_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined feed rows with their reject reason (stored table)."""
    return prepared_split(spark, data_dir).quarantine


def current_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: one current valid rating per (user, movie) (stored table)."""
    return prepared_split(spark, data_dir).ratings


def stratified_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded, stratified 10% holdout of R, before cold-start repair."""
    return prepared_split(spark, data_dir).assigned.select("user_id", "movie_id", "rating", "ts", "stratum", "split")


def cold_start_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout split after moving cold-start rows back into training."""
    table = prepared_split(spark, data_dir).table
    return table.select("user_id", "movie_id", "rating", "ts", "split", "moved")


def build_train_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, enriched and repaired training and holdout rows."""
    return prepared_split(spark, data_dir).split_rows()
