"""Document quality by co-training a text view and a page view.

Two logistic regressions see different things: one the text (symbols, capitals,
repetition, word lengths), the other what the page says about itself (source,
language, length). Both start from the labelled documents. Over several rounds
each labels the documents it is sure about, and the other learns from these as
well. In the end each view is calibrated on labelled documents that neither has
seen, and the two are combined as independent evidence.

All labelled documents and all confident ones take part; Spark fits the
regressions where the rows are.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.store import Store

ROUNDS = 3
#: A view passes on the labels that it gives with at least this probability.
CONFIDENCE = 0.95
#: One labelled document in this many calibrates the views.
CALIBRATION = 4
#: Documents with at least this probability of good quality are kept.
LEAST_SCORE = 0.5
#: Places for hashed page features.
PAGE_FEATURES = 4096
VIEWS = ("text", "page")

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_POINTS = b".,;:'\"()-?"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _POINTS)


def text_features(text: bytes | None) -> list[float]:
    """What a text looks like, as shares between 0 and 1 and logarithms of sizes."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    size, count = max(1, len(text)), max(1, len(words))
    upper, digits, space, points, symbols = (
        (len(text) - len(text.translate(None, kind))) / size for kind in (_UPPER, _DIGITS, _SPACE, _POINTS, _SYMBOLS)
    )
    distinct = len(set(words)) / count
    again = sum(map(operator.eq, words, words[1:])) / count
    return [
        np.log1p(count), distinct, np.log(distinct + 0.01), again, min(again * 10, 1), len(set(lines)) / len(lines),
        size / count / 10, upper, min(upper * 5, 1), digits, space, points, symbols, min(symbols * 20, 1),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def _view_columns(docs: DataFrame, text: str, pages: list[str]) -> DataFrame:
    """``docs`` as one column, ``row``, beside the vectors of both views.

    The row is a struct, so its columns can have any name. Page columns that are
    numbers are read by their order of magnitude.
    """
    numbers = {f.name for f in docs.schema if isinstance(f.dataType, T.NumericType)}
    shown = [
        F.floor(F.log2(F.greatest(F.col(c), F.lit(1)) + 1) * 2).cast("string") if c in numbers else F.col(c).cast("string")
        for c in pages
    ]
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        array_to_vector(_text_features(F.col(text).cast("binary"))).alias("text_view"),
        *[F.coalesce(c, F.lit("")).alias(f"page_{i}") for i, c in enumerate(shown)],
    )
    hasher = FeatureHasher(
        inputCols=[f"page_{i}" for i in range(len(pages))], outputCol="page_view", numFeatures=PAGE_FEATURES
    )
    return hasher.transform(named).select("row", "text_view", "page_view")


def _logit(rows: DataFrame, view: str, model: LogisticRegressionModel) -> DataFrame:
    """Adds the view's log-odds of good quality, ``view``_logit."""
    model.setFeaturesCol(f"{view}_view").setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn(f"{view}_logit", vector_to_array("raw")[1]).drop("raw")


def _fit(rows: DataFrame, features: str, label: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1e-4, maxIter=40).fit(
        rows.where(F.col(label).isNotNull())
    )


@dataclass
class QualityModel:
    """Both views, their calibration (slope and intercept) and the log-odds of all labelled documents."""

    views: dict[str, LogisticRegressionModel]
    calibration: dict[str, tuple[float, float]]
    prior: float
    text: str
    pages: list[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """(row, text_score, page_score, score): each document as a struct, with its probabilities."""
        return self.score_views(_view_columns(docs, self.text, self.pages)).drop("text_view", "page_view")

    def score_views(self, rows: DataFrame) -> DataFrame:
        total: Column = F.lit(-self.prior)
        for view in VIEWS:
            slope, intercept = self.calibration[view]
            rows = _logit(rows, view, self.views[view])
            calibrated = F.col(f"{view}_logit") * slope + intercept
            rows = rows.withColumn(f"{view}_score", 1 / (1 + F.exp(-calibrated)))
            total += calibrated
        return rows.withColumn("score", 1 / (1 + F.exp(-total))).drop(*[f"{view}_logit" for view in VIEWS])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    pages: tuple[str, ...] = ("source", "lang", "n_chars"),
    label_col: str = "quality",
) -> tuple[QualityModel | None, DataFrame]:
    """Co-train on ``docs`` and return the model with the stored views of all documents.

    ``labels`` has the id and 1 (good) or 0; other values are no labels, and an
    id labelled both ways is good. Without labels of both kinds there is nothing
    to learn, and the model is None.
    """
    store = Store.for_run(docs.sparkSession, "quality")
    known = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("label_id"))
        .agg(F.max(label_col).cast("double").alias("label"))
    )
    views = _view_columns(docs.select(id_col, text, *pages), text, list(pages))
    rows = store.write(
        views.withColumn("id", F.col(f"row.{id_col}")).drop("row").join(known, F.col("id") == F.col("label_id"), "left")
        .drop("label_id"),
        "views",
    )
    aside = F.col("label").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(CALIBRATION)) == 0)
    counts = {(r.aside, r.label): r["count"] for r in rows.dropna(subset="label").groupBy(aside.alias("aside"), "label").count().collect()}
    good, bad = (sum(n for (_, y), n in counts.items() if y == label) for label in (1.0, 0.0))
    if not good or not bad:
        return None, rows
    if len(counts) < 4:  # too few to set any aside
        aside = F.lit(False)
    learning, check = rows.where(~aside), rows.where(aside) if len(counts) == 4 else rows

    models = {view: _fit(learning, f"{view}_view", "label") for view in VIEWS}
    sure = float(np.log(CONFIDENCE / (1 - CONFIDENCE)))
    for _ in range(ROUNDS - 1):
        taught = {}
        for view, other in (VIEWS, VIEWS[::-1]):
            told = _logit(learning, other, models[other])
            opinion = F.when(F.col(f"{other}_logit") >= sure, 1.0).when(F.col(f"{other}_logit") <= -sure, 0.0)
            taught[view] = _fit(told.withColumn("lesson", F.coalesce("label", opinion)), f"{view}_view", "lesson")
        models = taught

    calibration = {}
    for view in VIEWS:
        told = _logit(check, view, models[view]).withColumn("one", array_to_vector(F.array(f"{view}_logit")))
        fitted = _fit(told, "one", "label")
        calibration[view] = (float(fitted.coefficients[0]), float(fitted.intercept))
    return QualityModel(models, calibration, float(np.log(good / bad)), text, list(pages)), rows


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality is at least ``LEAST_SCORE``, with all their columns.

    Without usable labels all documents stay.
    """
    model, _ = fit_quality_model(docs, labels)
    return docs if model is None else model.score(docs).where(F.col("score") >= LEAST_SCORE).select("row.*")
