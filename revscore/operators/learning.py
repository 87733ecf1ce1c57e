"""Learning star ratings from review words with Spark ML.

Features are hashed word counts of text and title (separate namespaces), so
the model's size is fixed whatever the vocabulary; training is Spark ML's
distributed least squares.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscore.operators.scoring import scorable

WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}]+)?|[!?]+"


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating and a scorable text and title."""
    return reviews.filter(F.col("overall").isNotNull()
                          & scorable(F.col("review_text"), F.col("title")))


def star_model(num_features: int = 1 << 12, reg_param: float = 0.05, max_iter: int = 20) -> Pipeline:
    """Word-count regression of stars on text and title."""
    stages = []
    for field in ("review_text", "title"):
        stages += [
            RegexTokenizer(inputCol=field, outputCol=f"{field}_words", pattern=WORD_PATTERN,
                           gaps=False, toLowercase=True),
            HashingTF(inputCol=f"{field}_words", outputCol=f"{field}_tf", numFeatures=num_features),
            IDF(inputCol=f"{field}_tf", outputCol=f"{field}_vec", minDocFreq=2),
        ]
    stages.append(VectorAssembler(inputCols=["review_text_vec", "title_vec"], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="overall",
                                   predictionCol="raw_prediction", regParam=reg_param,
                                   elasticNetParam=0.0, maxIter=max_iter, solver="l-bfgs"))
    stages.append(SQLTransformer(statement=(
        "SELECT *, least(5.0, greatest(1.0, raw_prediction)) AS predicted FROM __THIS__")))
    return Pipeline(stages=stages)


def train_star_model(train: DataFrame, model_path: str | None = None, **params) -> PipelineModel:
    """Fit the model; save it to ``model_path`` so prediction needs no retraining."""
    model = star_model(**params).fit(train)
    if model_path:
        model.write().save(model_path)
    return model


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    return model.transform(reviews).select("id", "overall", "predicted")


def load_star_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
