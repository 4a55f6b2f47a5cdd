"""Learn a listing's category from its title with Spark ML, and predict it where a shop gives none.

Features are the title's search tokens plus the character pairs inside each token (Korean product words are often
written together, such as a tea name joined to the word for tea), hashed into a fixed-width vector and weighted by
inverse document frequency. A multinomial logistic regression is fitted with L-BFGS: each iteration is one
distributed pass that sums gradients across tasks, so training cost grows linearly with the labelled rows, and the
model's size is fixed by the hash width and the number of categories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoshelf.functions.text import tokens

HASH_FEATURES = 1 << 16
MAX_ITERATIONS = 50
REGULARIZATION = 0.01
# Labelled rows whose link's md5 starts with one of these hex digits are held out for evaluation.
HOLD_OUT_DIGITS = ("0", "1", "2", "3")


def title_features(title: Column) -> Column:
    """Search tokens of the title plus every two-character piece of each token."""
    toks = tokens(title)
    pairs = F.flatten(F.transform(toks, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t) - 1, F.lit(1))), lambda i: F.concat(F.lit("~"), F.substring(t, i, 2))
    )))
    return F.concat(toks, pairs)


def held_out(link: Column) -> Column:
    return F.substring(F.md5(link), 1, 1).isin(*HOLD_OUT_DIGITS)


def fit_category_model(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with ``title`` and ``label``; the model maps a title to one of the labels."""
    prepared = labelled.withColumn("words", title_features(F.col("title")))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="words", outputCol="counts", numFeatures=HASH_FEATURES),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=MAX_ITERATIONS,
                           regParam=REGULARIZATION, family="multinomial"),
    ])
    model = pipeline.fit(prepared)
    labels = model.stages[0].labelsArray[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    return PipelineModel(stages=[*model.stages[1:], to_label])


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows.withColumn("words", title_features(F.col("title"))))


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Held-out accuracy, the largest single label's share of the held-out rows, and their count, as one row."""
    scored = predict_category(model, test)
    acc = scored.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first()
    top = test.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    share = top / acc.test_rows if acc.test_rows else None
    schema = "accuracy double, majority_share double, test_rows long"
    return test.sparkSession.createDataFrame([(acc.accuracy, share, acc.test_rows)], schema)
