"""The text classifier as one MLlib pipeline.

Stages, in order: normalisation (a ``SQLTransformer`` holding the native
expression chain), label index, tokenizer, feature hashing, optional IDF,
the classifier, and a final stage decoding the predicted index back to its
label.  Because normalisation is inside the pipeline, a saved model scores
raw text, in batch or in a stream, with nothing else to reapply.

Fitting aggregates per-class feature sums on the executors; only the
``K x num_features`` model reaches the driver.  Scoring is a projection with
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, SQLTransformer,
                                StringIndexer, StringIndexerModel, Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.normalize import DEFAULT_STEPS, Step, normalize_sql

NORMALIZED = "normalized_text"
LABEL_INDEX = "label_index"
TOKENS = "tokens"
TF = "tf_features"
FEATURES = "features"
PREDICTED = "predicted_label"

NUM_FEATURES = 1500
SMOOTHING = 0.00001


def normalizer_stage(text_col: str = "text", steps: Sequence[Step] = DEFAULT_STEPS,
                     output_col: str = NORMALIZED) -> SQLTransformer:
    """Pipeline stage adding the normalised text beside ``text_col``."""
    return SQLTransformer(
        statement=f"SELECT *, {normalize_sql(text_col, steps)} AS `{output_col}` FROM __THIS__")


def build_pipeline(text_col: str = "text", label_col: str = "label",
                   steps: Sequence[Step] = DEFAULT_STEPS, num_features: int = NUM_FEATURES,
                   smoothing: float = SMOOTHING, model_type: str = "multinomial",
                   tf_idf: bool = False, drop_empty: bool = False, classifier=None) -> Pipeline:
    """The unfitted pipeline.  ``classifier`` replaces Naive Bayes when given.

    ``model_type='bernoulli'`` hashes term presence (0/1) instead of counts.
    By default every single white-space character separates tokens and the
    empty tokens this yields are features; ``drop_empty`` splits at runs
    instead and keeps only non-empty tokens.
    """
    binary = model_type == "bernoulli"
    stages = [
        normalizer_stage(text_col, steps),
        StringIndexer(inputCol=label_col, outputCol=LABEL_INDEX, handleInvalid="error",
                      stringOrderType="frequencyDesc"),
        (RegexTokenizer(inputCol=NORMALIZED, outputCol=TOKENS, pattern="\\s+", gaps=True,
                        minTokenLength=1)
         if drop_empty else Tokenizer(inputCol=NORMALIZED, outputCol=TOKENS)),
        HashingTF(inputCol=TOKENS, outputCol=TF if tf_idf else FEATURES,
                  numFeatures=num_features, binary=binary),
    ]
    if tf_idf:
        stages.append(IDF(inputCol=TF, outputCol=FEATURES, minDocFreq=0))
    if classifier is None:
        classifier = NaiveBayes(featuresCol=FEATURES, labelCol=LABEL_INDEX,
                                smoothing=smoothing, modelType=model_type)
    stages.append(classifier)
    return Pipeline(stages=stages)


def train_classifier(train_df: DataFrame, text_col: str = "text", label_col: str = "label",
                     **params) -> PipelineModel:
    """Fit the pipeline on ``train_df`` (rows with a null label are ignored)
    and append the stage that decodes predictions to labels."""
    train_df = train_df.filter(F.col(label_col).isNotNull())
    fitted = build_pipeline(text_col, label_col, **params).fit(train_df)
    for stage in fitted.stages:
        if isinstance(stage, StringIndexerModel):
            # Fitted on known classes only; when scoring, a label never seen
            # in training (or none at all) must not fail the row.
            stage.setHandleInvalid("keep")
    labels = class_labels(fitted)
    decode = IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=labels)
    return PipelineModel(stages=list(fitted.stages) + [decode])


def fit_logistic(train_df: DataFrame, text_col: str = "text", label_col: str = "label",
                 max_iter: int = 100, reg_param: float = 0.0, **params) -> PipelineModel:
    """The same pipeline with logistic regression as the classifier stage."""
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_INDEX, maxIter=max_iter,
                            regParam=reg_param, family="multinomial")
    return train_classifier(train_df, text_col, label_col, classifier=lr, **params)


def class_labels(model: PipelineModel) -> list[str]:
    """Class names in label-index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no label index stage")


def decode_labels(scored: DataFrame, labels: Sequence[str], index_col: str = "prediction",
                  out_col: str = PREDICTED) -> DataFrame:
    """Add ``out_col``: the class name of each predicted index."""
    return IndexToString(inputCol=index_col, outputCol=out_col, labels=list(labels)).transform(scored)


def naive_bayes_stage(model: PipelineModel) -> NaiveBayesModel:
    for stage in model.stages:
        if isinstance(stage, NaiveBayesModel):
            return stage
    raise ValueError("model has no Naive Bayes stage")


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and ``probability_of_prediction`` to ``df``.

    Works with or without a label column; intermediate columns are dropped.
    """
    out = model.transform(df)
    has_prob = "probability" in out.columns
    prob = (F.get(vector_to_array("probability"), F.col("prediction").cast("int"))
            if has_prob else F.lit(None).cast("double"))
    added = [NORMALIZED, LABEL_INDEX, TOKENS, TF, FEATURES, "rawPrediction", "probability",
             "prediction"]
    keep = [c for c in out.columns if c not in added and c not in (PREDICTED,)]
    return out.select(*keep, F.col(PREDICTED), prob.alias("probability_of_prediction"))


def class_probability(model: PipelineModel, df: DataFrame, label: str, out_col: str = "p") -> DataFrame:
    """``df`` with the probability of class ``label``, which is 0 for a class
    that the model doesn't know."""
    labels = class_labels(model)
    p = (F.get(vector_to_array("probability"), F.lit(labels.index(label))) if label in labels else F.lit(0.0))
    return model.transform(df).select(*df.columns, p.alias(out_col))


def score_batch(df: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Load the saved classifier at ``model_path`` and classify ``df``'s raw
    text (no label column needed); adds ``predicted_label`` and its
    probability."""
    model = load_model(model_path)
    rows = df if text_col == "text" else df.withColumnRenamed(text_col, "text")
    return predict(model, rows)


def naive_bayes_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(label, label_index, bucket, log_prior, log_likelihood)`` of a fitted
    Naive Bayes pipeline: one row per class and bucket.

    Built from the model's parameters, which are ``K x num_features``
    numbers whatever the corpus size.
    """
    nb = naive_bayes_stage(model)
    labels = class_labels(model)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    rows = [(labels[k], float(k), j, float(pi[k]), float(theta[k, j]))
            for k in range(len(pi)) for j in range(theta.shape[1])]
    return spark.createDataFrame(
        rows, "label string, label_index double, bucket int, log_prior double, log_likelihood double")
