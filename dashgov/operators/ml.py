"""Learned suggestions from stewards' past decisions (Spark ML pipelines).

Features are the app's catalog attributes. Training, scoring and evaluation
all run as distributed Spark jobs; only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashgov.schemas import PERSONAS
from dashgov.session import materialize

CATEGORICAL = ["department", "platform", "environment", "workspace_type"]
TARGET_PERSONAS = [p for p in PERSONAS if p != "Unassigned"]


def _category(c: F.Column) -> F.Column:
    """Category text usable as a feature name: NULL and blank values get placeholders."""
    return F.when(c.isNull(), F.lit("(none)")).when(F.trim(c) == "", F.lit("(blank)")).otherwise(c)


def _features(df: DataFrame) -> DataFrame:
    return df.select("app_id", *[_category(F.col(c)).alias(c) for c in CATEGORICAL],
                     *[c for c in df.columns if c not in CATEGORICAL and c != "app_id"])


def _stages(label_col: str | None):
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[c + "_v" for c in CATEGORICAL], outputCol="features")
    return [idx, ohe, asm]


def held_out(app_id: F.Column) -> F.Column:
    """The evaluation fifth: apps whose id starts with hex digit 0, 1 or 2."""
    return F.lower(F.substring(app_id, 1, 1)).isin("0", "1", "2")


def persona_training_set(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    labelled = governance.where(F.col("persona").isin(*TARGET_PERSONAS)).select("app_id", "persona")
    return _features(catalog.join(labelled, "app_id"))


def _saved_training_set(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """The categories and personas of labelled apps, written once: fitting a model reads them several times."""
    data = persona_training_set(catalog, governance)
    return materialize(data.select(*CATEGORICAL, "persona", held_out(F.col("app_id")).alias("held_out")), "persona-labels")[0]


def fit_persona_model(train: DataFrame):
    label = StringIndexer(inputCol="persona", outputCol="label")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[*_stages("persona"), label, nb]).fit(train)


def persona_model_report(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """Held-out accuracy of the persona model and of always predicting the most frequent label."""
    data = _saved_training_set(catalog, governance)
    train, test = data.where("NOT held_out"), data.where("held_out")
    if train.isEmpty():
        nothing = F.lit(None).cast("double")
        return test.agg(nothing.alias("accuracy"), nothing.alias("baseline"), F.count(F.lit(1)).alias("held_out_apps"))
    model = fit_persona_model(train)
    labels = model.stages[-2].labels
    pred = model.transform(test).withColumn(
        "_pred", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1))
    most = train.groupBy("persona").count().orderBy(F.col("count").desc(), "persona").first()
    most_label = most[0] if most else None
    return pred.agg(
        F.avg((F.col("_pred") == F.col("persona")).cast("double")).alias("accuracy"),
        F.avg((F.lit(most_label) == F.col("persona")).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("held_out_apps"))


def persona_suggestion(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """A suggested persona with confidence for every catalog app lacking one; none before any persona was assigned."""
    train = _saved_training_set(catalog, governance).where("NOT held_out")
    if train.isEmpty():
        return catalog.limit(0).select("app_id", F.lit("").alias("suggested_persona"), F.lit(0.0).alias("confidence"))
    model = fit_persona_model(train)
    labels = model.stages[-2].labels
    g = governance.select("app_id", "persona")
    todo = catalog.join(g, "app_id", "left").where(
        F.col("persona").isNull() | F.col("persona").isin("None", "Unassigned")).drop("persona")
    scored = model.transform(_features(todo))
    to_label = IndexToString(inputCol="prediction", outputCol="suggested_persona", labels=labels)
    scored = to_label.transform(scored)
    return scored.select("app_id", "suggested_persona",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def approval_prediction(catalog: DataFrame, governance: DataFrame) -> DataFrame:
    """Probability that each pending app will be approved, learned from reviewed apps.

    Reviewed apps ('Yes' against 'No' or 'Needs Review') train a logistic
    regression on the catalog attributes plus persona and documentation
    presence. Pending apps (status 'Pending', NULL or no record) are scored; none before any review.
    """
    g = governance.select("app_id", "approved_status", "persona", "documentation_link")
    j = catalog.join(g, "app_id", "left").withColumns({
        **{c: _category(F.col(c)) for c in CATEGORICAL},
        "persona": _category(F.coalesce(F.col("persona"), F.lit("Unassigned"))),
        "documented": F.col("documentation_link").startswith("https://").cast("double"),
    })
    j = j.withColumn("documented", F.coalesce("documented", F.lit(0.0)))
    reviewed = j.where(F.col("approved_status").isin("Yes", "No", "Needs Review")) \
        .withColumn("label", (F.col("approved_status") == "Yes").cast("double"))
    pending = j.where(F.col("approved_status").isNull() | (F.col("approved_status") == "Pending"))
    if reviewed.isEmpty():
        return pending.limit(0).select("app_id", "platform", "department", F.lit(0.0).alias("approval_probability"),
                                       F.lit(False).alias("predicted_approved"))
    cats = CATEGORICAL + ["persona"]
    idx = StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[c + "_v" for c in cats] + ["documented"], outputCol="features")
    lr = LogisticRegression(maxIter=30, regParam=0.01)
    fill = {c: "(none)" for c in cats}
    model = Pipeline(stages=[idx, ohe, asm, lr]).fit(reviewed.fillna(fill))
    scored = model.transform(pending.fillna(fill))
    p = vector_to_array("probability")[1]
    return scored.select("app_id", "platform", "department", p.alias("approval_probability"),
                         (p >= 0.5).alias("predicted_approved"))
