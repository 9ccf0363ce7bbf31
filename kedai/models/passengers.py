"""Survival classification and learned age imputation for the passenger table.

Feature preparation is plain DataFrame work (title from the name, missing-value
flags, medians from the training rows only); models are Spark ML estimators, so
training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, functions as F

from kedai.operators.impute import median_fills

# Honorifics that carry age and sex information; anything else is grouped as "Other".
TITLES = ["Mr", "Mrs", "Miss", "Master", "Dr", "Rev", "Ms", "Mme", "Mlle", "Col", "Major", "Capt"]


def passenger_features(p: DataFrame) -> DataFrame:
    """Numeric and categorical features; missing means NULL or NaN."""
    title = F.regexp_extract(F.col("Name"), r",\s*([^.\s]+)\.?", 1)
    age = F.when(~F.isnan("Age"), F.col("Age"))
    fare = F.when(~F.isnan("Fare"), F.col("Fare"))
    return p.select(
        "PassengerId", "Survived", "Pclass", "SibSp", "Parch",
        F.coalesce(F.col("Sex"), F.lit("unknown")).alias("sex"),
        F.when(title.isin(TITLES), title).otherwise(F.lit("Other")).alias("title"),
        F.coalesce(F.col("Embarked"), F.lit("U")).alias("embarked"),
        F.when(F.col("Cabin").isNotNull(), 1.0).otherwise(0.0).alias("has_cabin"),
        F.substring(F.coalesce(F.col("Cabin"), F.lit("U")), 1, 1).alias("deck"),
        (F.col("SibSp") + F.col("Parch") + 1).cast("double").alias("family_size"),
        F.when(F.col("Ticket").rlike("^[0-9]+$"), 0.0).otherwise(1.0).alias("ticket_prefix"),
        age.alias("age"), fare.alias("fare"))


def _categorical_stages(cols):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols],
                        handleInvalid="keep")
    return idx + [enc], [f"{c}_v" for c in cols]


def survival_model(train: DataFrame) -> Pipeline:
    cat, cat_out = _categorical_stages(["sex", "title", "embarked", "deck"])
    nums = ["Pclass", "SibSp", "Parch", "has_cabin", "family_size", "ticket_prefix", "age_f", "fare_f", "age_missing"]
    assemble = VectorAssembler(inputCols=nums + cat_out, outputCol="features")
    lr = LogisticRegression(labelCol="Survived", featuresCol="features", maxIter=100, regParam=0.02,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=cat + [assemble, lr])


def _fill_from(train: DataFrame, df: DataFrame) -> DataFrame:
    fills = median_fills(train, ["age", "fare"])
    return df.select("*", F.coalesce("age", fills["age"]).alias("age_f"),
                     F.coalesce("fare", fills["fare"]).alias("fare_f"),
                     F.when(F.col("age").isNull(), 1.0).otherwise(0.0).alias("age_missing"))


def score_survival(passengers: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on passengers with PassengerId mod ``holdout_mod`` != 0; score the others."""
    feats = passenger_features(passengers)
    held = F.col("PassengerId") % holdout_mod == 0
    train, test = feats.filter(~held), feats.filter(held)
    model = survival_model(train).fit(_fill_from(train, train))
    scored = model.transform(_fill_from(train, test))
    return scored.select("PassengerId", vector_to_array("probability")[1].alias("p_survived"))


def age_model() -> Pipeline:
    cat, cat_out = _categorical_stages(["sex", "title", "embarked", "deck"])
    nums = ["Pclass", "SibSp", "Parch", "has_cabin", "family_size", "ticket_prefix", "fare_f", "Survived"]
    assemble = VectorAssembler(inputCols=nums + cat_out, outputCol="features")
    gbt = GBTRegressor(labelCol="age", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1, seed=7,
                       lossType="absolute")
    return Pipeline(stages=cat + [assemble, gbt])


def impute_age(passengers: DataFrame, eval_mod: int = 10) -> DataFrame:
    """Fill missing ages (and hide known ages with PassengerId mod ``eval_mod`` == 0) by a
    regression on the other columns. Returns (PassengerId, age_filled) in [0, 100]."""
    feats = passenger_features(passengers)
    hidden = (F.col("PassengerId") % eval_mod == 0) & F.col("age").isNotNull()
    train = feats.filter(F.col("age").isNotNull() & ~hidden)
    target = feats.filter(F.col("age").isNull() | hidden)
    fills = median_fills(train, ["fare"])

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("fare_f", F.coalesce("fare", fills["fare"]))

    model = age_model().fit(prep(train))
    pred = model.transform(prep(target))
    return pred.select("PassengerId", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
                       .alias("age_filled"))
