"""Classifiers on message features with Spark ML, and the jobs built on them.

Feature matrices are DataFrames keyed by ``email_id`` with a ``label`` and one
numeric column per feature; models are ``PipelineModel`` objects (assembler,
scaler, estimator), so fitting, saving, reloading and scoring are all
distributed. Only coefficients and importances reach the driver.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    CountVectorizer,
    ElementwiseProduct,
    IDF,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.operators.evaluation import positive_metrics, roc_auc
from mailsift.operators.search import neighbour_votes
from mailsift.operators.splits import smallest_hashes
from mailsift.session import cut_lineage, staged

MODELS = ["logistic", "random_forest", "boosted_trees", "gaussian_nb", "knn"]


def estimator(name: str, params: dict | None = None, features: str = "features"):
    params = dict(params or {})
    if name == "logistic":
        c = params.pop("C", 1.0)
        return LogisticRegression(featuresCol=features, labelCol="label", regParam=1.0 / c if c else 0.0, maxIter=100, **params)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol=features, labelCol="label", seed=42, **{"numTrees": 100, "maxDepth": 10, **params})
    if name == "boosted_trees":
        return GBTClassifier(featuresCol=features, labelCol="label", seed=42, **{"maxIter": 50, "maxDepth": 5, **params})
    if name == "gaussian_nb":
        return NaiveBayes(featuresCol=features, labelCol="label", modelType="gaussian")
    if name == "multinomial_nb":
        return NaiveBayes(featuresCol=features, labelCol="label", modelType="multinomial", smoothing=params.get("alpha", 0.1))
    raise ValueError(f"unknown model {name}")


def feature_pipeline(features: list[str], name: str, params: dict | None = None, scale: bool = True) -> Pipeline:
    stages = [VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
        stages.append(estimator(name, params))
    else:
        stages.append(estimator(name, params, features="raw"))
    return Pipeline(stages=stages)


def fit_pipeline(pipeline: Pipeline, train: DataFrame, balanced: bool = False) -> PipelineModel:
    """Fit a pipeline; ``C`` of a logistic model weighs the summed loss, while Spark averages it over the rows.

    ``balanced`` gives both classes the same total weight.
    """
    last = pipeline.getStages()[-1]
    if balanced:
        share = train.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0
        train = train.withColumn("_weight", F.when(F.col("label") == 1, 0.5 / max(share, 1e-9)).otherwise(0.5 / max(1 - share, 1e-9)))
        last.setWeightCol("_weight")
    if isinstance(last, LogisticRegression):
        last.setRegParam(last.getRegParam() / max(train.count(), 1))
    return pipeline.fit(train)


def _p1(df: DataFrame) -> DataFrame:
    return df.withColumn("probability_1", vector_to_array("probability")[1])


def fit_models(train: DataFrame, features: list[str], names, params: dict[str, dict] | None = None) -> dict[str, PipelineModel]:
    """Fit several models at once; their many short jobs share the cluster."""
    names = list(names)
    pipelines = [feature_pipeline(features, name, (params or {}).get(name)) for name in names]
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        fits = [pool.submit(inheritable_thread_target(train.sparkSession)(fit_pipeline), pipeline, train) for pipeline in pipelines]
        return {name: fit.result() for name, fit in zip(names, fits)}


def score_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows with spam probability and 0/1 prediction."""
    return _p1(model.transform(df)).select(
        "email_id", "label", F.col("probability_1").alias("probability"),
        (F.col("probability_1") >= 0.5).cast("int").alias("predicted"),
    )


def fit_score(train: DataFrame, test: DataFrame, features: list[str], name: str, params=None, scale: bool = True, balanced: bool = False):
    """Fit ``name`` on ``train`` and return (model, test rows with spam probability and 0/1 prediction)."""
    model = fit_pipeline(feature_pipeline(features, name, params, scale), train, balanced)
    return model, score_model(model, test)


def knn_scores(
    train: DataFrame, test: DataFrame, features: list[str], k: int = 5, weights: str = "distance", metric: str = "euclidean", max_train: int = 20_000
) -> DataFrame:
    """Vote of the exact ``k`` nearest labelled rows on standard-scaled features.

    ``weights`` is ``distance`` or ``uniform``, ``metric`` is ``euclidean`` or ``manhattan``. The model is the training rows themselves,
    so their number is bounded: beyond ``max_train`` rows, those with the smallest hashes of their id serve as the labelled set. Every test row is
    compared with all of them, in blocks inside each task. Missing features count as the training mean.
    """
    values = F.array(*[F.col(c).cast("double") for c in features])
    known = smallest_hashes(train.select("email_id", "label", values.alias("x")), max_train).select("label", "x").toPandas()
    points = np.array(known["x"].tolist(), float).reshape(-1, len(features))
    labels = known["label"].to_numpy(float)
    seen = np.isfinite(points)
    mean = np.where(seen, points, 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    points = np.where(seen, points, mean) - mean
    spread = points.std(axis=0)
    spread[spread == 0] = 1.0
    points /= spread

    @F.pandas_udf("double")
    def vote(rows: pd.Series) -> pd.Series:
        x = np.array(rows.tolist(), float).reshape(-1, len(mean))
        x = (np.where(np.isfinite(x), x, mean) - mean) / spread
        return pd.Series(neighbour_votes(points, labels, x, metric, [(k, weights)])[k, weights])

    scored = test.select("email_id", "label", vote(values).alias("probability"))
    return scored.select("*", (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def train_classifiers(train: DataFrame, test: DataFrame, features: list[str], models=MODELS, params: dict[str, dict] | None = None) -> tuple[DataFrame, dict]:
    """Fit each model on train and score test: ``(model, email_id, probability, predicted)`` plus fitted models.

    ``params`` holds the parameters of each model that has others than the defaults.
    """
    parts, params = [], params or {}
    fitted = fit_models(train, features, [name for name in models if name != "knn"], params)
    for name in models:
        scored = knn_scores(train, test, features, **params.get(name, {})) if name == "knn" else score_model(fitted[name], test)
        parts.append(scored.withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "email_id", "label", "probability", "predicted"), fitted


def as_scores(pred: DataFrame) -> DataFrame:
    """Rename prediction tables to the evaluation layout."""
    return pred.select(
        "model", F.col("email_id").alias("record_id"), F.col("probability").alias("score"),
        F.col("predicted").alias("predicted_label"), F.col("label").alias("true_label"),
    )


def majority_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Most frequent train label (0 on a tie) for every test row, with its metrics."""
    row = train.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    pred = 1 if row["p"] > row["n"] else 0
    scored = test.select(F.lit("majority").alias("model"), "email_id", "label", F.lit(float(pred)).alias("probability"), F.lit(pred).alias("predicted"))
    return scored


# --- text models ------------------------------------------------------------------------------------


def count_terms(train: DataFrame, vocab: int = 5000, text_col: str = "text", numeric: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Count words of 2+ characters and their adjacent pairs over a capped vocabulary.

    Returns the fitted steps, and the stored counts with ``label`` and the numeric columns, from which several models can be fitted.
    """
    counts = Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"(?U)\b\w\w+\b", gaps=False, toLowercase=True),
            NGram(n=2, inputCol="_tok", outputCol="_bi"),
            SQLTransformer(statement="SELECT *, concat(_tok, _bi) AS _terms FROM __THIS__"),
            CountVectorizer(inputCol="_terms", outputCol="_tf", vocabSize=vocab),
        ]
    ).fit(train)
    return counts, staged(counts.transform(train).select("label", "_tf", *(numeric or [])), "term-counts")


def fit_counted(counts: PipelineModel, counted: DataFrame, numeric: list[str] | None = None, model: str = "logistic", params=None) -> PipelineModel:
    """Fit a classifier on TF-IDF of counted terms, with rows of length 1, and on scaled numeric columns if named.

    A term in ``df`` of ``n`` messages weighs ``ln((1 + n) / (1 + df)) + 1`` for each time it occurs.
    """
    rarity = IDF(inputCol="_tf", outputCol="_idf").fit(counted).idf.toArray() + 1
    stages = [
        ElementwiseProduct(scalingVec=Vectors.dense(rarity), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_text", p=2.0),
    ]
    if numeric:
        stages += [
            VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep"),
            StandardScaler(inputCol="_num", outputCol="_nums", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_text", "_nums"], outputCol="features"),
        ]
    else:
        stages.append(SQLTransformer(statement="SELECT *, _text AS features FROM __THIS__"))
    stages.append(estimator(model, params))
    return PipelineModel(stages=[*counts.stages, *fit_pipeline(Pipeline(stages=stages), counted).stages])


def fit_text(train: DataFrame, vocab: int = 5000, text_col: str = "text", numeric: list[str] | None = None, model: str = "logistic", params=None) -> PipelineModel:
    """Count the terms of the texts and fit one classifier on them."""
    return fit_counted(*count_terms(train, vocab, text_col, numeric), numeric, model, params)


def score_text(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = _p1(model.transform(df))
    return out.select(
        "email_id", "label", F.col("probability_1").alias("probability"), (F.col("probability_1") >= 0.5).cast("int").alias("predicted")
    )


def indicative_terms(model: PipelineModel, k: int = 20) -> DataFrame:
    """Terms with the ``k`` largest and ``k`` smallest coefficients of a fitted text pipeline."""
    cv = next(s for s in model.stages if hasattr(s, "vocabulary"))
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    pairs = list(zip(cv.vocabulary, coefs))
    spam = sorted(pairs, key=lambda t: (-t[1], t[0]))[:k]
    ham = sorted(pairs, key=lambda t: (t[1], t[0]))[:k]
    rows = [("spam", i + 1, t, float(c)) for i, (t, c) in enumerate(spam)] + [("ham", i + 1, t, float(c)) for i, (t, c) in enumerate(ham)]
    return SparkSession.getActiveSession().createDataFrame(rows, "direction string, rank int, term string, coefficient double")


def multinomial_nb_tfidf(train_w: DataFrame, test_w: DataFrame, train_labels: DataFrame, test_ids: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Multinomial naive Bayes on long TF-IDF weights ``(email_id, term, weight)``, which for training have a ``label`` too.

    Class prior = train share; per class term weight sums plus ``alpha``,
    normalised over the vocabulary; probability of spam from the two class log
    scores. Weights are summed where they are, so only sums are shuffled.
    """
    share = {r["label"]: r["count"] for r in train_labels.groupBy("label").count().collect()}
    sums = [F.coalesce(F.sum(F.when(F.col("label") == y, F.col("weight"))), F.lit(0.0)) + alpha for y in (0, 1)]
    terms = cut_lineage(train_w.groupBy("term").agg(*[s.alias(f"s{y}") for y, s in enumerate(sums)]))
    totals = terms.agg(F.sum("s0").alias("t0"), F.sum("s1").alias("t1"))
    logs = terms.join(F.broadcast(totals)).select("term", *[F.log(F.col(f"s{y}") / F.col(f"t{y}")).alias(f"l{y}") for y in (0, 1)])

    lp_0, lp_1 = (math.log(share[y] / sum(share.values())) if share.get(y) else -1e300 for y in (0, 1))
    s = test_w.join(F.broadcast(logs), "term").groupBy("email_id").agg(
        F.sum(F.col("weight") * F.col("l1")).alias("s1"), F.sum(F.col("weight") * F.col("l0")).alias("s0")
    )
    out = test_ids.join(s, "email_id", "left")
    d = (F.lit(lp_0) + F.coalesce(F.col("s0"), F.lit(0.0))) - (F.lit(lp_1) + F.coalesce(F.col("s1"), F.lit(0.0)))
    prob = 1.0 / (1.0 + F.exp(F.least(d, F.lit(700.0))))
    return out.select("email_id", prob.alias("probability"), (prob > 0.5).cast("int").alias("predicted"))


# --- stacking --------------------------------------------------------------------------------------


def stack_models(
    train: DataFrame, test: DataFrame, features: list[str], base=tuple(MODELS), seed: int = 42, params: dict[str, dict] | None = None
) -> tuple[DataFrame, DataFrame, dict]:
    """Base models refitted on 80% of train; a logistic meta-model on their probabilities for the other 20%.

    Returns test predictions, meta coefficients per base model, and the fitted models with the meta-model as ``stacking``.
    """
    params = params or {}
    from mailsift.operators.splits import _hash_rank

    ranked = _hash_rank(train.select("email_id", "label"), "email_id", "label", seed)
    inner_ids = ranked.filter(F.col("_r") <= F.round(F.col("_n") * 0.8)).select("email_id")
    inner = train.join(inner_ids, "email_id", "left_semi")
    hold = train.join(inner_ids, "email_id", "left_anti")

    def base_probs(df: DataFrame, fitted: dict) -> DataFrame:
        out = df.select("email_id", "label")
        for name in base:
            scored = knn_scores(inner, df, features, **params.get("knn", {})) if name == "knn" else _p1(fitted[name].transform(df)).withColumn("probability", F.col("probability_1"))
            out = out.join(scored.select("email_id", F.col("probability").alias(f"p_{name}")), "email_id")
        return out

    inner, hold = staged(inner, "base-model-rows"), staged(hold, "meta-model-rows")
    fitted = fit_models(inner, features, [name for name in base if name != "knn"], params)
    cols = [f"p_{n}" for n in base]
    meta = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), LogisticRegression(labelCol="label")]).fit(
        base_probs(hold, fitted)
    )
    scored = _p1(meta.transform(base_probs(test, fitted))).select(
        "email_id", "label", F.col("probability_1").alias("probability"), (F.col("probability_1") >= 0.5).cast("int").alias("predicted")
    )
    lr = meta.stages[-1]
    coefs = [(n, float(c)) for n, c in zip(base, lr.coefficients.toArray().tolist())] + [("intercept", float(lr.intercept))]
    coef_df = train.sparkSession.createDataFrame(coefs, "base_model string, coefficient double")
    return scored, coef_df, fitted | {"stacking": meta}


def save_models(fitted: dict[str, PipelineModel], rows: DataFrame, params: dict[str, dict], path: str) -> None:
    """Save what scoring needs: fitted pipelines by name, the parameters, and the labelled rows that neighbours and the majority rest on."""
    for name, model in fitted.items():
        model.write().save(f"{path}/{name}")
    rows.write.parquet(f"{path}/labelled_rows")
    texts = [(name, json.dumps(own, sort_keys=True)) for name, own in params.items()]
    rows.sparkSession.createDataFrame(texts, "model string, params string").write.parquet(f"{path}/parameters")


def feature_importance(fitted: dict, features: list[str], groups: DataFrame | None = None) -> DataFrame:
    """Per feature: normalised |coefficient| or tree importance per model, their mean, and the family."""
    cols = {}
    for name in ("logistic", "random_forest", "boosted_trees"):
        model = fitted.get(name)
        if model is None:
            continue
        est = model.stages[-1]
        vals = [abs(v) for v in est.coefficients.toArray().tolist()] if name == "logistic" else est.featureImportances.toArray().tolist()
        total = sum(vals) or 1.0
        cols[name] = [v / total for v in vals]
    family = {}
    if groups is not None:
        for r in groups.select("feature", "family").distinct().collect():
            family.setdefault(r["feature"], r["family"])
    rows = []
    for i, f in enumerate(features):
        vals = [cols[n][i] if n in cols else None for n in ("logistic", "random_forest", "boosted_trees")]
        present = [v for v in vals if v is not None]
        rows.append((f, family.get(f, "other"), *vals, sum(present) / len(present) if present else None))
    return SparkSession.getActiveSession().createDataFrame(
        rows, "feature string, family string, logistic double, random_forest double, boosted_trees double, mean_importance double"
    )


def fit_metrics(train: DataFrame, test: DataFrame, features: list[str], name: str = "logistic") -> dict:
    """Scaled fit of one model; returns accuracy, precision, recall and F1 of class 1 on test."""
    _, scored = fit_score(train, test, features, name)
    m = positive_metrics(
        scored.select(F.lit(name).alias("model"), F.col("predicted").alias("predicted_label"), F.col("label").alias("true_label"))
    ).first()
    return {k: float(m[k]) for k in ("accuracy", "precision", "recall", "f1")}


def leaderboard_rows(pred: DataFrame) -> DataFrame:
    """Per model: accuracy, precision, recall, F1 and exact AUC on test, ranked by F1."""
    sc = as_scores(pred)
    m = positive_metrics(sc).join(roc_auc(sc), "model", "left")
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("f1").desc(), F.col("model"))
    return m.withColumn("rank", F.row_number().over(w).cast("int"))
