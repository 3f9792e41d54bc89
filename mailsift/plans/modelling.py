"""Modelling jobs: point-in-time feature assembly, classifiers, evaluation, ablations and the whole pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import calendar, evaluation, graph, history, models, search, snapshots, splits, text
from mailsift.plans.jobs import messages
from mailsift.session import at_once, cut_lineage, staged, work_dir
from mailsift.sources.tables import read_table

FEATURES = text.TEXT_META_NUMERIC


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def classification_metrics(spark, root):
    """Per model and class precision, recall, F1, support and accuracy."""
    return evaluation.classification_metrics(_scores(spark, root))


def roc_auc(spark, root):
    """Exact area under the ROC curve per model."""
    return evaluation.roc_auc(_scores(spark, root))


def confusion_matrix(spark, root):
    """Two-by-two true against predicted counts per model."""
    return evaluation.confusion_matrix(_scores(spark, root))


def model_leaderboard(spark, root):
    """Models ranked by F1 with metrics, best flag and gain over the baseline."""
    return evaluation.model_leaderboard(_scores(spark, root))


def model_agreement(spark, root):
    """Share of equal predictions for every model pair, and diversity."""
    return evaluation.model_agreement(_scores(spark, root))


def false_prediction_list(spark, root):
    """Each model's false positives and false negatives with scores."""
    return evaluation.false_prediction_list(_scores(spark, root))


def labelled_meta(spark: SparkSession, root: str):
    """Text meta features with label and the chronological split, stored once."""
    m = splits.with_chronological_split(messages(spark, root))
    meta = staged(text.text_meta_features(m, keep=("label", "split")), "labelled-features")
    train = meta.filter(F.col("split") == "train")
    test = meta.filter(F.col("split") == "test")
    return meta, train, test


def majority_baseline(spark, root):
    """Metrics of predicting the most frequent training class."""
    _, train, test = labelled_meta(spark, root)
    pred = models.majority_baseline(train, test)
    m = evaluation.positive_metrics(models.as_scores(pred)).first()
    p = pred.select("predicted").first()
    return spark.createDataFrame(
        [(int(p[0]) if p else 0, m["accuracy"], m["precision"], m["recall"], m["f1"])],
        "predicted int, accuracy double, precision double, recall double, f1 double",
    )


def train_classifiers(spark, root):
    """Five classifiers trained on message features and scored on the test split."""
    _, train, test = labelled_meta(spark, root)
    pred, _ = models.train_classifiers(train, test, FEATURES)
    return pred.select("model", "email_id", "probability", "predicted")


def _text_frames(spark, root):
    m = splits.with_chronological_split(messages(spark, root))
    df = text.text_meta_features(m, keep=("label", "split", F.col("full_text").alias("text")))
    df = staged(df, "labelled-texts")
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def train_text_classifier(spark, root):
    """Logistic regression on TF-IDF text, alone and with scaled numeric signals."""
    train, test = _text_frames(spark, root)
    counts, counted = models.count_terms(train, numeric=FEATURES)
    variants = {"text": None, "text_numeric": FEATURES}
    fits = at_once(spark, *[lambda n=n: models.fit_counted(counts, counted, n) for n in variants.values()])
    parts = [models.score_text(model, test).withColumn("variant", F.lit(name)) for name, model in zip(variants, fits)]
    return parts[0].unionByName(parts[1]).select("variant", "email_id", "probability", "predicted")


def indicative_terms(spark, root):
    """The terms with the highest and lowest text-classifier coefficients."""
    train, _ = _text_frames(spark, root)
    return models.indicative_terms(models.fit_text(train))


def cross_corpus_eval(spark, root):
    """The fitted text classifier applied unchanged to the second corpus."""
    from mailsift.sources.sms import sms_labels

    train, test = _text_frames(spark, root)
    model = models.fit_text(train)
    sms = sms_labels(read_table(spark, root, "sms_corpus")).select(
        F.col("line_no").alias("email_id"), "label", F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    rows = []
    for corpus, df in (("mail", test), ("sms", sms)):
        sc = models.score_text(model, df).select(
            F.lit(corpus).alias("model"), F.col("predicted").alias("predicted_label"), F.col("label").alias("true_label")
        )
        r = evaluation.positive_metrics(sc).first()
        rows.append((corpus, r["accuracy"], r["precision"], r["recall"], r["f1"]))
    delta = rows[1][4] - rows[0][4]
    return spark.createDataFrame(
        [r + (delta,) for r in rows], "corpus string, accuracy double, precision double, recall double, f1 double, delta_f1 double"
    )


def train_multinomial_nb(spark, root):
    """Multinomial naive Bayes on training TF-IDF, applied to test messages."""
    df = splits.with_chronological_split(messages(spark, root))
    train = df.filter(F.col("split") == "train")
    test = df.filter(F.col("split") == "test")
    vocab = staged(text.fit_tfidf(train), "vocabulary")
    tw = text.transform_tfidf(train, vocab, keep=("label",))
    sw = text.transform_tfidf(test, vocab)
    return models.multinomial_nb_tfidf(tw, sw, train.select("email_id", "label"), test.select("email_id"))


def tune_hyperparameters(spark, root):
    """Random search with 3-fold cross-validation on positive-class F1 per model."""
    _, train, _ = labelled_meta(spark, root)
    return search.tune_hyperparameters(train, FEATURES)


def stack_models(spark, root):
    """Base models stacked under a logistic meta-model on held-out probabilities."""
    _, train, test = labelled_meta(spark, root)
    pred, coefs, _ = models.stack_models(train, test, FEATURES)
    coefs.write.mode("errorifexists").parquet(f"{work_dir(spark, 'stacking')}/meta_coefficients")
    return pred.select("email_id", "probability", "predicted")


def score_messages_batch(spark, root):
    """Fit the logistic pipeline (scaler included) on train, save, reload and score every message."""
    meta, train, _ = labelled_meta(spark, root)
    model = models.fit_pipeline(models.feature_pipeline(FEATURES, "logistic"), train)
    path = f"{work_dir(spark, 'model')}/logistic"
    model.write().save(path)
    from pyspark.ml import PipelineModel

    loaded = PipelineModel.load(path)
    out = models._p1(loaded.transform(meta))
    return out.select("email_id", F.col("probability_1").alias("fraud_probability"))


def feature_importance(spark, root):
    """Feature importance per model and family, with totals and top five."""
    _, train, test = labelled_meta(spark, root)
    _, fitted = models.train_classifiers(train, test, FEATURES, models=["logistic", "random_forest", "boosted_trees"])
    return models.feature_importance(fitted, FEATURES, read_table(spark, root, "feature_groups"))


def single_feature_probe(spark, root, leak: float = 0.85):
    """One-feature models that flag leaking features, and a refit without them."""
    _, train, test = labelled_meta(spark, root)
    fits = at_once(spark, *[lambda f=f: models.fit_metrics(train, test, [f])["f1"] for f in FEATURES])
    rows = list(zip(FEATURES, fits))
    keep = [f for f, f1 in rows if f1 <= leak]
    final = models.fit_metrics(train, test, keep)["f1"] if keep else 0.0
    out = [(f, f1, f1 > leak) for f, f1 in rows] + [("__without_leaks__", final, False)]
    return spark.createDataFrame(out, "feature string, f1 double, leak boolean")


# --- point-in-time feature matrix and ablations ----------------------------------------------------


def pit_feature_matrix(m: DataFrame) -> DataFrame:
    """Point-in-time graph, temporal and text features of every message, joined by ``email_id``."""
    cal = calendar.calendar_features(m)
    central, deg, clu, hist, gaps, risk, dom = at_once(
        m.sparkSession,
        lambda: snapshots.pit_graph_centrality(m).select("email_id", "closeness", "eigenvector"),
        lambda: graph.pit_graph_degrees(m),
        lambda: graph.pit_graph_clustering(m).select("email_id", "clustering"),
        lambda: history.pit_sender_history(m).drop("sender"),
        lambda: history.pit_sender_gaps(m),
        lambda: history.pit_risk_scores(cal),
        lambda: history.pit_domain_reputation(m).select(
            "email_id", "domain_spam_rate", F.col("domain_count").alias("domain_frequency"), "domain_suspicious", "domain_rare"
        ),
    )
    meta = text.text_meta_features(m).drop("sender_domain")
    base = cal.select("email_id", "label", "utc_date", "hour", "weekday", "is_weekend", "is_night", "is_middle_east")
    out = base
    for part in (deg, clu, central, hist, gaps, risk, dom, meta):
        out = out.join(part, "email_id")
    return out.select(
        "*",
        F.col("gap_seconds").alias("time_since_last"),
        F.col("prior_count").alias("sender_prior_count"),
        F.col("prior_spam_rate").alias("sender_prior_spam_rate"),
    )


def assemble_features(spark, root):
    """Chosen graph, temporal and text features joined by message id."""
    m = messages(spark, root)
    groups = read_table(spark, root, "feature_groups")
    mat = pit_feature_matrix(m)
    wanted = [r["feature"] for r in groups.select("feature").distinct().orderBy("feature").collect()]
    _require(wanted, mat.columns)
    return mat.select("email_id", "label", *wanted)


def _require(features: list[str], available: list[str]) -> None:
    missing = sorted(set(features) - set(available))
    if missing:
        raise ValueError(f"features that the matrix doesn't have: {', '.join(missing)}")


def _groups(spark, root, available: list[str]):
    rows = read_table(spark, root, "feature_groups").orderBy("family", "group_name", "position").collect()
    out = {}
    for r in rows:
        out.setdefault((r["family"], r["group_name"]), []).append(r["feature"])
    _require([r["feature"] for r in rows], available)
    return out


def _matrix_split(spark, root):
    m = messages(spark, root)
    mat = pit_feature_matrix(m)
    split = splits.chronological_split(m)
    data = staged(mat.join(split, "email_id"), "feature-matrix")
    return data, data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")


def _fitted(train: DataFrame, test: DataFrame, choices) -> list[dict]:
    """Test metrics of a logistic model per choice of features, 0 without features; all are fitted at the same time."""
    none = dict.fromkeys(("accuracy", "precision", "recall", "f1"), 0.0)
    return at_once(train.sparkSession, *[lambda f=f: models.fit_metrics(train, test, f) if f else none for f in choices])


def group_ablation(spark, root):
    """A scaled logistic model per feature group and the best group by F1."""
    data, train, test = _matrix_split(spark, root)
    groups = _groups(spark, root, data.columns)
    rows = []
    for (family, name), feats, r in zip(groups, groups.values(), _fitted(train, test, groups.values())):
        rows.append([family, name, len(feats), r["accuracy"], r["precision"], r["recall"], r["f1"], False])
    best = {}
    for r in rows:
        if r[0] not in best or r[6] > best[r[0]][6]:
            best[r[0]] = r
    for r in rows:
        r[7] = best[r[0]] is r
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "family string, group_name string, features int, accuracy double, precision double, recall double, f1 double, is_best boolean",
    )


def drop_group_ablation(spark, root, min_drop: float = 0.01):
    """Feature groups whose removal costs more than 0.01 F1."""
    data, train, test = _matrix_split(spark, root)
    groups = _groups(spark, root, data.columns)
    allf = sorted({f for fs in groups.values() for f in fs})
    rests = [[f for f in allf if f not in feats] for feats in groups.values()]
    full, *reduced = [r["f1"] for r in _fitted(train, test, [allf, *rests])]
    rows = [(name, f1, full - f1, full - f1 > min_drop) for (_, name), f1 in zip(groups, reduced)]
    return spark.createDataFrame(rows, "group_name string, f1 double, f1_drop double, keep boolean")


def forward_group_selection(spark, root, min_f1: float = 0.01, min_recall: float = 0.02):
    """Add groups in order; keep one when the better of naive Bayes and logistic gains enough F1 or recall."""
    data, train, test = _matrix_split(spark, root)
    groups = _groups(spark, root, data.columns)
    chosen, best = [], {"f1": 0.0, "recall": 0.0}
    rows = []
    for (family, name), feats in groups.items():
        trial = sorted(set(chosen) | set(feats))
        lr, nb = at_once(spark, *[lambda n=n, t=trial: models.fit_metrics(train, test, t, n) for n in ("logistic", "gaussian_nb")])
        cand = lr if lr["f1"] >= nb["f1"] else nb
        keep = cand["f1"] - best["f1"] >= min_f1 or cand["recall"] - best["recall"] >= min_recall
        if keep:
            chosen, best = trial, cand
        rows.append((family, name, len(trial), cand["f1"], cand["recall"], keep, len(chosen)))
    return spark.createDataFrame(
        rows, "family string, group_name string, trial_features int, f1 double, recall double, kept boolean, selected_features int"
    )


def preprocessing_ablation(spark, root):
    """TF-IDF naive Bayes F1 under seven text treatments, then with numeric tokens appended."""
    m = messages(spark, root)
    split = splits.chronological_split(m)
    stops = read_table(spark, root, "stop_words")
    lem = text.lemmatize_and_stem(m, stops, read_table(spark, root, "lemmas"), read_table(spark, root, "suffix_rules"))
    cleaned = text.clean_text(m, stops)
    base = cut_lineage(m.select("email_id", "label", "full_text").join(lem, "email_id").join(cleaned, "email_id").join(split, "email_id"))
    letters = F.regexp_replace(F.lower(F.col("full_text")), "[^a-z]", " ")
    treatments = {
        "raw": F.col("full_text"),
        "lowercase": F.lower(F.col("full_text")),
        "letters_only": letters,
        "tokenized": F.array_join(text.letter_tokens(F.col("full_text")), " "),
        "no_stop_words": F.col("clean_text"),
        "lemmatized": F.array_join(F.col("lemmas"), " "),
        "lemmatized_stemmed": F.array_join(F.col("stems"), " "),
    }
    meta = text.text_meta_features(m)
    rows, prev = [], None
    for name, expr in treatments.items():
        df = base.select("email_id", "label", "split", expr.alias("text")).cache()
        f1 = _nb_f1(df)
        rows.append((name, f1, None if prev is None else f1 - prev))
        prev = f1
    stemmed = base.join(meta, "email_id").select(
        "email_id", "label", "split", *FEATURES, F.array_join(F.col("stems"), " ").alias("text")
    )
    train_meta = meta.join(split.filter(F.col("split") == "train"), "email_id")
    df = text.numeric_tokens(train_meta, stemmed, FEATURES).select("email_id", "label", "split", "text")
    f1 = _nb_f1(df)
    rows.append(("numeric_tokens", f1, f1 - prev))
    return spark.createDataFrame(rows, "treatment string, f1 double, f1_change double")


def _nb_f1(df: DataFrame) -> float:
    train = df.filter(F.col("split") == "train")
    test = df.filter(F.col("split") == "test")
    model = models.fit_text(train, model="multinomial_nb")
    sc = models.score_text(model, test).select(
        F.lit("nb").alias("model"), F.col("predicted").alias("predicted_label"), F.col("label").alias("true_label")
    )
    return float(evaluation.positive_metrics(sc).first()["f1"])


def train_and_compare_models(spark, root):
    """Clean, build point-in-time features, ablate, train, tune, stack and write a leaderboard."""
    from mailsift.sources import mail

    out = work_dir(spark, "pipeline")
    cleaned = mail.clean_mail(read_table(spark, root, "mail_raw"))
    mail.write_messages(cleaned, out)
    m = spark.read.parquet(f"{out}/messages")
    mat = pit_feature_matrix(m)
    groups = _groups(spark, root, mat.columns)
    split = splits.chronological_split(m)
    data = staged(mat.join(split, "email_id"), "feature-matrix")
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    selected = []
    scores = _fitted(train, test, groups.values())
    for family in sorted({f for f, _ in groups}):
        best, best_f1 = None, -1.0
        for (fam, _), feats, score in zip(groups, groups.values(), scores):
            if fam != family:
                continue
            f1 = score["f1"]
            if f1 > best_f1:
                best, best_f1 = feats, f1
        selected += [f for f in (best or []) if f not in selected]
    data.select("email_id", "label", "split", *selected).write.parquet(f"{out}/selected_features")
    tuned = search.tune_hyperparameters(train, selected)
    tuned.write.parquet(f"{out}/search")
    params = search.best_parameters(tuned)
    pred, fitted = models.train_classifiers(train, test, selected, params=params)
    stack, _, stacked = models.stack_models(train, test, selected, params=params)
    allp = (
        models.majority_baseline(train, test)
        .unionByName(pred)
        .unionByName(stack.withColumn("model", F.lit("stacking")).select("model", "email_id", "label", "probability", "predicted"))
    )
    board = models.leaderboard_rows(allp).select("model", "accuracy", "precision", "recall", "f1", "auc", "rank")
    board.write.parquet(f"{out}/leaderboard")
    board = spark.read.parquet(f"{out}/leaderboard")
    best = board.filter(F.col("rank") == 1).first()["model"]
    winner = stacked if best == "stacking" else {best: fitted[best]} if best in fitted else {}
    models.save_models(winner, train.select("email_id", "label", *selected), params, f"{out}/best_model")
    return board
