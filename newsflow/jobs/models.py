"""Queries over features, models and their evaluation on the held-out corpus rows.

The fitted bundle and both models are trained once per corpus and session and shared
by the queries below; the transformed features stay persisted for reuse.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.vectors import vector_parts
from newsflow.operators import codes
from newsflow.operators import metrics as M
from newsflow.operators.feed import article_table, article_versions
from newsflow.operators.messages import decode_messages
from newsflow.plans import backtest, repair, training, tuning, versions
from newsflow.plans import features as feat
from newsflow.plans import models as mdl
from newsflow.session import work_dir
from newsflow.sources.feed import feed_flatten
from newsflow.sources.tables import read_table

_TRAINED: dict = {}


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "news_corpus")


def trained(spark: SparkSession, tables: str, models: tuple = mdl.MODEL_NAMES) -> training.TrainedModels:
    """Bundle and at least ``models`` for the corpus of ``tables``, each fitted once per session."""
    key = (id(spark.sparkContext), tables.rstrip("/"))
    if key not in _TRAINED:
        _TRAINED[key] = training.fit_models(_corpus(spark, tables), models=models)
    training.add_models(_TRAINED[key], models)
    return _TRAINED[key]


def _scored(spark: SparkSession, tables: str, models: tuple = ("nb",)) -> DataFrame:
    t = trained(spark, tables)
    return training.scored_rows(t, models={m: t.models[m] for m in models})


def _decoded(spark: SparkSession, tables: str, models: tuple = ("nb",)) -> DataFrame:
    return codes.name_codes(
        _scored(spark, tables, models), read_table(spark, tables, "section_names"),
        {"true_code": "true_category", "predicted_code": "predicted_category"},
    )


# ---------------------------------------------------------------- text stages


def _text_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _corpus(spark, tables).where(F.col("text").isNotNull()).select("line_no", "code", "text")


def _apply(stages: list, df: DataFrame) -> DataFrame:
    return PipelineModel(stages=stages).transform(df)


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    return _apply(feat.text_stages()[:1], _text_rows(spark, tables)).select("line_no", "words")


def remove_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    return _apply(feat.text_stages()[:2], _text_rows(spark, tables)).select("line_no", "filtered")


def hashing_tf(spark: SparkSession, tables: str) -> DataFrame:
    hashed = _apply(feat.text_stages()[:3], _text_rows(spark, tables))
    return feat.bucket_rows(hashed, "rawFeatures", "count", ["line_no"])


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    return feat.bucket_rows(trained(spark, tables).features, "features", "weight", ["line_no"])


def index_labels(spark: SparkSession, tables: str) -> DataFrame:
    t = trained(spark, tables)
    counts = t.train.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(t.bundle.label_table(spark), "code").select("code", "rows", "label")


def feature_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the unit on train rows, save it with its settings, and summarise every row."""
    t = trained(spark, tables)
    t.bundle.save(work_dir(spark, "features"), overwrite=False)
    return t.features.select("line_no", "split", "label", "tokens", "buckets", "weight_sum")


def feature_persist(spark: SparkSession, tables: str) -> DataFrame:
    """Save the fitted unit, load it back and apply the loaded unit to the test rows."""
    t = trained(spark, tables)
    folder = work_dir(spark, "features")
    t.bundle.save(folder, overwrite=False)
    loaded = feat.FeatureBundle.load(spark, folder)
    test = feat.labelled_rows(_corpus(spark, tables)).where(F.col("split") == "test")
    return feat.bucket_rows(loaded.transform(test.select("line_no", "code", "text")), "features", "weight",
                            ["line_no"])


def vocabulary_counts(spark: SparkSession, tables: str, min_rows: int = 2) -> DataFrame:
    """Token counts over a vocabulary of tokens found in at least ``min_rows`` training rows.

    The vocabulary has no size cap, so it is joined (shuffled), not broadcast.
    """
    rows = feat.labelled_rows(_corpus(spark, tables))
    toks = _apply(feat.text_stages()[:2], rows.select("line_no", "code", "text", "split")).select(
        "line_no", "split", F.explode(F.filter("filtered", lambda t: t != "")).alias("token")
    )
    counts = toks.groupBy("line_no", "split", "token").agg(F.count(F.lit(1)).cast("double").alias("count"))
    vocab = (
        counts.where(F.col("split") == "train").groupBy("token")
        .agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_rows).select("token")
    )
    return counts.join(vocab, "token", "left_semi").select("line_no", "token", "count")


# ---------------------------------------------------------------- models


def lr_train(spark: SparkSession, tables: str) -> DataFrame:
    t = trained(spark, tables)
    lr = t.models["lr"]
    mdl.save_model(lr, f"{work_dir(spark, 'lr')}/lr")
    scored = mdl.predict({"lr": lr}, t.features).select(
        "split", (F.col("lr_prediction") == F.col("label")).alias("ok")
    )
    acc = scored.groupBy().agg(
        F.avg(F.when(F.col("split") == "train", F.coalesce(F.col("ok").cast("double"), F.lit(0.0)))).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", F.coalesce(F.col("ok").cast("double"), F.lit(0.0)))).alias("test_accuracy"),
    )
    return acc.select(
        F.lit(int(lr.numClasses)).alias("classes"), F.lit(int(lr.numFeatures)).alias("features"),
        "train_accuracy", "test_accuracy",
    )


def lr_predict(spark: SparkSession, tables: str) -> DataFrame:
    return _scored(spark, tables, ("lr",)).select("line_no", "label", "prediction", "probability")


def nb_train(spark: SparkSession, tables: str) -> DataFrame:
    nb = trained(spark, tables).models["nb"]
    mdl.save_model(nb, f"{work_dir(spark, 'nb')}/nb")
    return mdl.nb_parameters(nb, spark)


def nb_predict(spark: SparkSession, tables: str) -> DataFrame:
    return _scored(spark, tables, ("nb",)).select("line_no", "label", "prediction", "score", "probability")


def model_persist(spark: SparkSession, tables: str) -> DataFrame:
    """Save both models, load them back, and compare predictions of loaded and original models."""
    t = trained(spark, tables)
    folder = work_dir(spark, "models")
    for name, m in t.models.items():
        mdl.save_model(m, f"{folder}/{name}", overwrite=False)
    loaded = mdl.load_models(folder)
    both = {**t.models, **{f"{k}_loaded": v for k, v in loaded.items()}}
    scored = mdl.predict(both, t.test)
    parts = []
    for name in t.models:
        pa = vector_parts(f"{name}_probability")["values"]
        pb = vector_parts(f"{name}_loaded_probability")["values"]
        diff = F.array_max(F.transform(F.arrays_zip(pa.alias("a"), pb.alias("b")),
                                       lambda z: F.abs(z["a"] - z["b"])))
        parts.append(scored.groupBy().agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(f"{name}_prediction") == F.col(f"{name}_loaded_prediction")).alias("same"),
            F.coalesce(F.max(diff), F.lit(0.0)).alias("max_prob_diff"),
        ).select(F.lit(name).alias("model"), "rows", "same", "max_prob_diff"))
    return parts[0].unionByName(parts[1])


def decode_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return _decoded(spark, tables).select(
        "line_no", "true_code", "predicted_code", "true_category", "predicted_category"
    )


def filter_predicted(spark: SparkSession, tables: str, cls: int = 0) -> DataFrame:
    t = trained(spark, tables)
    scored = mdl.predict({"nb": t.models["nb"]}, t.test)
    return scored.where(F.col("nb_prediction") == float(cls)).select(
        "line_no", "text", "label", F.col("nb_prediction").alias("prediction"),
        mdl.probability_of("nb", cls).alias("probability"),
    )


def top_predictions(spark: SparkSession, tables: str, cls: int = 0, k: int = 10) -> DataFrame:
    """The ``k`` test rows with the highest probability of class ``cls`` (rounded to 6 places)."""
    t = trained(spark, tables)
    scored = mdl.predict({"nb": t.models["nb"]}, t.test).select(
        "line_no", F.round(mdl.probability_of("nb", cls), 6).alias("probability"),
        F.col("nb_prediction").alias("prediction"), "label",
    )
    top = scored.orderBy(F.desc("probability"), F.asc("line_no")).limit(k)
    w = Window.orderBy(F.desc("probability"), F.asc("line_no"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_no", "probability",
                      "prediction", "label")


def model_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows on which the two classifiers predict different sections, with who was right."""
    scored = _scored(spark, tables, ("lr", "nb"))
    wide = scored.groupBy("line_no", "true_code").agg(
        F.max(F.when(F.col("model") == "lr", F.col("predicted_code"))).alias("lr_code"),
        F.max(F.when(F.col("model") == "nb", F.col("predicted_code"))).alias("nb_code"),
    )
    return wide.where(F.col("lr_code") != F.col("nb_code")).select(
        "line_no", "true_code", "lr_code", "nb_code",
        (F.col("lr_code") == F.col("true_code")).alias("lr_correct"),
        (F.col("nb_code") == F.col("true_code")).alias("nb_correct"),
    )


def _summary(spark: SparkSession, tables: str, models: tuple = ("nb",)) -> DataFrame:
    return M.summary(M.confusion(_scored(spark, tables, models), ["model"]), ["model"])


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return M.confusion(_scored(spark, tables), []).select("true_code", "predicted_code",
                                                          F.col("rows").cast("bigint"))


def accuracy_error(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables).select("model", "rows", "correct", "accuracy", "error")


def weighted_precision(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables).select("model", F.col("weighted_precision").alias("value"))


def weighted_recall(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables).select("model", F.col("weighted_recall").alias("value"))


def weighted_f1(spark: SparkSession, tables: str) -> DataFrame:
    return _summary(spark, tables).select("model", F.col("weighted_f1").alias("value"))


def per_class_report(spark: SparkSession, tables: str) -> DataFrame:
    stats = M.class_stats(M.confusion(_scored(spark, tables), []), [])
    return codes.category_lookup(stats, read_table(spark, tables, "section_names")).select(
        "code", "category", "support", "predicted", "tp", "precision", "recall", "f1"
    )


def format_report(spark: SparkSession, tables: str) -> DataFrame:
    return M.format_report(_summary(spark, tables), ["model"])


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    return M.long_form(_summary(spark, tables, ("lr", "nb")).select("model", *M.METRICS), ["model"])


def train_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Run the training entry point on the corpus table into a fresh model folder."""
    work = work_dir(spark, "train")
    return training.train_classifiers(
        spark, f"{tables.rstrip('/')}/news_corpus.parquet", f"{work}/models", "run-1",
        log_path=f"{work}/metrics_log",
    )


def language_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Both classifiers trained to tell the language of ``documents``, with held-out metrics.

    The same split, features and models as the section classifiers, on another
    corpus: each document's language plays the part of its section.
    """
    key = (id(spark.sparkContext), tables.rstrip("/"), "documents")
    if key not in _TRAINED:
        docs = read_table(spark, tables, "documents").select(
            F.col("doc_id").alias("line_no"), F.col("lang").alias("code"), "text"
        )
        _TRAINED[key] = training.fit_models(docs)
    t = _TRAINED[key]
    return training.report_columns(training.evaluate(training.scored_rows(t)))


def tune_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Compare feature sizes and model strengths by cross-validation; save and log the chosen models."""
    work = work_dir(spark, "tune")
    return tuning.tune_classifiers(spark, _corpus(spark, tables), f"{work}/models", "tuned", log_path=f"{work}/metrics_log")


def monthly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Train on all earlier months of the feed and predict each month's sections."""
    flat = feed_flatten(read_table(spark, tables, "feed_pages"), keep_page_columns=True)
    return backtest.monthly_backtest(article_table(article_versions(flat)))


def retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """Put the corpus models into service, retrain with the training topic, and promote what is better."""
    store = versions.ModelStore(spark, work_dir(spark, "model-store"))
    store.save(trained(spark, tables), "current")
    store.serve({m: "current" for m in mdl.MODEL_NAMES})
    records = decode_messages(read_table(spark, tables, "messages")).where(F.col("problem").isNull())
    arrived, live = (records.where(F.col("topic") == t).select("code", "text") for t in ("news-train", "news-score"))
    return versions.retrain_and_promote(_corpus(spark, tables), arrived, live, store, "candidate")


def code_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """A section code for every archived text that has none, from its copies or from naive Bayes."""
    t = trained(spark, tables)
    return repair.code_backfill(
        _corpus(spark, tables), t.bundle, t.models["nb"], read_table(spark, tables, "section_names"), f"{work_dir(spark, 'backfill')}/corpus"
    )


def metrics_log(spark: SparkSession, tables: str) -> DataFrame:
    """Log two runs of the same training into one log table and return the whole log."""
    work = work_dir(spark, "metrics-log")
    log = f"{work}/log"
    corpus = f"{tables.rstrip('/')}/news_corpus.parquet"
    for i, run_id in enumerate(("run-1", "run-2")):
        training.train_classifiers(spark, corpus, f"{work}/models", run_id, log_path=log, overwrite=i > 0)
    return training.read_metrics_log(spark, log)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each statement reads the tables as views named after them and states what the query
# of the same name returns, from text to naive Bayes scores, with no Spark involved;
# tests compare the two.  Buckets are computed with MurmurHash3 x86-32 (seed 42) over
# each token's UTF-8 bytes, folded 32-bit word by word.

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in feat.STOP_WORDS)
_M32 = "4294967296"


def _mixk(k: str) -> str:
    """One 32-bit block scrambled: multiply, rotate left 15, multiply (all modulo 2^32)."""
    k1 = f"(({k}) * 3432918353) % {_M32}"
    k2 = f"((({k1}) << 15) | (({k1}) >> 17)) & 4294967295"
    return f"(({k2}) * 461845907) % {_M32}"


_WORD = "CAST('0x' || substr(h, 8*i+7, 2) || substr(h, 8*i+5, 2) || substr(h, 8*i+3, 2) || substr(h, 8*i+1, 2) AS UBIGINT)"

_TOKENS = f"""
low AS (SELECT line_no, code, split, lower(text) AS s,
               regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', '') AS r FROM rows),
tok AS (SELECT line_no, code, split,
               CASE WHEN r = '' AND s <> '' THEN CAST([] AS VARCHAR[])
                    ELSE string_split_regex(r, '[ \\t\\n\\x0B\\f\\r]') END AS words FROM low),
filt AS (SELECT line_no, code, split, list_filter(words, lambda t: t NOT IN ({_STOP_LIST})) AS filtered FROM tok),
cnt AS (SELECT line_no, code, split, t, count(*) AS n
        FROM (SELECT line_no, code, split, unnest(filtered) AS t FROM filt) GROUP BY ALL),
hx AS (SELECT t, hex(encode(t)) AS h, octet_length(encode(t)) AS len FROM (SELECT DISTINCT t FROM cnt)),
blk AS (SELECT t, h, len,
               list_reduce(list_transform(range(len // 4), lambda i: {_mixk(_WORD)}),
                           lambda a, k: ((((xor(a, k) << 13) | (xor(a, k) >> 19)) & 4294967295) * 5 + 3864292196)
                                        % {_M32},
                           CAST(42 AS UBIGINT)) AS hb,
               8 * (len // 4) + 1 AS p, len % 4 AS rem
        FROM hx),
tl AS (SELECT t, len, CASE WHEN rem = 0 THEN hb ELSE xor(hb, {_mixk('''CASE rem
                 WHEN 1 THEN CAST('0x' || substr(h, p, 2) AS UBIGINT)
                 WHEN 2 THEN CAST('0x' || substr(h, p + 2, 2) || substr(h, p, 2) AS UBIGINT)
                 ELSE CAST('0x' || substr(h, p + 4, 2) || substr(h, p + 2, 2) || substr(h, p, 2) AS UBIGINT) END''')}) END
              AS ht FROM blk),
f1 AS (SELECT t, xor(ht, CAST(len AS UBIGINT)) AS x FROM tl),
f2 AS (SELECT t, (xor(x, x >> 16) * 2246822507) % {_M32} AS x FROM f1),
f3 AS (SELECT t, (xor(x, x >> 13) * 3266489909) % {_M32} AS x FROM f2),
f4 AS (SELECT t, xor(x, x >> 16) AS x FROM f3),
bk AS (SELECT t, CAST(((CASE WHEN x >= 2147483648 THEN CAST(x AS BIGINT) - 4294967296 ELSE CAST(x AS BIGINT) END)
                        % 3000 + 3000) % 3000 AS INTEGER) AS bucket FROM f4),
bc AS (SELECT c.line_no, c.code, c.split, b.bucket, CAST(sum(c.n) AS DOUBLE) AS count
       FROM cnt c JOIN bk b ON c.t = b.t GROUP BY ALL)
"""

_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('100:' || text), 1, 8)) AS BIGINT) % 100 >= 80 "
          "THEN 'test' ELSE 'train' END")

CORPUS_ROWS_SQL = (f"SELECT line_no, code, text, {_SPLIT} AS split FROM news_corpus "
                "WHERE code IS NOT NULL AND text IS NOT NULL")


def features_sql(rows_sql: str = CORPUS_ROWS_SQL) -> str:
    """CTEs from ``rows (line_no, code, text, split)`` to TF-IDF weights and labels fitted on 'train' rows."""
    return f"""
rows AS ({rows_sql}),
{_TOKENS},
n_train AS (SELECT count(*) AS n FROM rows WHERE split = 'train'),
dfreq AS (SELECT bucket, count(*) AS df FROM bc WHERE split = 'train' AND count > 0 GROUP BY bucket),
tfidf AS (SELECT bc.line_no, bc.code, bc.split, bc.bucket,
                 bc.count * ln((n_train.n + 1.0) / (coalesce(dfreq.df, 0) + 1.0)) AS weight
          FROM bc CROSS JOIN n_train LEFT JOIN dfreq ON bc.bucket = dfreq.bucket),
labels AS (SELECT code, rows, CAST(row_number() OVER (ORDER BY rows DESC, CAST(code AS VARCHAR)) - 1 AS DOUBLE) AS label
           FROM (SELECT code, count(*) AS rows FROM rows WHERE split = 'train' GROUP BY code))
"""


_FEATURES = features_sql()


def nb_sql(rows_sql: str = CORPUS_ROWS_SQL, scored: str = "test") -> str:
    """WITH clause ending in ``nb``: naive Bayes fitted on 'train' rows, scoring rows of split ``scored``."""
    return f"""
WITH {features_sql(rows_sql)},
k AS (SELECT count(*) AS k FROM labels),
prior AS (SELECT l.label, ln((l.rows + 1.0) / (n_train.n + k.k)) AS lp FROM labels l CROSS JOIN n_train CROSS JOIN k),
s AS (SELECT l.label, t.bucket, sum(t.weight) AS s FROM tfidf t JOIN labels l ON t.code = l.code
      WHERE t.split = 'train' GROUP BY ALL),
tot AS (SELECT l.label, coalesce(sum(s.s), 0) AS total FROM labels l LEFT JOIN s ON l.label = s.label GROUP BY l.label),
test AS (SELECT line_no, code FROM rows WHERE split = '{scored}'),
pairs AS (SELECT test.line_no, test.code, p.label, p.lp FROM test CROSS JOIN prior p),
contrib AS (SELECT t.line_no, tot.label, sum(t.weight * ln((coalesce(s.s, 0) + 1.0) / (tot.total + 3000.0))) AS c
            FROM tfidf t CROSS JOIN tot LEFT JOIN s ON s.label = tot.label AND s.bucket = t.bucket
            WHERE t.split = '{scored}' GROUP BY ALL),
scores AS (SELECT pairs.line_no, pairs.code, pairs.label, pairs.lp + coalesce(contrib.c, 0) AS score
           FROM pairs LEFT JOIN contrib ON pairs.line_no = contrib.line_no AND pairs.label = contrib.label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, label) AS r,
                  max(score) OVER (PARTITION BY line_no) AS top FROM scores),
norm AS (SELECT line_no, sum(exp(score - top)) AS z FROM ranked GROUP BY line_no),
nb AS (SELECT r.line_no, r.code AS true_code, l.label, r.label AS prediction, r.score, 1.0 / n.z AS probability,
              pl.code AS predicted_code
       FROM ranked r JOIN norm n ON r.line_no = n.line_no LEFT JOIN labels l ON r.code = l.code
       JOIN labels pl ON r.label = pl.label
       WHERE r.r = 1),
cls0 AS (SELECT r.line_no, exp(r.score - r.top) / n.z AS p0 FROM ranked r JOIN norm n ON r.line_no = n.line_no
         WHERE r.label = 0)
"""


_NB = nb_sql()

NB_PREDICT_SQL = _NB + "SELECT line_no, label, prediction, score, probability FROM nb"

DECODE_PREDICTIONS_SQL = _NB + """
SELECT nb.line_no, nb.true_code, nb.predicted_code, a.category AS true_category, b.category AS predicted_category
FROM nb LEFT JOIN section_names a ON nb.true_code = a.code LEFT JOIN section_names b ON nb.predicted_code = b.code
"""

CONFUSION_MATRIX_SQL = _NB + """
SELECT true_code, predicted_code, count(*) AS rows FROM nb GROUP BY ALL
"""

ACCURACY_ERROR_SQL = _NB + """
SELECT 'nb' AS model, count(*) AS rows, count(*) FILTER (WHERE predicted_code = true_code) AS correct,
       count(*) FILTER (WHERE predicted_code = true_code) / count(*) AS accuracy,
       1 - count(*) FILTER (WHERE predicted_code = true_code) / count(*) AS error
FROM nb
"""

_CLASSES = """,
sup AS (SELECT true_code AS code, count(*) AS support, count(*) FILTER (WHERE predicted_code = true_code) AS tp
        FROM nb GROUP BY true_code),
pred AS (SELECT predicted_code AS code, count(*) AS predicted FROM nb GROUP BY predicted_code),
cls AS (SELECT coalesce(sup.code, pred.code) AS code, coalesce(support, 0) AS support,
               coalesce(predicted, 0) AS predicted, coalesce(tp, 0) AS tp
        FROM sup FULL OUTER JOIN pred ON sup.code = pred.code),
prf AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
               CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM cls),
prf1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END
                   AS f1 FROM prf)
"""

WEIGHTED_PRECISION_SQL = _NB + _CLASSES + """
SELECT 'nb' AS model, sum(precision * support) / sum(support) AS value FROM prf1
"""

WEIGHTED_RECALL_SQL = _NB + _CLASSES + """
SELECT 'nb' AS model, sum(recall * support) / sum(support) AS value FROM prf1
"""

WEIGHTED_F1_SQL = _NB + _CLASSES + """
SELECT 'nb' AS model, sum(f1 * support) / sum(support) AS value FROM prf1
"""

PER_CLASS_REPORT_SQL = _NB + _CLASSES + """
SELECT prf1.code, s.category, support, predicted, tp, precision, recall, f1
FROM prf1 LEFT JOIN section_names s ON prf1.code = s.code
"""

TOP_PREDICTIONS_SQL = _NB + """
SELECT CAST(row_number() OVER (ORDER BY round(c.p0, 6) DESC, nb.line_no) AS INTEGER) AS rank, nb.line_no,
       round(c.p0, 6) AS probability, nb.prediction, nb.label
FROM nb JOIN cls0 c ON nb.line_no = c.line_no
ORDER BY round(c.p0, 6) DESC, nb.line_no LIMIT 10
"""

FILTER_PREDICTED_SQL = _NB + """
SELECT nb.line_no, r.text, nb.label, nb.prediction, c.p0 AS probability
FROM nb JOIN cls0 c ON nb.line_no = c.line_no JOIN rows r ON nb.line_no = r.line_no
WHERE nb.prediction = 0
"""

INDEX_LABELS_SQL = f"WITH {_FEATURES} SELECT code, rows, label FROM labels"

TF_IDF_SQL = f"WITH {_FEATURES} SELECT line_no, bucket, weight FROM tfidf"

FEATURE_FIT_SQL = f"""
WITH {_FEATURES}
SELECT r.line_no, r.split, l.label, CAST(len(f.filtered) AS INTEGER) AS tokens,
       CAST(count(t.bucket) AS INTEGER) AS buckets, coalesce(sum(t.weight), 0.0) AS weight_sum
FROM rows r JOIN filt f ON r.line_no = f.line_no LEFT JOIN labels l ON r.code = l.code
LEFT JOIN tfidf t ON r.line_no = t.line_no
GROUP BY r.line_no, r.split, l.label, len(f.filtered)
"""

HASHING_TF_SQL = f"""
WITH rows AS (SELECT line_no, code, text, 'all' AS split FROM news_corpus WHERE text IS NOT NULL),
{_TOKENS}
SELECT line_no, bucket, count FROM bc
"""

TOKENIZE_SQL = """
WITH rows AS (SELECT line_no, code, text, 'all' AS split FROM news_corpus WHERE text IS NOT NULL),
""" + _TOKENS.split("filt AS")[0].rstrip().rstrip(",") + """
SELECT line_no, words FROM tok
"""

REMOVE_STOP_WORDS_SQL = """
WITH rows AS (SELECT line_no, code, text, 'all' AS split FROM news_corpus WHERE text IS NOT NULL),
""" + _TOKENS.split("cnt AS")[0].rstrip().rstrip(",") + """
SELECT line_no, filtered FROM filt
"""

CODE_BACKFILL_SQL = nb_sql(
    CORPUS_ROWS_SQL + " UNION ALL SELECT line_no, code, text, 'gap' AS split FROM news_corpus WHERE code IS NULL AND text IS NOT NULL", "gap"
) + """,
votes AS (SELECT text, code FROM (SELECT text, code, count(*) AS n FROM news_corpus WHERE code IS NOT NULL AND text IS NOT NULL GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY text ORDER BY n DESC, code) = 1),
f AS (SELECT nb.line_no, coalesce(v.code, nb.predicted_code) AS code, CASE WHEN v.code IS NULL THEN 'model' ELSE 'copy' END AS source,
             CASE WHEN v.code IS NULL THEN nb.probability END AS probability
      FROM nb JOIN news_corpus c ON nb.line_no = c.line_no LEFT JOIN votes v ON c.text = v.text)
SELECT f.line_no, f.code, s.category, f.source, f.probability FROM f LEFT JOIN section_names s ON f.code = s.code
"""
