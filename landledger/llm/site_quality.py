"""Quality of documents from their words and from the sites they come from.

A logistic regression on words gives each document's own evidence. Its L1
penalty keeps the few words that matter, so that one insult in a long text is
not outweighed by many ordinary words. Sites are
judged by hierarchical empirical Bayes: the mean of a path's documents is
shrunk towards its host, and the host's towards the whole corpus, by weights
estimated from how much hosts really differ. Sparse sites so stay near the
global mean, and a document's evidence is shifted by its site's odds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.operators.joins import join_on_keys
from landledger.session import reliable_checkpoint, work_path

# Labelled documents that the classifier is fitted on, chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
# Words that the classifier knows: at most so many, each in at least so many labelled documents.
VOCABULARY = 1 << 16
LEAST_DOCUMENTS = 5
REGULARISATION = 0.001
WORD = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+"
# Bounds of the prior weight, in documents.
LEAST_WEIGHT, MOST_WEIGHT = 10.0, 10_000.0


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``words``: its words, numbers and runs of other marks.

    Three more entries, with a space in them, stand for any text, for the tenths
    of words that are distinct and for the tenths that repeat the word before.
    """
    found = docs.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).drop("text")
    again = F.filter("words", lambda word, i: (i > 0) & (word == F.get("words", i - 1)))
    tenths = [F.concat_ws(" ", F.lit(name), F.floor(10 * F.size(part) / F.greatest(F.size("words"), F.lit(1))))
              for name, part in (("distinct", F.array_distinct("words")), ("again", again))]
    return found.withColumn("words", F.concat("words", F.array(F.lit("any text"), *tenths)))


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Fit on up to ``rows`` labelled documents; labels has doc_id and good (0 or 1).

    Each word counts once per text, and good and bad documents weigh the same
    in total. None without labelled documents.
    """
    chosen = (labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # at most ``rows`` pairs of numbers
    training = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    training = reliable_checkpoint(with_words(training).select("words", F.col("label").cast("double")))
    n, good = training.agg(F.count("*"), F.sum("label")).first()
    if not n:
        return None
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, binary=True,
                             minDF=min(LEAST_DOCUMENTS, n)).fit(training)
    weight = F.when(F.col("label") == 1, n / max(good, 1)).otherwise(n / max(n - good, 1))
    fit = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=REGULARISATION,
                             elasticNetParam=1.0, maxIter=50, standardization=False)
    # A fitted model keeps its training data and, with them, the session, which tasks cannot receive. A stored one does not.
    path = work_path(docs.sparkSession, "document-classifier")
    fit.fit(counts.transform(training).withColumn("weight", weight)).write().save(path)
    return PipelineModel([counts, LogisticRegressionModel.load(path)])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_weight(groups: DataFrame) -> Column:
    """Weight of the prior mean in documents, by moments, from groups (n, mean, var) of one level.

    The spread of group means beyond chance tells how far groups differ.
    """
    total = F.sum("n")
    centre = F.sum(F.col("n") * F.col("mean")) / total
    spread = F.sum(F.col("n") * F.col("mean") * F.col("mean")) / total - centre * centre
    within = F.sum(F.col("n") * F.col("var")) / total
    chance = F.sum("var") / total
    weight = within / F.greatest(spread - chance, F.lit(1e-9))
    return F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), F.coalesce(weight, F.lit(MOST_WEIGHT))))


def site_posteriors(scores: DataFrame) -> DataFrame:
    """(host, path, shift): log-odds of each site against the corpus, from scores (host, path, p)."""
    paths = scores.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.avg("p").alias("mean"), F.var_pop("p").alias("var"))
    square = F.col("var") + F.col("mean") * F.col("mean")
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * square) / F.sum("n")).alias("square"))
    hosts = hosts.select("host", "n", "mean", F.greatest(F.col("square") - F.col("mean") ** 2, F.lit(0.0)).alias("var"))
    mean, host_weight = hosts.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n"), _prior_weight(hosts)).first()
    path_weight = paths.agg(_prior_weight(paths)).first()[0]
    if mean is None:
        return paths.select("host", "path", F.lit(0.0).alias("shift"))
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    own = (F.col("n") * F.col("mean") + host_weight * F.lit(mean)) / (F.col("n") + host_weight)
    posterior = (F.col("n") * F.col("mean") + path_weight * F.col("host_mean")) / (F.col("n") + path_weight)
    return (join_on_keys(paths, hosts.select("host", own.alias("host_mean")), ["host"])
            .select("host", "path", (_logit(posterior) - _logit(F.lit(mean))).alias("shift")))


def judge_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                  rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text_odds, site_odds, quality, kept) per row of ``docs`` (doc_id, text, ``host``, ``path``).

    ``labels`` has doc_id and good (0 or 1). quality is the probability of a
    good document and kept says whether it reaches one half. Null texts count
    as empty, null hosts and paths as sites of their own. Repeated rows are
    all judged; other columns are ignored. With one kind of label only, every
    document is of that kind; without labelled documents, quality is one half.
    """
    model = fit_classifier(docs, labels, rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.col(host).alias("host"), F.col(path).alias("path"))
    p = vector_to_array("probability")[1] if model else F.lit(0.5)
    scores = reliable_checkpoint((model.transform(with_words(texts)) if model else texts).select(
        "doc_id", "host", "path", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p)).alias("p")))
    odds = join_on_keys(scores, site_posteriors(scores), ["host", "path"]).select(
        "doc_id", _logit(F.col("p")).alias("text_odds"), F.col("shift").alias("site_odds"))
    quality = 1 / (1 + F.exp(-(F.col("text_odds") + F.col("site_odds"))))
    return odds.withColumn("quality", quality).withColumn("kept", F.col("quality") >= 0.5)
