"""Posting classifiers learnt from reviewer labels (Spark ML, trained and applied on the cluster).

Features come only from a posting's title, teaser and sector: words hashed into a
fixed-width vector and weighted by inverse document frequency, plus counts of the
domain vocabularies found in each field, then a regularized logistic regression. A deterministic fifth of the labelled urls (chosen from the url
text alone) is held out; the stored model carries its held-out accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.text import found_terms
from joblake.plans.silver import silver_from_tables
from joblake.plans.silver_reports import majority_label
from joblake.sources import tables

FAMILIES = ("data", "developpement", "infrastructure", "support", "gestion_projet_it", "non_tech")
HELD_OUT_PERCENT = 20
#: Labelled postings up to which a partition is filled before training uses more partitions than there are cores.
TRAINING_ROWS = 50_000


def held_out(url: Column, percent: int = HELD_OUT_PERCENT) -> Column:
    """True for a fixed `percent` of urls, decided by a hash of the url text alone."""
    return F.pmod(F.xxhash64(url), F.lit(100)) < percent


def _hits(text: Column, terms) -> Column:
    return F.size(found_terms(text, terms)).cast("double")


# Counts of domain vocabulary found in each field: they let a small labelled set
# generalize to titles whose words it has not seen.
DOMAIN_FEATURES = ("kw_title", "kw_teaser", "flag_title", "flag_teaser", "flag_sector", "skills_teaser")


def posting_text(df: DataFrame) -> DataFrame:
    """Adds the text the word features read and the domain-vocabulary counts."""
    out = df.withColumn("text", F.lower(F.concat_ws(" ", F.coalesce("titre", F.lit("")),
                                                    F.coalesce("description", F.lit("")),
                                                    F.coalesce("secteur", F.lit("")))))
    return out.select(
        "*",
        _hits(F.col("titre"), D.TECH_KEYWORDS).alias("kw_title"),
        _hits(F.col("description"), D.TECH_KEYWORDS).alias("kw_teaser"),
        _hits(F.col("titre"), D.TECH_TITLE_TERMS).alias("flag_title"),
        _hits(F.col("description"), D.TECH_TEASER_TERMS).alias("flag_teaser"),
        _hits(F.col("secteur"), D.TECH_SECTOR_TERMS).alias("flag_sector"),
        _hits(F.col("description"), D.SKILLS).alias("skills_teaser"),
    )


HASHED_WORDS = 1 << 14


def _features() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", gaps=True, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASHED_WORDS),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", *DOMAIN_FEATURES], outputCol="features"),
    ]


def family_labels(labels: DataFrame) -> DataFrame:
    """Per url: the most frequent non-NULL job family; ties and urls with none are unlabelled."""
    counts = labels.where(F.col("job_family").isNotNull()).groupBy("url", "job_family").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("url").agg(F.max("n").alias("top"))
    winners = counts.join(best, "url").where(F.col("n") == F.col("top"))
    return winners.groupBy("url").agg(F.count(F.lit(1)).alias("k"), F.first("job_family").alias("family")).where(
        "k = 1").select("url", "family")


def gather_training_rows(labelled: DataFrame) -> DataFrame:
    """The same rows, stored in few partitions.

    Training reads all partitions over a hundred times. Few postings have labels, so spread as the postings are, each partition
    would cost a task for next to no rows.
    """
    cores = labelled.sparkSession.sparkContext.defaultParallelism
    return labelled.coalesce(max(cores, labelled.count() // TRAINING_ROWS)).persist()


def _accuracy(df: DataFrame, pred: str, label: str) -> float | None:
    row = df.agg(F.avg((F.col(pred) == F.col(label)).cast("double"))).first()
    return row[0] if row else None


def train_tech_classifier(silver: DataFrame, labels: DataFrame, model_dir: str) -> DataFrame:
    """Scores every silver posting with p_tech; stores the model and its held-out accuracy."""
    spark = silver.sparkSession
    docs = posting_text(silver.select("url", "titre", "description", "secteur", "is_tech_job"))
    docs = docs.join(majority_label(labels), "url", "left").withColumn("held_out", held_out(F.col("url")))
    docs = docs.persist()
    train = gather_training_rows(docs.where(F.col("label_tech").isNotNull() & ~F.col("held_out")).withColumn(
        "label", F.col("label_tech").cast("double")))
    lr = LogisticRegression(maxIter=100, regParam=0.1, standardization=False)
    model = Pipeline(stages=_features() + [lr]).fit(train)
    scored = model.transform(docs).withColumn("p_tech", vector_to_array("probability")[1])
    scored = tables.materialize(scored.select("url", "p_tech", (F.col("p_tech") >= 0.5).alias("is_tech_pred"), "held_out",
                                              "label_tech", "is_tech_job"))
    train.unpersist()
    docs.unpersist()
    test = scored.where(F.col("held_out") & F.col("label_tech").isNotNull())
    metrics = spark.createDataFrame(
        [("heldout_accuracy", _accuracy(test, "is_tech_pred", "label_tech")),
         ("heldout_accuracy_silver_flag", _accuracy(test, "is_tech_job", "label_tech")),
         ("heldout_rows", float(test.count()))], "metric string, value double")
    model.write().overwrite().save(f"{model_dir}/model")
    metrics.write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return scored.select("url", "p_tech", "is_tech_pred", "held_out")


def train_family_classifier(silver: DataFrame, labels: DataFrame, model_dir: str,
                            families=FAMILIES) -> DataFrame:
    """Predicts each silver posting's job family; stores the model with per-class held-out accuracy."""
    spark = silver.sparkSession
    docs = posting_text(silver.select("url", "titre", "description", "secteur"))
    docs = docs.join(family_labels(labels), "url", "left").withColumn("held_out", held_out(F.col("url")))
    docs = docs.persist()
    train = gather_training_rows(docs.where(F.col("family").isNotNull() & ~F.col("held_out")))
    indexer = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    lr = LogisticRegression(maxIter=100, regParam=0.1, family="multinomial", standardization=False)
    names = IndexToString(inputCol="prediction", outputCol="job_family_pred", labels=indexer.labels)
    fitted = Pipeline(stages=_features() + [lr, names]).fit(indexer.transform(train))
    scored = fitted.transform(docs)
    scored = scored.withColumn("confidence", F.array_max(vector_to_array("probability")))
    scored = tables.materialize(scored.select("url", "job_family_pred", "confidence", "held_out", F.col("family").alias("true_family")))
    train.unpersist()
    docs.unpersist()
    test = scored.where(F.col("held_out") & F.col("true_family").isNotNull())
    per_class = test.groupBy(F.col("true_family").alias("metric")).agg(
        F.avg((F.col("job_family_pred") == F.col("true_family")).cast("double")).alias("value"))
    tech = test.select((F.col("job_family_pred") != "non_tech").alias("pred"), (F.col("true_family") != "non_tech").alias("label"))
    overall = spark.createDataFrame(
        [("heldout_accuracy", _accuracy(test, "job_family_pred", "true_family")),
         ("heldout_accuracy_tech_or_not", _accuracy(tech, "pred", "label")),
         ("heldout_rows", float(test.count()))], "metric string, value double")
    fitted.write().overwrite().save(f"{model_dir}/model")
    overall.unionByName(per_class.select(F.concat(F.lit("heldout_accuracy_"), "metric").alias("metric"), "value")) \
        .write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return scored.select("url", "job_family_pred", "confidence", "held_out")


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


# ---- jobs over a tables folder -------------------------------------------------------------

def tech_offer_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = tables.new_run_dir(spark, "tech-classifier")
    return train_tech_classifier(silver_from_tables(spark, tables_dir), tables.posting_labels(spark, tables_dir), root)


def job_family_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = tables.new_run_dir(spark, "family-classifier")
    return train_family_classifier(silver_from_tables(spark, tables_dir), tables.posting_labels(spark, tables_dir),
                                   root)
