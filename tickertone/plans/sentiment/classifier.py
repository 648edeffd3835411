"""Train a sentiment classifier on reader-labelled headlines to capture wording that a lexicon would miss."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import utc_midnight
from tickertone.functions.values import preference_rank
from tickertone.models.shared import training_partition_count
from tickertone.session import checkpoint_frame, get_job_dir
from tickertone.sources import files
from tickertone.sources.landing import read_table
from tickertone.sources.tables import VersionedTable

LABELS = ("negative", "neutral", "positive")
HASH_BUCKETS = 2**15
REG_PARAM = 0.01
RESULT_SCHEMA = (
    "source string, item_id bigint, label string, p_negative double, p_neutral double, p_positive double,"
    " prediction string, sentiment double"
)


def train_headline_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Train and save a classifier on labelled headlines, then reload it and score the test set and all news.

    The test set is the examples labelled on or after ``test_from``, excluding headlines seen in training.
    Per-label and overall (``all``) accuracy is written to ``test_accuracy``. The result is empty unless
    the training set contains all three labels.
    """
    job_dir = get_job_dir(spark, "train_headline_classifier", out_dir)
    labelled_headlines = read_table(spark, data_dir, "labelled_headlines")
    examples = labelled_headlines.filter(
        F.col("label").isin(*LABELS) & (F.col("headline") != "")
    ).distinct()
    is_train = F.col("labelled_at") < utc_midnight(F.lit(test_from))
    model = fit_classifier(examples.filter(is_train))
    if model is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    model_path = files.next_version_path(spark, f"{job_dir}/headline_classifier")
    model.save(model_path)
    files.write_text(spark, f"{model_path}/_SUCCESS", "")

    train_headlines = examples.filter(is_train).select("headline").distinct()
    test_examples = examples.filter(~is_train).join(
        train_headlines, "headline", "left_anti"
    )
    news = (
        read_table(spark, data_dir, "headlines")
        .select("item_id", "headline")
        .distinct()
    )
    items = test_examples.select(
        F.lit("test").alias("source"),
        F.col("label_id").alias("item_id"),
        "label",
        "headline",
    )
    items = items.unionByName(
        news.withColumn("source", F.lit("news")), allowMissingColumns=True
    )
    scored = classify_headlines(items, f"{job_dir}/headline_classifier").drop(
        "headline"
    )

    is_correct = (F.col("prediction") == F.col("label")).cast("int").alias("is_right")
    test_results = scored.filter("source = 'test'").select("label", is_correct)
    report = test_results.rollup("label").agg(
        F.count("*").alias("n_test"), F.avg("is_right").alias("accuracy")
    )
    VersionedTable(spark, f"{job_dir}/test_accuracy", ["label"]).replace(
        report.fillna("all")
    )
    return scored


def fit_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on hashed unigrams and bigrams of the words and symbols in each ``headline``.

    The model includes its text preprocessing stages. Return None unless all ``LABELS`` occur in ``label``.
    """
    label_counts = dict(examples.groupBy("label").count().collect())
    if label_counts.keys() != set(LABELS):
        return None
    preprocessor = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="_text",
                outputCol="_words",
                pattern=r"(?U)\w[\w'’-]*+|\S",
                gaps=False,
            ),
            NGram(inputCol="_words", outputCol="_pairs"),
            HashingTF(
                inputCol="_words",
                outputCol="_word_marks",
                numFeatures=HASH_BUCKETS,
                binary=True,
            ),
            HashingTF(
                inputCol="_pairs",
                outputCol="_pair_marks",
                numFeatures=HASH_BUCKETS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["_word_marks", "_pair_marks"], outputCol="_marks"
            ),
        ]
    ).fit(examples)
    repartitioned = examples.repartition(
        training_partition_count(sum(label_counts.values())), *examples.columns
    )
    train_df = repartitioned.select(
        F.col("headline").alias("_text"),
        preference_rank(F.col("label"), LABELS).alias("_class"),
    )
    estimator = LogisticRegression(
        featuresCol="_marks",
        labelCol="_class",
        predictionCol="",
        rawPredictionCol="",
        probabilityCol="_chances",
        regParam=REG_PARAM,
        elasticNetParam=0.5,
        maxIter=40,
    )
    model = estimator.fit(
        checkpoint_frame(preprocessor.transform(train_df).select("_marks", "_class"))
    )
    return PipelineModel([*preprocessor.stages, model])


def classify_headlines(headlines: DataFrame, model_dir: str) -> DataFrame:
    """Add class probabilities, the most likely label as ``prediction`` and a ``sentiment`` score using a saved model.

    Ties are broken by the order of ``LABELS``. A null or empty headline is neutral with probability 1.
    """
    model_path = files.latest_version_path(headlines.sparkSession, model_dir)
    if model_path is None:
        raise FileNotFoundError(f"No model has been saved in {model_dir}")
    scored = PipelineModel.load(model_path).transform(
        headlines.withColumn("_text", F.coalesce("headline", F.lit("")))
    )
    neutral_probs = F.lit([float(label == "neutral") for label in LABELS])
    probs = F.col("_chances")
    scored = scored.withColumn(
        "_chances",
        F.when(F.col("_text") == "", neutral_probs).otherwise(vector_to_array(probs)),
    )
    return scored.select(
        *headlines.columns,
        *(probs[index].alias(f"p_{label}") for index, label in enumerate(LABELS)),
        F.get(
            F.lit(list(LABELS)), F.array_position(probs, F.array_max(probs)) - 1
        ).alias("prediction"),
        (probs[LABELS.index("positive")] - probs[LABELS.index("negative")]).alias(
            "sentiment"
        ),
    )
