"""Toxicity scores from gradient-boosted trees over dense text features.

Labelled texts are split three ways by a hash of their key. The first part teaches
a lexicon: word beginnings that toxic texts hold far more often than others, so
inflected and compounded forms count too. The second part fits the trees on
lexicon densities, closeness to second-person words, and rates of capitals,
punctuation and obfuscated words. The third part calibrates the trees' output by
isotonic regression. Keys, labels and sources are never features.

At most about ``LABELLED_ROWS`` labelled texts are used, drawn by hash; scoring
covers every text and is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.toxic_features import STEMS, STRONG, WEAK, stem_counts, text_features
from ridgeline.session import ensure_checkpoint_dir, ship_package

LABELLED_ROWS = 24_000
LEXICON_ROWS = 20_000
THRESHOLD = 0.3


def learn_lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Log odds of word beginnings under each toxic root, from rows (text, label)."""
    sizes = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = (sizes[0] or 0) + 1, sizes[1] - (sizes[0] or 0) + 1
    counts = labelled.select("text", "label").mapInArrow(stem_counts, "stem binary, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    counts = counts.filter("toxic + clean >= 3").select("stem", "toxic", odds.alias("odds"), F.substring("stem", 1, STEMS[0]).alias("root")).checkpoint()
    roots = counts.filter((F.col("odds") >= WEAK) & (F.col("toxic") >= 3) & (F.col("stem") == F.col("root"))).select("root")
    rows = counts.join(roots, "root", "left_semi").orderBy(F.desc("toxic"), "stem").limit(LEXICON_ROWS).collect()
    return {bytes(r["stem"]): r["odds"] for r in rows}


def _share(salt: int) -> Column:
    """A number in [0, 1) that depends on the id alone."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_003)) / 1_000_003


def with_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with a column ``toxicity``: struct(score, predicted), learned from ``labels`` (key, label).

    ``score`` estimates the probability of label 1; ``predicted`` is 1 from
    ``threshold`` on. Rows of ``labels`` with a null label are ignored. Null and
    empty texts have all features 0 and get the score of such texts. If the
    labelled texts lack one of the classes, every score is the share of label 1
    among them, or 0 without any. A column ``toxicity`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    known = labels.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label")).filter("label is not null")
    drawn = known.filter(_share(1) < LABELLED_ROWS / max(1, known.count()))
    labelled = texts.join(F.broadcast(drawn), "id").withColumn("part", _share(2)).checkpoint()

    measured = text_features(learn_lexicon(labelled.filter("part < 0.5")))
    rows = labelled.filter("part >= 0.5").select(
        array_to_vector(measured("text")).alias("features"), F.col("label").cast("double").alias("label"), "part"
    ).coalesce(4).checkpoint()
    trees, rest = rows.filter("part < 0.8"), rows.filter("part >= 0.8")
    whole = F.struct(*(F.col(c) for c in docs.columns if c != "toxicity")).alias("doc")
    if trees.select("label").distinct().count() < 2 or rest.isEmpty():
        share = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = docs.select(whole, F.lit(float(share)).alias("score"))
    else:
        model = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, maxBins=64, minInstancesPerNode=5, seed=7).fit(trees)

        def raw(frame: DataFrame) -> DataFrame:
            return model.transform(frame).withColumn("raw", vector_to_array("probability")[1])

        isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(rest).select("raw", "label"))
        scored = isotonic.transform(raw(docs.select(whole, array_to_vector(measured(F.col(text))).alias("features"))))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc.*", F.struct("score", predicted).alias("toxicity"))


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic, learned from three quarters of ``labels``."""
    return with_toxicity(docs, labels.filter(~_held_out())).filter("toxicity.predicted = 0").select(*docs.columns)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity; a quarter of the ids is held out of all learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), labels.filter(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "toxicity.score", "toxicity.predicted")
