"""Text classifiers and spatial clustering with Spark ML.

Features are hashed character n-grams and words, so the feature space has a
fixed size whatever the data; multinomial naive Bayes trains in one
aggregation pass over the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (CountVectorizer, HashingTF, NGram, StopWordsRemover, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import collapse_whitespace, strip_whitespace

NUM_FEATURES = 1 << 16


def with_tokens(df: DataFrame, text_col: str, out_col: str = "_tokens", char_grams: bool = True) -> DataFrame:
    """Add the words and (unless ``char_grams`` is false) the character 1-, 2-
    and 3-grams (padded at the text edges) of a lower-cased text as one token
    array."""
    t = F.lower(strip_whitespace(collapse_whitespace(F.col(text_col))))
    if not char_grams:
        words = F.filter(F.split(F.regexp_replace(t, "[^\\p{L}\\p{N}]+", " "), " "), lambda w: F.length(w) > 0)
        return df.withColumn(out_col, F.transform(words, lambda w: F.concat(F.lit("w:"), w)))
    prepared = df.withColumn("_words", F.filter(F.split(t, " "), lambda w: F.length(w) > 0)) \
                 .withColumn("_chars", F.split(F.concat(F.lit(" "), t, F.lit(" ")), ""))
    prepared = NGram(n=2, inputCol="_chars", outputCol="_bi").transform(prepared)
    prepared = NGram(n=3, inputCol="_chars", outputCol="_tri").transform(prepared)
    tokens = F.concat(F.transform("_words", lambda w: F.concat(F.lit("w:"), w)), "_chars", "_bi", "_tri")
    return prepared.withColumn(out_col, tokens).drop("_words", "_chars", "_bi", "_tri")


def train_text_classifier(train: DataFrame, text_col: str, label_col: str,
                          smoothing: float = 0.5, num_features: int = NUM_FEATURES,
                          char_grams: bool = True, model_type: str = "multinomial") -> PipelineModel:
    """Fit tokens -> hashed counts -> naive Bayes on (text, label) rows."""
    prepared = with_tokens(train, text_col, char_grams=char_grams)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="skip"),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing,
                   modelType=model_type, predictionCol="_pred", probabilityCol="_prob",
                   rawPredictionCol="_raw"),
    ])
    return pipeline.fit(prepared)


def predict_labels(model: PipelineModel, df: DataFrame, text_col: str,
                   out_col: str = "predicted", confidence_col: str | None = None,
                   char_grams: bool = True) -> DataFrame:
    """Add the predicted label (and optionally its probability) to each row."""
    labels = model.stages[0].labels
    label_arr = F.array(*[F.lit(x) for x in labels])
    # The label indexer is only needed for training.
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(with_tokens(df, text_col, char_grams=char_grams))
    out = scored.withColumn(out_col, F.get(label_arr, F.col("_pred").cast("int")))
    if confidence_col:
        out = out.withColumn(confidence_col, F.array_max(vector_to_array("_prob")))
    return out.drop("_tokens", "_features", "_raw", "_prob", "_pred", "_label")


def accuracy(predicted: DataFrame, label_col: str, pred_col: str) -> float:
    row = predicted.agg(F.avg((F.col(label_col) == F.col(pred_col)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def code_point_sum(text: Column) -> Column:
    """Sum of the Unicode code points of each text."""
    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), lambda total, c: total + F.ascii(c))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Coordinates on the unit sphere, so k-means distances follow the globe."""
    rad = math.pi / 180
    return [F.cos(lat * rad) * F.cos(lon * rad), F.cos(lat * rad) * F.sin(lon * rad), F.sin(lat * rad)]


def hotspots(points: DataFrame, k: int = 12, seed: int = 42) -> DataFrame:
    """K-means clusters of (``lon``, ``lat``) points: ``cluster, posts,
    center_lon, center_lat`` (the mean of the members' positions)."""
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    pts = points.select("lon", "lat", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    feats = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_v").transform(pts)
    model = KMeans(featuresCol="_v", predictionCol="cluster", k=k, seed=seed).fit(feats)
    members = model.transform(feats)
    deg = 180 / math.pi
    return (members.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("_x").alias("x"), F.avg("_y").alias("y"),
                 F.avg("_z").alias("z"))
            .select("cluster", "posts",
                    (F.atan2("y", "x") * deg).alias("center_lon"),
                    (F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2)) * deg).alias("center_lat")))


STOP_WORD_LANGUAGES = ("english", "french", "german", "italian", "portuguese", "spanish")


def train_topics(words: DataFrame, words_col: str, k: int = 10, vocabulary: int = 20_000,
                 seed: int = 42) -> PipelineModel:
    """Fit ``k`` topics on rows of word arrays: counts of the most frequent
    words, common function words left out, and an online topic model."""
    stop = [w for lang in STOP_WORD_LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(lang)]
    return Pipeline(stages=[
        StopWordsRemover(inputCol=words_col, outputCol="_kept", stopWords=stop),
        CountVectorizer(inputCol="_kept", outputCol="_counts", vocabSize=vocabulary),
        LDA(featuresCol="_counts", topicDistributionCol="_topics", k=k, maxIter=20, seed=seed),
    ]).fit(words)


def topic_terms(model: PipelineModel, terms: int = 8) -> DataFrame:
    """``topic, terms``: the words that weigh most in each topic."""
    vocabulary = F.array(*[F.lit(w) for w in model.stages[1].vocabulary])
    return model.stages[2].describeTopics(terms).select(
        "topic", F.transform("termIndices", lambda i: F.get(vocabulary, i)).alias("terms"))


def topic_weights(model: PipelineModel, words: DataFrame) -> DataFrame:
    """Add ``weights``, each row's share of every topic."""
    return model.transform(words).withColumn("weights", vector_to_array("_topics")).drop("_kept", "_counts", "_topics")
