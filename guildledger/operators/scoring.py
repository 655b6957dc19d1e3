"""Harm-category scores for message and reply text from a model trained on Spark.

Texts that people judged are the training rows. One logistic
model covers every category: each token is crossed with the category, so a
single distributed training pass learns per-category weights, and scoring is
a vectorised transform over any number of texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _crossed(words: Column, category: Column) -> Column:
    """Each word tagged with the category, plus the category's own bias token."""
    crossed = F.transform(words, lambda w: F.concat(category, F.lit("|"), w))
    return F.concat(F.array(F.concat(category, F.lit("|"))), crossed)


def _crossed_tokens(text: Column, category: Column) -> Column:
    return _crossed(_words(text), category)


def categories_of(labels: DataFrame, max_categories: int = 1_000) -> list[str]:
    """The harm categories that people named in ``labels``.

    They become columns of the model's input, so more than ``max_categories`` is taken
    for bad input and raises.
    """
    named = labels.select(F.explode("harms").alias("category")).where("category is not null").distinct()
    rows = named.limit(max_categories + 1).collect()
    if len(rows) > max_categories:
        raise ValueError(f"more than {max_categories} harm categories")
    return sorted(row.category for row in rows)


def labelled_examples(labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """(text_id, category, text, label) for every judged text and category, 1.0 where it applies."""
    return (
        labels.where(F.col("harms").isNotNull())
        .dropDuplicates(["text_id"])
        .select("text_id", "text", "harms", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
        .select(
            "text_id",
            "category",
            "text",
            F.coalesce(F.array_contains("harms", F.col("category")), F.lit(False)).cast("double").alias("label"),
        )
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", _crossed_tokens(F.col("text"), F.col("category")))


def train_scorer(
    examples: DataFrame, reg_param: float = 0.001, max_iter: int = 30, max_examples: int = 5_000_000
) -> PipelineModel:
    """Fit the crossed-token logistic model on (category, text, label) rows.

    Each of up to ``max_iter`` passes reads all training rows, so of more than
    ``max_examples`` rows a random sample of about that size is used.
    """
    rows = examples.count()
    if rows > max_examples:
        examples = examples.sample(max_examples / rows, seed=0)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=reg_param,
                elasticNetParam=0.0,
                maxIter=max_iter,
            ),
        ]
    )
    return pipeline.fit(_with_tokens(examples))


def score_texts(model: PipelineModel, texts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Probability of harm per text and category; ``texts`` has (source, id, text)."""
    cats = F.array(*[F.lit(c) for c in categories])
    # Split each text once, then cross its words with every category.
    words = texts.select("source", "id", _words(F.col("text")).alias("_words"))
    rows = words.select("source", "id", "_words", F.explode(cats).alias("category")).select(
        "source", "id", "category", _crossed(F.col("_words"), F.col("category")).alias("tokens")
    )
    scored = model.transform(rows)
    return scored.select(
        "source",
        "id",
        "category",
        vector_to_array("probability")[1].alias("score"),
    )
