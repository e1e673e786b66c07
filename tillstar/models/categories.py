"""Suggest categories for uncategorized products, whose sales are dropped by the fact load."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import fold
from tillstar.models.probability import log_size
from tillstar.operators.joins import lookup_join
from tillstar.storage.scratch import materialize
from tillstar.warehouse.dimensions import build_category_lookup
from tillstar.warehouse.star import StarSnapshot

HOLDOUT_MODULUS = 5

# Feature hashing keeps the model size fixed without dropping any terms.
_TERM_BUCKETS = 1 << 16
_SMOOTHING = 1.0


def suggest_categories(star: StarSnapshot) -> DataFrame:
    """Predict missing product categories using naive Bayes on product name and price band.

    Every fifth product id is held out of training and also scored, to measure accuracy.
    """
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}{2,}"), 0)
    price_band = F.concat(F.lit("price:"), F.floor(2 * log_size("price")))
    features_df = star.products.select(
        "product_key",
        fold("category").alias("folded_name"),
        (F.col("product_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        F.array_append(words, price_band).alias("terms"),
    )
    products_df = materialize(
        lookup_join(
            features_df,
            build_category_lookup(star.categories),
            ["folded_name"],
            "product_key",
            "left",
        )
    )
    is_train = F.isnotnull("category_key") & ~F.col("held_out")
    train_df = products_df.filter(is_train)
    scoring_df = products_df.filter(~is_train).withColumnRenamed(
        "category_key", "known_category_key"
    )

    if train_df.isEmpty():
        predictions_df = scoring_df.withColumns(
            {"predicted": F.lit(None), "confidence": F.lit(None)}
        )
    else:
        label_indexer = StringIndexer(inputCol="category_key", outputCol="label").fit(
            train_df
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS
        )
        (vocab_size,) = (
            train_df.select(F.explode("terms"))
            .agg(F.approx_count_distinct("col"))
            .first()
        )
        # Scale the smoothing so that empty hash buckets do not inflate its total weight.
        smoothing = _SMOOTHING * min(vocab_size / _TERM_BUCKETS, 1)
        pipeline = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=smoothing)])
        model = pipeline.fit(label_indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        )
        predictions_df = label_decoder.transform(
            model.transform(scoring_df)
        ).withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
    return predictions_df.selectExpr(
        "product_key",
        "known_category_key",
        "bigint(predicted) AS predicted_category_key",
        "double(confidence) AS confidence",
    )
