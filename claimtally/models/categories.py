"""Predict a company's plan category from its name, state and claim size.

Each company is represented as a bag of features: name tokens, state and coarse size buckets. The model is naive
Bayes, stored as a table of feature counts per category and applied with a join. The vocabulary size is not capped,
so every feature is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    size,
    split,
    transform,
    when,
)

from claimtally.functions.text import fold, undo_double_encoding
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize

# Additive smoothing, so that a feature unseen in a category doesn't give that category zero probability.
_SMOOTHING = 0.2
# Every company has this feature. Its counts equal the category sizes, and it joins each company to every category.
_BIAS_FEATURE = "company"


def _with_features(records: DataFrame, claims_lines: DataFrame) -> DataFrame:
    sizes = claims_lines.groupBy(col("reg_ans").alias("RegistroANS")).agg(
        avg(log("ValorDespesas")).alias("size")
    )
    joined_df = skew_aware_join(
        records, sizes, "RegistroANS", "left", split_left=["CNPJ"]
    )
    name = undo_double_encoding(coalesce("RazaoSocial", lit("")))["text"]
    name_tokens = array_remove(transform(split(name, r"\s+"), fold), "")
    # Size buckets overlap so that similar values on either side of a boundary still share a feature.
    categorical_features = expr(
        f"""array_compact(array(
        '{_BIAS_FEATURE}', 'state:' || upper(trim(UF)), 'size:' || floor(size), 'size~' || floor(size + 0.5)))"""
    )
    return joined_df.select(
        *records.columns, array_union(name_tokens, categorical_features).alias("clues")
    )


def _predict_categories(inference_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the most likely category and its probability per ``CNPJ``. Features unseen in training are ignored."""
    vocab_size = counts.select("clue").distinct().count()
    categories = counts.groupBy("label").agg(
        log(F.max("count")).alias("prior"),
        log(F.sum("count") / _SMOOTHING + vocab_size).alias("cost_per_clue"),
    )
    features = inference_df.select("CNPJ", explode("clues").alias("clue"))
    # Decimal sums are order-independent, so ties don't depend on the partitioning.
    log_weight = log1p(col("count") / _SMOOTHING).cast("decimal(18,12)")
    matched_df = skew_aware_join(features, counts, "clue", split_left=["CNPJ"])
    known_features = matched_df.withColumn(
        "n_known", size(collect_set("clue").over(Window.partitionBy("CNPJ")))
    )
    label_weights = known_features.groupBy("CNPJ", "n_known", "label").agg(
        F.sum(log_weight).alias("support")
    )
    scored_df = skew_aware_join(
        label_weights, materialize(categories), "label", split_left=["CNPJ"]
    ).withColumn("score", expr("prior + support - n_known * cost_per_clue"))
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("CNPJ")))
    return (
        scored_df.withColumn("odds", odds)
        .groupBy("CNPJ")
        .agg(
            expr("min_by(label, (-score, label)) AS predicted"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )


def propose(records: DataFrame, claims_lines: DataFrame, held_out: Column) -> DataFrame:
    """Predict ``Modalidade`` for unlabelled companies and for labelled ones in the ``held_out`` test set.

    ``records`` must have one row per tax key. Held-out labels are never used in training. If the training set is
    empty, prediction and confidence are null.
    """
    subset = (
        when(col("Modalidade").isNull(), "missing")
        .when(held_out, "test")
        .otherwise("train")
    )
    dataset = materialize(
        _with_features(records, claims_lines).select(
            "CNPJ", subset.alias("subset"), "Modalidade", "clues"
        )
    )
    train_df = dataset.filter("subset = 'train'")
    inference_df = dataset.filter("subset != 'train'")
    counts = (
        train_df.selectExpr("explode(clues) AS clue", "Modalidade AS label")
        .groupBy("clue", "label")
        .count()
    )
    return inference_df.drop("clues").join(
        _predict_categories(inference_df, materialize(counts)), "CNPJ", "left"
    )
