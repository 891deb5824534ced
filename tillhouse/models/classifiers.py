"""Two classifiers for rows with ``tokens``, ``label`` and ``split`` columns. Both fit on the ``train`` split only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.posteriors import predict_labels
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import most_frequent
from tillhouse.scratch import stage
from tillhouse.session import get_shuffle_partitions

# Jelinek-Mercer smoothing: the weight of the overall token distribution in each label's, to avoid zero probabilities.
SMOOTHING = 0.1

# The number of pseudo-counterexamples added when computing the confidence of a decision list rule.
CONFIDENCE_PSEUDO_COUNT = 3

# Naive Bayes hashes examples into groups of at most roughly this many tokens. A task scores one group at a time.
TOKENS_PER_GROUP = 500_000


def naive_bayes(examples: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a ``predicted`` label and its ``confidence``. Suited to many weakly predictive tokens.

    Rows that match on all other columns are merged into one example. The model is a table with one row per observed
    (token, label) pair, so it supports any number of labels. With this smoothing, a token has the same likelihood
    under every label it never occurred with. Each example is therefore scored only against its tokens' labels and
    the majority label, while the remaining labels contribute to the confidence through their priors.

    (example, label) pairs are never shuffled: each group of examples is cogrouped with the model rows for its
    tokens, with labels encoded as integers, and the task emits only the most likely label for each example.
    """
    key_columns = examples.drop("tokens").columns
    examples = stage(
        examples.groupBy(*key_columns).agg(
            F.flatten(F.collect_list("tokens")).alias("tokens")
        )
    )
    training = examples.filter("split = 'train'")
    labels = training.groupBy("label").agg(
        F.count("*").alias("examples"), F.sum(F.size("tokens")).alias("tokens")
    )
    labels = stage(
        labels.orderBy("label").withColumn("_code", F.monotonically_increasing_id())
    )
    total_examples, total_tokens, majority_code, majority_count = labels.agg(
        F.sum("examples"),
        F.sum("tokens"),
        most_frequent(F.col("_code"), "examples"),
        F.max("examples"),
    ).first()
    if not total_examples:
        return examples.select(*key_columns).selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    pair_counts = stage(
        training.select("label", F.explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    token_frequencies = pair_counts.groupBy("token").agg(
        (F.sum("count") / total_tokens).alias("overall")
    )
    lift = F.col("count") / F.col("tokens") / F.col("overall")
    model = lookup(
        lookup(pair_counts, labels, ["label"], "inner"),
        token_frequencies,
        ["token"],
        "inner",
    ).select(
        "token",
        F.col("_code").alias("code"),
        (F.col("examples") / total_examples).alias("prior"),
        F.log1p(lift * (1 - SMOOTHING) / SMOOTHING).alias("weight"),
    )
    scored = stage(
        _score_examples(
            examples, stage(model), majority_code, majority_count / total_examples
        )
    )
    label_names = labels.select("_code", F.col("label").alias("predicted"))
    return lookup(scored, label_names, ["_code"], "inner").select(
        *key_columns, "predicted", "confidence"
    )


def decision_list(examples: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the label ``predicted`` by the row's most predictive token (Yarowsky, ACL 1994).

    Expects distinct rows, and suits data where one token may be decisive and hundreds of others are noise. Every
    row also gets the empty token, a lowest-confidence fallback rule that predicts the majority label.
    """
    key_columns = examples.drop("tokens").columns
    tokens = stage(examples).select(
        *key_columns,
        F.explode(F.array_append(F.array_distinct("tokens"), "")).alias("token"),
    )
    pair_counts = tokens.filter("split = 'train'").groupBy("token", "label").count()
    confidence = F.when(
        F.col("token") != "",
        F.max("count") / (F.sum("count") + CONFIDENCE_PSEUDO_COUNT),
    ).otherwise(0.0)
    rule = F.struct(
        confidence, most_frequent(F.col("label"), "count").alias("label")
    ).alias("rule")
    matched_rules = lookup(tokens, pair_counts.groupBy("token").agg(rule), ["token"])
    return matched_rules.groupBy(*key_columns).agg(
        F.max("rule")["label"].alias("predicted")
    )


def _score_examples(
    examples: DataFrame, model: DataFrame, majority_code: int, majority_prior: float
) -> DataFrame:
    """Replace ``tokens`` with the ``_code`` of the most likely label and its ``confidence``."""
    total_size = examples.select(F.sum(F.size("tokens") + 1)).first()[0]
    n_groups = max(
        get_shuffle_partitions(examples.sparkSession),
        total_size // TOKENS_PER_GROUP + 1,
    )
    example_keys = examples.drop("tokens")
    bucketed = examples.withColumn(
        "_group", F.pmod(F.xxhash64(*example_keys.columns), F.lit(n_groups))
    )
    group_tokens = bucketed.select(
        F.col("_group").alias("group"), F.explode("tokens").alias("token")
    ).distinct()
    cogrouped = bucketed.groupBy("_group").cogroup(
        group_tokens.join(model, "token").groupBy("group")
    )
    return cogrouped.applyInArrow(
        lambda group, weights: predict_labels(
            group.drop_columns("_group"), weights, majority_code, majority_prior
        ),
        example_keys.selectExpr(
            "*", "bigint(NULL) AS _code", "double(NULL) AS confidence"
        ).schema,
    )
