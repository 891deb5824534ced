"""Model tests using held-out accuracy, brute-force references and synthetic cases. All personal data is fictional."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.measure import measure_shuffle_bytes
from tests.odd_rows import AUGUST, CONSUMERS, EXTRACTS, TODAY, make_sale
from tillhouse.models.anomalies import detect_delivery_anomalies, score_deliveries
from tillhouse.models.classifiers import SMOOTHING, decision_list, naive_bayes
from tillhouse.models.linkage import link_customers
from tillhouse.models.recommendations import PRIOR_PURCHASES
from tillhouse.models.segments import segment_customers
from tillhouse.queries import common_sql, models
from tillhouse.session import create_local_df
from tillhouse.sources import feeds
from tillhouse.sources.dataset import LANDED_SCHEMAS, Dataset

EXAMPLES_SCHEMA = "number int, label string, split string, tokens array<string>"
PURCHASES_SQL = f"""
WITH {common_sql.items()}
SELECT customerid, productid, nullif(lower(trim(productcategory, ' ')), ''), arrived < DATE '2023-04-01'
FROM items WHERE customerid IS NOT NULL AND productidint IS NOT NULL"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def held_out_accuracy(rows):
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) >= 200
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    return sum(row.predicted == row.label for row in test_rows) / len(test_rows)


def test_profession_accuracy_beats_majority_class_baseline(spark, large_dir):
    rows = models.predict_missing_profession(spark, large_dir).collect()
    label_counts = Counter(row.label for row in rows if row.split == "test")
    assert (
        held_out_accuracy(rows) >= 4 * max(label_counts.values()) / label_counts.total()
    )
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_categories_are_predicted_from_names(spark, large_dir):
    assert (
        held_out_accuracy(models.predict_missing_category(spark, large_dir).collect())
        >= 0.8
    )


def test_every_customer_has_expected_label_and_a_prediction(spark, mixed_dir):
    sql = """
        SELECT custno, if(count(DISTINCT job) = 1, min(job), NULL) AS label,
               CASE WHEN label IS NULL THEN 'unlabelled' WHEN custno % 5 = 0 THEN 'test' ELSE 'train' END, true
        FROM (SELECT custno, nullif(lower(trim(profession, ' ')), '') AS job FROM consumer WHERE custno IS NOT NULL)
        GROUP BY custno"""
    actual_df = models.predict_missing_profession(spark, mixed_dir)
    assert_same_rows(
        actual_df.select("custno", "label", "split", F.isnotnull("predicted")),
        run_sql(sql, mixed_dir)[1],
    )


def test_every_product_has_expected_label_and_a_prediction(spark, mixed_dir):
    sql = f"""
        WITH {common_sql.items()}
        SELECT name, first(category ORDER BY votes DESC, category) AS label,
               CASE WHEN label IS NULL THEN 'unlabelled' WHEN length(name) % 5 = 0 THEN 'test' ELSE 'train' END, true
        FROM (SELECT lower(trim(productname, ' ')) AS name, category, count(category) AS votes
              FROM (SELECT *, nullif(lower(trim(productcategory, ' ')), '') AS category FROM items) GROUP BY ALL)
        WHERE name <> '' GROUP BY name"""
    actual_df = models.predict_missing_category(spark, mixed_dir).withColumn(
        "predicted", F.isnotnull("predicted")
    )
    assert_same_rows(actual_df, run_sql(sql, mixed_dir)[1])


@pytest.mark.parametrize("classify", [naive_bayes, decision_list])
def test_held_out_labels_do_not_leak_into_training(spark, classify):
    rows = [
        ("red", "train", ["a"]),
        *[("blue", "train", ["b"])] * 2,
        (None, "unlabelled", []),
    ]
    rows += [("green", "test", ["a"])] * 9
    examples_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], EXAMPLES_SCHEMA
    )
    actual_df = classify(examples_df).select("label", "predicted").distinct()
    assert_same_rows(
        actual_df, [("red", "red"), ("blue", "blue"), ("green", "red"), (None, "blue")]
    )
    assert_same_rows(
        classify(examples_df.filter("split != 'train'")).select("predicted"),
        [(None,)] * 10,
    )


def test_naive_bayes_predicts_all_400_labels_with_exact_posteriors(spark):
    tokens = {
        f"label {i}": [f"own {i}", f"own {i}", f"shared {i % 7}"] for i in range(400)
    }
    rows = [
        (i, label, "train", tokens[label])
        for i, label in enumerate([*tokens, "label 0"])
    ]
    corpus_counts = Counter(token for *_, bag in rows for token in bag)

    def joint_prob(label, bag):
        probs = np.array(
            [
                (
                    tokens[label].count(token) / 3,
                    corpus_counts[token] / corpus_counts.total(),
                )
                for token in bag
            ]
        )
        return np.prod(probs @ [1 - SMOOTHING, SMOOTHING]) * (
            2 if label == "label 0" else 1
        )

    expected = [
        (
            label,
            joint_prob(label, bag) / sum(joint_prob(other, bag) for other in tokens),
        )
        for _, label, _, bag in rows
    ]
    assert_same_rows(
        naive_bayes(create_local_df(spark, rows, EXAMPLES_SCHEMA)).select(
            "predicted", "confidence"
        ),
        expected,
    )


def test_naive_bayes_shuffle_is_bounded_for_many_long_labels_with_shared_tokens(spark):
    def measure_shuffle(num_labels):
        examples_df = spark.range(5000).selectExpr(
            "id AS number",
            f"if(id < {num_labels}, repeat(sha2(string(id), 256), 4), 'usual') AS label",
            "'train' AS split",
            "array('shared', string(id % 3)) AS tokens",
        )
        return measure_shuffle_bytes(
            spark, lambda: collect_rows(naive_bayes(examples_df))
        )

    assert 0 < measure_shuffle(100) < 2 * measure_shuffle(5)


def test_posteriors_are_exact_for_long_documents_unseen_tokens_and_tied_labels(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(0)
    bags = {
        label: [f"word {rng.randrange(1500)}" for _ in range(700)] for label in "dcb"
    }
    bags["a"] = bags["c"]
    rows = [(label, "train", bag) for label, bag in bags.items()]
    rows += [
        (None, "unlabelled", [f"word {rng.randrange(2000)}" for _ in range(i % 6)])
        for i in range(1200)
    ]
    counts_by_label = {label: Counter(bag) for label, bag in sorted(bags.items())}
    corpus_counts = sum(counts_by_label.values(), Counter())

    def predict(bag):
        known_tokens = [token for token in bag if token in corpus_counts]
        alpha = Fraction(str(SMOOTHING))
        joint_probs = {
            label: prod(
                (1 - alpha) * counts[token] / 700 + alpha * corpus_counts[token] / 2800
                for token in known_tokens
            )
            for label, counts in counts_by_label.items()
        }
        return max(joint_probs, key=joint_probs.get), float(
            max(joint_probs.values()) / sum(joint_probs.values())
        )

    actual_df = naive_bayes(
        create_local_df(
            spark, [(i, *row) for i, row in enumerate(rows)], EXAMPLES_SCHEMA
        )
    )
    expected = [(i, *predict(bag)) for i, (*_, bag) in enumerate(rows)]
    assert_same_rows(actual_df.select("number", "predicted", "confidence"), expected)


def test_decision_list_prefers_one_strong_token_over_many_weak_tokens(spark):
    filler = [f"word{i}" for i in range(300)]
    rows = [
        *[("red", "train", ["a"])] * 3,
        ("blue", "train", ["b", *filler]),
        ("red", "test", [*filler, "a"]),
    ]
    actual_df = decision_list(
        create_local_df(
            spark, [(i, *row) for i, row in enumerate(rows)], EXAMPLES_SCHEMA
        )
    )
    assert actual_df.filter("predicted = label").count() == len(rows)


@pytest.mark.parametrize("size", ["mixed", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, mixed_dir, data_root, size
):
    data_dir = mixed_dir if size == "mixed" else str(data_root / size)
    rows = collect_rows(models.customer_segments(spark, data_dir))
    sql = f"""
        WITH {common_sql.sales()}
        SELECT custno, {common_sql.TODAY} - max(day), count(*), sum(amt) FROM sales
        WHERE custno IS NOT NULL AND day <= {common_sql.TODAY} AND amt > 0 AND isfinite(amt) GROUP BY custno"""
    assert_same_rows([row[:4] for row in rows], run_sql(sql, data_dir)[1])

    features, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    sq_distances = np.stack(
        [
            ((features - features[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(sq_distances.argmin(axis=0) == segments) >= 0.97
    assert (
        sq_distances[segments, np.arange(len(rows))].sum() <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize("amounts", [[10.0, 10.0], [10.0, 10.0, 99.0]])
def test_segmentation_handles_fewer_distinct_points_than_segments(spark, amounts):
    rows = [
        make_sale(custno=custno, amt=amount) for custno, amount in enumerate(amounts)
    ]
    actual = segment_customers(
        create_local_df(spark, rows, LANDED_SCHEMAS[feeds.SALES]), TODAY
    ).collect()
    assert len(actual) == len(amounts) and len({row.segment for row in actual}) == len(
        set(amounts)
    )


def test_recommendations_match_brute_force_scoring(spark, mixed_dir):
    purchased = defaultdict(set)
    category_votes = defaultdict(Counter)
    for customer, product, category, is_train in run_sql(PURCHASES_SQL, mixed_dir)[1]:
        if is_train:
            purchased[customer].add(product)
            category_votes[product].update([category] if category else [])
    categories = {
        product: max(sorted(counts), key=counts.get, default=None)
        for product, counts in category_votes.items()
    }
    popularity = Counter(
        product for products in purchased.values() for product in products
    )
    category_totals = Counter(categories[product] for product in popularity.elements())

    expected = []
    for customer, products in purchased.items():
        category_counts, prior = (
            Counter(map(categories.get, products)),
            PRIOR_PURCHASES / popularity.total(),
        )
        weights = {
            category: category_counts[category] / total + prior
            for category, total in category_totals.items()
        }
        scores = sorted(
            (
                popularity[item] * weights[categories[item]]
                for item in popularity.keys() - products
            ),
            reverse=True,
        )
        expected += [
            (customer, rank, score) for rank, score in enumerate(scores[:5], 1)
        ]
    actual = collect_rows(models.online_recommendations(spark, mixed_dir))
    assert_same_rows([(row[0], row[1], row[3]) for row in actual], expected)
    assert len(
        {(row[0], row[2]) for row in actual if row[2] not in purchased[row[0]]}
    ) == len(actual)


def test_recommendations_beat_popularity_baseline_on_held_out_orders(spark, large_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for customer, product, _, is_train in run_sql(PURCHASES_SQL, large_dir)[1]:
        (train if is_train else held_out)[customer].add(product)
    best_sellers = [
        product
        for product, _ in Counter(
            item for items in train.values() for item in items
        ).most_common()
    ]
    baseline_hits = sum(
        bool(
            held_out[customer].intersection(
                [
                    item
                    for item in best_sellers[: len(purchased) + 5]
                    if item not in purchased
                ][:5]
            )
        )
        for customer, purchased in train.items()
    )
    actual = collect_rows(models.online_recommendations(spark, large_dir))
    assert (
        len(
            {
                customer
                for customer, _, product, _ in actual
                if product in held_out[customer]
            }
        )
        > 1.25 * baseline_hits
    )


def test_linkage_recovers_ground_truth_matches(spark):
    rng = random.Random(5)

    def make_word():
        return "".join(rng.choices("abcdefghiklmnoprstu", k=7))

    first_names = [make_word() for _ in range(40)]
    professions = [make_word() for _ in range(8)]
    master, daily, ground_truth = [], [], {}
    for custno in range(100, 700):
        first = rng.choice(first_names)
        last = make_word()
        age = rng.randrange(20, 80)
        profession = rng.choice(professions)
        extract_date = date(rng.randrange(2020, 2024), 1, 1)
        daily.append(
            (
                custno,
                first,
                last,
                age - (TODAY.year - extract_date.year),
                profession,
                extract_date,
                extract_date,
            )
        )
        variants = {
            0: (custno + 1000, first, last[:-1], age, profession),
            1: (custno, first, make_word(), age, profession),
            2: (None, f" {first.upper()}", last, age - 3, None),
        }
        master.append(variants.get(custno % 10, (custno, first, last, age, profession)))
        ground_truth[master[-1]] = custno
    non_matches = [
        (custno, rng.choice(first_names), make_word(), custno - 5000, professions[0])
        for custno in range(5020, 5080)
    ]

    consumers_df = create_local_df(
        spark, master + non_matches + CONSUMERS, LANDED_SCHEMAS[feeds.CONSUMERS]
    )
    extracts_df = create_local_df(
        spark, daily + EXTRACTS, LANDED_SCHEMAS[feeds.DAILY_CUSTOMERS]
    )
    actual = collect_rows(link_customers(consumers_df, extracts_df, TODAY))
    assert_same_rows([row[:5] for row in actual], set(master + non_matches + CONSUMERS))
    assert all(0 <= row[6] <= 1 for row in actual)
    links = {row[:5]: row[5] for row in actual if row[7]}
    assert sum(
        links.get(record) == custno for record, custno in ground_truth.items()
    ) >= 0.99 * len(ground_truth)
    assert sum(record in links for record in non_matches) <= 3


def test_linkage_selects_best_candidate_in_block_regardless_of_custno(spark):
    exact_matches = [
        (n, f"first{n}x{n}", f"last{n}x{n}", n - 80, f"job{n}") for n in range(100, 160)
    ]
    rows_to_link = [
        (None, "Ann", "Jones", 40, "Cook"),
        (None, "Bea", "Kahn", 40, "Cook"),
    ]
    candidates = [
        (1, "Ann", "Smith"),
        (2, "Ann", None),
        (3, "Bea", None),
        (4, "Bea", "Smith"),
    ]
    daily = [
        (*row, TODAY, TODAY)
        for row in [
            *exact_matches,
            *((*candidate, 40, "Cook") for candidate in candidates),
        ]
    ]
    consumers_df = create_local_df(
        spark, exact_matches + rows_to_link, LANDED_SCHEMAS[feeds.CONSUMERS]
    )
    links_df = link_customers(
        consumers_df,
        create_local_df(spark, daily, LANDED_SCHEMAS[feeds.DAILY_CUSTOMERS]),
        TODAY,
    )
    ann, bea = links_df.filter("custno IS NULL").orderBy("firstname").collect()
    assert (ann.daily_custno, bea.daily_custno) == (2, 3)
    assert ann.match_probability == pytest.approx(bea.match_probability)


def test_flags_category_drift_and_nulls_in_nested_product_fields(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    is_august = F.col("arrived") == AUGUST
    relabelled = F.when(
        is_august & (F.col("category") == "Clothing"), "Furniture"
    ).otherwise(F.col("category"))
    unpriced = F.transform(
        "products",
        lambda item: item.withField(
            "productprice", F.when(~is_august, item["productprice"])
        ),
    )
    sales_df = dataset.sales.withColumn("category", relabelled)
    orders_df = dataset.orders.withColumn("products", unpriced)
    flagged_df = detect_delivery_anomalies(
        sales_df, orders_df, dataset.events, dataset.extracts
    ).filter(F.col("flagged") & is_august)
    expected = [("trans_pos", "mix_shift", "category")]
    expected += [
        ("trans_online.products", measure, "productprice")
        for measure in ("null_rate", "mix_shift")
    ]
    assert_same_rows(flagged_df.select("feed", "measure", "column_name"), expected)


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(6)
    days = [date(2023, 1, 1) + timedelta(days=i) for i in range(20)]
    rows = []
    for i, day in enumerate(days):
        row_count = (2000 + 20 * i) // (2 if i == 8 else 1)
        kinds = rng.choices("abc", [1, 1, 8] if i == 12 else [5, 3, 2], k=row_count)
        rows += [
            (kind, None if rng.random() < (0.2 if i == 16 else 0.02) else 1, None, day)
            for kind in kinds
        ]
    feed_df = create_local_df(
        spark, rows, "kind string, amount int, never_given int, arrived date"
    )
    flagged_df = score_deliveries(
        {"feed": (feed_df, {"kind": F.col("kind")})}, threshold=5.0
    ).filter("flagged")
    expected = [
        (days[8], "volume", None),
        (days[12], "mix_shift", "kind"),
        (days[16], "null_rate", "amount"),
    ]
    assert_same_rows(flagged_df.select("arrived", "measure", "column_name"), expected)


def test_every_delivery_is_scored(spark, mixed_dir):
    date_cols = dict.fromkeys(
        ["trans_pos", "trans_online", "trans_mobile_channel"], "arrived"
    ) | {"cust_ext": "datadt"}
    sql = " UNION ALL ".join(
        f"SELECT '{feed}', {col}, arrived, count(*)::DOUBLE FROM {feed} GROUP BY ALL"
        for feed, col in date_cols.items()
    )
    volumes_df = models.delivery_anomaly_detection(spark, mixed_dir).filter(
        F.col("feed").isin(*date_cols)
    )
    volumes_df = volumes_df.filter("measure = 'volume'")
    assert_same_rows(
        volumes_df.select("feed", "datadt", "arrived", "observed"),
        run_sql(sql, mixed_dir)[1],
    )
