"""Validate sketches and samples against exact counts, and models against holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.analytics.alerts import sample_alerts_by_type
from cardwatch.analytics.sketches import find_heavy_hitter_cards
from cardwatch.models import fraud_score
from cardwatch.models.anomalies import score_anomalies
from cardwatch.models.duplicates import find_duplicate_clients, explode_typo_variants
from cardwatch.models.segments import FEATURES, segment_cards
from cardwatch.models.volume_forecast import forecast_week
from cardwatch.plans import estimates
from cardwatch.plans.activity_sql import OPERATIONS_WITH_CITY
from cardwatch.plans.alerts import alert_review_sample
from cardwatch.plans.alerts_sql import VERDICTS
from cardwatch.plans.common import HOLDOUT_DAY
from cardwatch.plans.daily_sql import FRAUD_REPORT
from cardwatch.schemas import MART, TEXT, build_schema
from cardwatch.sources.literals import create_local_df
from cardwatch.sources.table import Table
from tests.support import (
    DAY,
    parse_timestamp,
    to_multiset,
    make_transaction,
    run_sql,
    table,
    version,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def area_under_roc(scores, data_dir):
    """Compute ROC AUC: the fraction of (fraud, legitimate) transaction pairs in which the fraud scores higher."""
    verdicts = dict(query_rows(data_dir, VERDICTS))
    labeled_pdf = pd.DataFrame(
        [
            (score, verdicts[trans_id])
            for trans_id, score in scores
            if trans_id and trans_id in verdicts
        ],
        columns=["score", "fraud"],
    )
    fraud_count = labeled_pdf.fraud.sum()
    rank_sum = labeled_pdf.score.rank()[labeled_pdf.fraud == 1].sum()
    return (rank_sum - fraud_count * (fraud_count + 1) / 2) / (
        fraud_count * (len(labeled_pdf) - fraud_count)
    )


def test_approx_active_cards_are_close_to_exact_counts(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""SELECT terminal_city, trans_date::DATE AS day, count(*), count(DISTINCT card_num)
            FROM ({OPERATIONS_WITH_CITY})
            WHERE terminal_city IS NOT NULL AND card_num IS NOT NULL GROUP BY terminal_city, ROLLUP (day)""",
    )
    approx_counts = {
        row[:3]: row.approx_cards
        for row in estimates.approx_active_cards(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.03, abs=1
    )


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """SELECT oper_type, oper_result, list(amt::DOUBLE ORDER BY amt)
             FROM fact_transactions WHERE amt IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in query_rows(data_dir, sql)}
    quantile_rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.ops for row in quantile_rows} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for row, (column, quantile) in product(
        quantile_rows, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        allowed_amounts = amounts_by_group[row[:2]][
            max(math.floor((quantile - 0.001) * row.ops) - 1, 0) : math.ceil(
                (quantile + 0.001) * row.ops
            )
        ]
        assert allowed_amounts[0] <= row[column] <= allowed_amounts[-1]


@pytest.mark.parametrize("min_share", [0.001, 0.004])
def test_heavy_hitters_are_exact_when_all_cards_fit_in_sketch(
    spark, data_dir, min_share
):
    exact_rows = query_rows(
        data_dir,
        f"""SELECT card_num, count(*) AS ops, sum(count(*)) OVER () AS total FROM fact_transactions
            WHERE card_num IS NOT NULL GROUP BY card_num QUALIFY ops / total >= {min_share}""",
    )
    assert exact_rows
    assert to_multiset(
        estimates.approx_busiest_cards(spark, data_dir, min_share)
    ) == to_multiset(exact_rows)


@pytest.mark.parametrize("min_share", [0.001, 0.09])
def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(
    spark, min_share
):
    total_count = 1_000_000
    heavy_hitter_count = round(1_000_000 * min_share)
    card_expr = f"CASE WHEN id < {heavy_hitter_count} THEN 'early' WHEN id >= {total_count - heavy_hitter_count // 2} THEN 'half as busy' ELSE string(id) END"
    transactions_df = spark.range(total_count, numPartitions=4).selectExpr(
        f"{card_expr} AS card_num"
    )
    (heavy_hitter,) = find_heavy_hitter_cards(transactions_df, min_share).collect()
    assert (heavy_hitter.card_num, heavy_hitter.total_ops) == ("early", total_count)
    assert heavy_hitter_count <= heavy_hitter.approx_ops <= 1.3 * heavy_hitter_count


def test_seen_id_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_ids = {
        trans_id
        for (trans_id,) in query_rows(
            data_dir, "SELECT trans_id FROM fact_transactions"
        )
    }
    feed_id_rows = query_rows(
        data_dir,
        "SELECT DISTINCT trim(trans_id, ' ') AS id FROM transaction_feed WHERE id <> ''",
    )
    filter_results = estimates.approx_seen_id_filter(spark, data_dir).collect()
    confusion_matrix = Counter(
        (trans_id in stored_ids, maybe_seen) for trans_id, maybe_seen in filter_results
    )
    assert to_multiset(row[:1] for row in filter_results) == to_multiset(feed_id_rows)
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 3


def test_review_sample_is_stratified_subset_of_fraud_report(spark, awkward_dir):
    alerts = query_rows(awkward_dir, FRAUD_REPORT)
    counts_by_type = Counter(alert[4] for alert in alerts)
    sample = alert_review_sample(spark, awkward_dir, size=20).collect()
    assert to_multiset(row[:-1] for row in sample) <= to_multiset(alerts)
    assert Counter((row.event_type, row.population) for row in sample) == {
        (event_type, count): min(count, 20)
        for event_type, count in counts_by_type.items()
    }


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    alerts = [
        (
            parse_timestamp("00:00") + timedelta(minutes=n),
            None,
            "name",
            None,
            "type",
            DAY,
        )
        for n in range(1440)
    ]
    baseline, reordered, reseeded = [
        to_multiset(
            sample_alerts_by_type(create_local_df(spark, rows, MART), 300, seed)
        )
        for rows, seed in [(alerts, 1), (alerts[::-1], 1), (alerts, 2)]
    ]
    assert baseline == reordered != reseeded
    assert Counter(alert[0].hour // 6 for alert in baseline) == pytest.approx(
        dict.fromkeys(range(4), 75), abs=20
    )


def test_fraud_model_achieves_and_reports_high_holdout_auc(spark, sample_dir, folder):
    scored_rows = estimates.fraud_score_model(
        spark, sample_dir, out_dir=folder.path
    ).collect()
    holdout_sql = f"""SELECT trans_id, min(trans_date) AS time FROM fact_transactions
                WHERE trans_id IS NOT NULL GROUP BY ALL HAVING time >= '{HOLDOUT_DAY}'"""
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(
        query_rows(sample_dir, holdout_sql)
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)

    auc = area_under_roc([(row.trans_id, row.score) for row in scored_rows], sample_dir)
    assert auc > 0.85
    reported_metrics = (
        Table(folder / "fraud_score" / "quality", fraud_score.METRICS_SCHEMA)
        .read()
        .first()
    )
    assert reported_metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_segmentation_explains_half_the_variance_and_saves_model(
    spark, sample_dir, tmp_path
):
    segments_df = estimates.card_behaviour_segments(
        spark, sample_dir, out_dir=str(tmp_path)
    )
    features_sql = """SELECT card_num, avg(ln(1 + abs(amt))), avg(coalesce(oper_type IN ('WITHDRAW', 'DEPOSIT'), false)::INT),
                       avg(1 - oper_result), avg((hour(trans_date) < 6)::INT)
                FROM fact_transactions WHERE card_num NOTNULL AND trans_date NOTNULL AND amt NOTNULL GROUP BY ALL"""
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        query_rows(sample_dir, features_sql)
    )

    segments_pdf = segments_df.toPandas()
    scaled_pdf = segments_pdf[FEATURES] / segments_pdf[FEATURES].std()
    within_cluster_sse = (
        ((scaled_pdf - scaled_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.5 * ((scaled_pdf - scaled_pdf.mean()) ** 2).to_numpy().sum()
    )

    saved_model = PipelineModel.load(str(tmp_path / "segments" / "model-000001"))
    assert to_multiset(
        saved_model.transform(segments_df.drop("segment")).select(*segments_df.columns)
    ) == to_multiset(segments_df)


@pytest.mark.parametrize("cards", [0, 1, 3])
def test_assigns_single_segment_when_too_few_distinct_feature_vectors(
    spark, folder, cards
):
    rows = [make_transaction("10:00", card=str(card)) for card in range(cards)] + [
        make_transaction(None),
        make_transaction("10:00", None),
    ]
    segment_sizes = Counter(
        row.segment
        for row in segment_cards(
            table(spark, "fact_transactions", rows), folder
        ).collect()
    )
    assert list(segment_sizes.values()) == [cards] * bool(cards)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    hourly_sql = f"""SELECT terminal_city, date_trunc('hour', trans_date), count(*)
                 FROM ({OPERATIONS_WITH_CITY}) GROUP BY ALL"""
    hourly_counts = defaultdict(
        int, {row[:2]: row[2] for row in query_rows(sample_dir, hourly_sql) if row[0]}
    )
    holdout_start = datetime.fromisoformat(str(HOLDOUT_DAY))
    cities = {city for city, hour in hourly_counts if hour < holdout_start}
    forecast_hours = [holdout_start + timedelta(hours=n) for n in range(168)]

    forecast_rows = estimates.city_volume_forecast(spark, sample_dir).collect()
    assert to_multiset(row[:3] for row in forecast_rows) == to_multiset(
        (*key, hourly_counts[key]) for key in product(cities, forecast_hours)
    )
    naive_sse = sum(
        (actual - hourly_counts[city, hour - timedelta(weeks=1)]) ** 2
        for city, hour, actual, _ in forecast_rows
    )
    assert (
        sum((row.actual_ops - row.expected_ops) ** 2 for row in forecast_rows)
        < 0.75 * naive_sse
    )


def test_forecast_has_no_holdout_leakage(awkward):
    transactions_df = awkward["fact_transactions"]
    history_df = awkward["terminal_history"]
    with_holdout, without_holdout = [
        to_multiset(forecast_week(df, history_df, HOLDOUT_DAY).drop("actual_ops"))
        for df in (
            transactions_df,
            transactions_df.where(f"trans_date < TIMESTAMP_NTZ '{HOLDOUT_DAY}'"),
        )
    ]
    assert with_holdout == without_holdout
    assert all(0 <= expected_ops < math.inf for *_, expected_ops in with_holdout)


def test_forecast_is_positive_for_long_inactive_city(spark):
    rows = [make_transaction(f"2021-01-{day:02d} 10:00") for day in range(1, 21)]
    rows += [make_transaction("2021-02-20 10:00", terminal="south")] * 500
    history_df = table(
        spark,
        "terminal_history",
        [version("north", "North"), version("south", "South")],
    )
    forecast_df = forecast_week(
        table(spark, "fact_transactions", rows), history_df, HOLDOUT_DAY
    )
    assert (
        forecast_df.where("terminal_city = 'North' AND expected_ops > 0").count() == 168
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(0)
    normal_rows = [
        make_transaction(f"2021-02-{day:02d} {hour:02d}:00", rng.randint(90, 110))
        for day in range(1, 29)
        for hour in (9, 17)
    ]
    anomalous_rows = [
        make_transaction("2021-03-02 09:00", 90_000, trans_id="amount"),
        make_transaction("2021-03-03 03:00", trans_id="hour"),
        make_transaction("2021-03-04 09:00", terminal="south", trans_id="city"),
        make_transaction("2021-02-10 09:00:05", trans_id="pace"),
    ]
    incomplete_rows = [
        make_transaction("09:00", None, terminal=None),
        make_transaction("09:00", card="used once"),
    ]
    excluded_rows = [
        make_transaction(None),
        make_transaction("09:00", card=None),
        normal_rows[0],
    ]
    transactions_df = table(
        spark,
        "fact_transactions",
        normal_rows + anomalous_rows + incomplete_rows + excluded_rows,
    )
    history_df = table(
        spark,
        "terminal_history",
        [version("north", "North"), version("south", "South")],
    )

    ranked_rows = (
        score_anomalies(transactions_df, history_df)
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    assert to_multiset(row[:7] for row in ranked_rows) == to_multiset(
        normal_rows + anomalous_rows + incomplete_rows
    )
    assert {row.trans_id: row.main_reason for row in ranked_rows[:4]} == {
        row[0]: row[0] for row in anomalous_rows
    }
    assert all(0 <= row.anomaly_score < math.inf for row in ranked_rows)


def test_anomaly_scores_achieve_high_auc_on_unseen_labels(spark, sample_dir):
    scores = (
        estimates.operation_anomaly_scores(spark, sample_dir)
        .select("trans_id", "anomaly_score")
        .collect()
    )
    assert area_under_roc(scores, sample_dir) > 0.8


def test_words_share_typo_variant_iff_within_one_edit(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("абв", repeat=length)
    ]
    variants_df = explode_typo_variants(
        create_local_df(spark, zip(words), build_schema(word=TEXT)), "word"
    )
    variants_by_word = {
        word: set(variants)
        for word, variants in variants_df.groupBy("word")
        .agg(F.collect_set("variant"))
        .collect()
    }
    for word in words:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            left + letter + right[skip:]
            for left, right in splits
            for letter in ["", *"абв"]
            for skip in (0, 1)
        }
        edits |= {left + right[1::-1] + right[2:] for left, right in splits}
        assert {
            other for other in words if variants_by_word[word] & variants_by_word[other]
        } == edits & set(words)


def test_finds_duplicate_clients_without_merging_on_name_alone(spark):
    # Synthetic clients as (id, last name, first name, patronymic, passport). The ID's letter is the ground-truth person.
    client_rows = [
        ("a1", "Ёлкина", "Анна", "Львовна", "0000 000001"),
        ("a2", " ЕЛКИНА ", "АННА", "ЛЬВОВНА", "0000 000002"),
        ("a3", "Замужняя", "Анна", "Львовна", "0000 000002"),
        ("b1", "Ильтов", "Борис", "Ильич", "0000 000003"),
        ("b2", "Илтов", "Борис", None, "0000000003"),
        ("c1", "Вурмов", "Виктор", "Петрович", "0000 000004"),
        ("c2", "Вурмов", "Виктор", "", "0000 000005"),
        ("c3", "Врумов", "Виктор", "Петрович", "0000 000006"),
        ("d1", "Тёзкин", "Глеб", "Олегович", "0000 000007"),
        ("e1", "Тёзкин", "Глеб", "Семёнович", "0000 000008"),
        ("f1", "Тёзкин", "Глеб", None, "0000 000009"),
        ("g1", "Чужой", "Денис", "Маркович", "0000 000001"),
        ("g1", "Чужой", "Денис", "Маркович", "0000 000001"),
        ("h1", None, None, None, None),
        ("i1", "", " ", None, None),
    ]
    clients_df = table(
        spark,
        "bank_clients",
        [(*client, None, f"+0 12345{ord(client[0][0])}") for client in client_rows],
    )
    blacklist_df = table(
        spark, "passport_blacklist", [("0000 000001", DAY), (None, DAY)]
    )

    matches = find_duplicate_clients(clients_df, blacklist_df).collect()
    linked_clients = sorted(
        (row.client_id, row.person_id) for row in matches if row.registrations > 1
    )
    assert linked_clients == [
        (client_id, f"{client_id[0]}1")
        for client_id, *_ in client_rows[:8]
        if client_id != "c2"
    ]
    assert [
        (row.client_id, row.matched_client) for row in matches if row.registrations == 1
    ] == [("c2", "c1")]
    assert {row.client_id for row in matches if row.evades_blacklist} == {"a2", "a3"}
    high_confidence_df = find_duplicate_clients(
        clients_df, blacklist_df, min_confidence=0.95
    )
    assert {row.client_id for row in high_confidence_df.collect()} == {
        "a2",
        "a3",
        "b1",
        "b2",
    }


def test_finds_injected_duplicates_without_false_matches_on_common_names(spark):
    # Synthetic clients with few distinct names and surnames one edit apart; many have a placeholder phone number.
    rng = random.Random(0)
    surnames = ["Котов", "Зотов", "Зобов", "Зубов", "Дубов", "Иванов"]
    names = [
        (rng.choice(surnames), rng.choice(["Олег", "Иван"]), "Петрович")
        for _ in range(600)
    ]
    names[0] = ("Редкий", "Аполлинарий", "Евграфович")
    client_rows = [
        (
            f"{n:03d}",
            *name,
            f"passport {n}",
            None,
            f"+0 123 45{n:03d}" if n % 3 else "+7 000 000-00-00",
        )
        for n, name in enumerate(names)
    ]
    original_rows = [client_rows[0], *client_rows[1:90:3]]
    duplicate_rows = [
        (f"{client_id} again", *name, f"new {client_id}", None, phone)
        for client_id, *name, _, _, phone in original_rows
    ]
    blacklist_df = table(
        spark, "passport_blacklist", [(client[4], DAY) for client in original_rows]
    )

    matches = find_duplicate_clients(
        table(spark, "bank_clients", client_rows + duplicate_rows), blacklist_df
    ).collect()
    linked_clients = {
        (row.client_id, row.person_id)
        for row in matches
        if row.client_id != row.person_id
    }
    assert linked_clients == {
        (f"{client_id} again", client_id) for client_id, *_ in original_rows
    }
    assert {row.client_id for row in matches if row.evades_blacklist} == {
        client_id for client_id, *_ in duplicate_rows
    }


def test_shared_phone_detection_counts_distinct_names_not_registrations(spark):
    # Synthetic clients: one person registered 30 times, and an office phone with 11 distinct names (two staff share one).
    duplicate_rows = [
        (f"a{n:02d}", "Иванов", "Иван", "Петрович", f"own {n}", None, "+0 123 4501")
        for n in range(30)
    ]
    surnames = [letter * 5 for letter in "аабвгдежзикл"]
    office_rows = [
        (f"b{n}", surname, "Иван", "Петрович", f"staff {n}", None, "+0 123 4502")
        for n, surname in enumerate(surnames)
    ]
    blacklist_df = table(
        spark, "passport_blacklist", [("own 0", DAY), ("staff 0", DAY)]
    )

    matches = find_duplicate_clients(
        table(spark, "bank_clients", duplicate_rows + office_rows), blacklist_df
    ).collect()
    linked_clients = {
        (row.client_id, row.person_id, row.match_rule)
        for row in matches
        if row.registrations > 1
    }
    assert linked_clients == {
        (client_id, "a00", "phone_and_full_name") for client_id, *_ in duplicate_rows
    }
    assert {row.client_id for row in matches if row.evades_blacklist} == {
        client_id for client_id, *_ in duplicate_rows[1:]
    }
