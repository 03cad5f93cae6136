"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from chainmill.models import gas
from chainmill.queries import learning
from chainmill.queries.inputs import Inputs
from tests import made_up as make
from tests.compare import assert_rows_equal, collect_rows
from tests.expected.world import ZERO_ADDRESS, World, day, group_by, deduplicate


@pytest.fixture(scope="module")
def world(large_sample_dir):
    return World(large_sample_dir)


def test_gas_model_halves_median_baseline_error(spark, world):
    predictions_df = learning.gas_used_model(spark, world.folder)
    splits = group_by(deduplicate(world.successful), world.is_history)
    held_out = [
        (row.chain, row.transaction_hash, row.gas_used) for row in splits[False,]
    ]
    assert_rows_equal(predictions_df.drop("predicted_gas"), held_out)
    median_gas = median(row.gas_used for row in splits[True,])
    rows = predictions_df.filter("gas_used > 0").collect()
    error = mean(abs(math.log(row.predicted_gas / row.gas_used)) for row in rows)
    assert error <= mean(abs(math.log(median_gas / row.gas_used)) for row in rows) / 2


def test_gas_model_has_no_target_leakage(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    transactions_df = inputs.successful_transactions()
    masked_df = transactions_df.selectExpr(
        "* EXCEPT (gas_used, gas_limit)",
        f"IF({inputs.is_history}, gas_used, 1) AS gas_used",
    )
    expected = collect_rows(
        gas.predict_gas(transactions_df, inputs.is_history).drop("gas_used")
    )
    assert_rows_equal(
        gas.predict_gas(masked_df, inputs.is_history).drop("gas_used"), expected
    )
    assert all(0 < prediction < math.inf for *_, prediction in expected)


def test_category_model_halves_majority_class_baseline_errors(spark, world):
    predictions_df = learning.sender_category_model(spark, world.folder)

    def build_expected_row(sender, rows):
        label, *other_labels = [*world.categories(sender)] or [None]
        if other_labels or label is None:
            return sender, "unlabelled", None, len(rows)
        return sender, "train" if sender[-1] % 5 else "test", label, len(rows)

    rows_by_sender = group_by(deduplicate(world.successful), "from_address")
    expected = [
        build_expected_row(sender, rows) for (sender,), rows in rows_by_sender.items()
    ]
    assert_rows_equal(predictions_df.drop("predicted_category", "confidence"), expected)

    rows = predictions_df.collect()
    train_counts = Counter(row.known_category for row in rows if row.split == "train")
    assert all(
        row.predicted_category in train_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    held_out = [
        row for row in rows if row.split == "test" and row.transaction_count >= 3
    ]
    [(majority_class, _)] = train_counts.most_common(1)
    errors = sum(row.predicted_category != row.known_category for row in held_out)
    assert len(held_out) >= 50
    assert errors <= sum(row.known_category != majority_class for row in held_out) / 2


def test_sender_segments_are_compact_and_converged(spark, world):
    segments_df = learning.sender_segments(spark, world.folder)
    expected = [
        (
            *key,
            len(rows),
            len({row.to_address or ZERO_ADDRESS for row in rows}),
            len(set(map(day, rows))),
            mean(row.gas_used for row in rows),
            mean(row.n_input_bytes for row in rows),
        )
        for key, rows in group_by(
            deduplicate(world.successful), "chain", "from_address"
        ).items()
    ]
    assert_rows_equal(segments_df.drop("segment"), expected)

    matrix = np.array([row[2:] for row in collect_rows(segments_df)])
    features, segments = np.log1p(matrix[:, :5]), matrix[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_models_handle_insufficient_training_data(spark, tmp_path):
    rows = [
        make.transaction(number, from_address=make.address(number)) for number in (1, 2)
    ]
    folder = make.create_input_folder(tmp_path, evm_transactions=rows)
    assert {
        row.predicted_gas for row in learning.gas_used_model(spark, folder).collect()
    } == {None}
    untrained_df = learning.sender_category_model(spark, folder)
    assert (
        collect_rows(untrained_df.select("predicted_category", "confidence"))
        == [(None, None)] * 2
    )
    assert {
        row.segment for row in learning.sender_segments(spark, folder).collect()
    } == {0}
    make.add_files(
        tmp_path, address_labels=[{"address": make.address(1), "category": ""}]
    )
    one_class_df = learning.sender_category_model(spark, folder)
    assert (
        collect_rows(one_class_df.select("predicted_category", "confidence"))
        == [("", 1.0)] * 2
    )


def test_swap_anomalies_flag_only_injected_manipulation(spark, tmp_path):
    rng, logs, transactions = random.Random(5), [], []

    def add_swap(
        day_index: int, trader: int, amount: int, price: float, pool: int = 300
    ) -> None:
        overrides = {
            "timestamp": make.BASE_TIMESTAMP + day_index * make.SECONDS_PER_DAY
        }
        block = 1000 * day_index + len(logs)
        data = make.words(amount, -int(amount * price))
        logs.append(
            make.log(block, 0, make.address(pool), [make.V3_SWAP], data, **overrides)
        )
        transactions.append(
            make.transaction(block, from_address=make.address(trader), **overrides)
        )

    for day_index in range(20):
        for trader in range(6):
            base_price = 2 if (day_index, trader) >= (15, 3) else 1
            amount = rng.choice([1, -1]) * rng.randint(10**6, 3 * 10**6)
            amount *= 100 if day_index == 3 else 1
            add_swap(day_index, trader, amount, base_price * rng.uniform(1, 1.02))
            if (day_index, trader) == (7, 2):
                for side in (1, -1) * 5:
                    add_swap(day_index, 66, side * 10**8, 1.01)
            if (day_index, trader) == (11, 2):
                add_swap(day_index, 77, -(10**7), 3)

    for day_index, price in [(20, 1), (20, 1.01), (21, 1), (21, 2), (21, 3), (21, 4)]:
        add_swap(day_index, 88, 10**6, price, pool=301)

    folder = make.create_input_folder(
        tmp_path, evm_logs=logs, evm_transactions=transactions
    )
    daily_rows = sorted(
        learning.swap_anomalies(spark, folder).collect(), key=lambda row: row.date
    )
    assert len(daily_rows) == 22
    assert all(
        None not in (row.volume_score, row.wash_score, row.swing_score)
        for row in daily_rows
    )
    assert [index for index, row in enumerate(daily_rows) if row.wash_trading] == [7]
    assert [
        index for index, row in enumerate(daily_rows) if row.price_manipulation
    ] == [11, 21]


def test_category_model_learns_from_rare_method_selector(spark, tmp_path):
    def get_label(sender: int) -> str:
        return "bot" if sender % 8 == 1 else "holder"

    def make_call(sender: int, index: int) -> dict:
        selector = (
            999
            if (get_label(sender), index) == ("bot", 0)
            else (7 * sender + index) % 41
        )
        overrides = {
            "from_address": make.address(sender),
            "input": selector.to_bytes(4),
        }
        return make.transaction(sender, index, **overrides)

    folder = make.create_input_folder(
        tmp_path,
        evm_transactions=[
            make_call(sender, index) for sender in range(200) for index in range(8)
        ],
        address_labels=[
            {"address": make.address(n), "category": get_label(n)} for n in range(200)
        ],
    )
    held_out = (
        learning.sender_category_model(spark, folder).filter("split = 'test'").collect()
    )
    assert all(row.predicted_category == row.known_category for row in held_out)
