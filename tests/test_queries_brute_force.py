"""Compare queries that cannot be expressed in SQL with brute-force implementations on the same tables."""

import copy
import math
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import numpy as np
import pytest

from glyphmill.queries import datasets, drift, requests, runs, scoring
from glyphmill.queries.inputs_sql import VALID_DELIVERIES, VALID_IMAGES, WEEK_START
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows, standardise_pixels

query = pytest.mark.query

# Images are stored as float32, so scores match the float64 reference only within this tolerance.
FLOAT32_TOLERANCE = 1e-5


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups.items()


def mean(rows, column):
    return float(np.mean([row[column] for row in rows]))


def week_start(timestamp):
    day = timestamp.astimezone(UTC).date()
    return day - timedelta(days=day.weekday())


def add_scores(rows, layers):
    scored = []
    for row, scores in zip(
        rows, brute_force.log_probs(layers, [row["image"] for row in rows])
    ):
        scored.append(
            row | {"log_probs": scores.tolist(), "prediction": int(scores.argmax())}
        )
        if "label" in row:
            scored[-1] |= {
                "loss": -scores[row["label"]],
                "hit": int(scores.argmax() == row["label"]),
            }
    return scored


def assert_quantile(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    allowed = sorted_values[
        max(math.floor((quantile - 0.01) * n), 1) - 1 : math.ceil((quantile + 0.01) * n)
    ]
    assert any(
        math.isclose(estimate, value, rel_tol=FLOAT32_TOLERANCE) for value in allowed
    )


@pytest.fixture(scope="module")
def events(sql):
    return sql("FROM registry_events").to_pylist()


@pytest.fixture(scope="module")
def models(sql):
    return dict(collect_rows(sql("SELECT model_id, layers FROM stored_models")))


@pytest.fixture(scope="module")
def versions(events):
    return {
        stage: brute_force.version_in_stage(events, "digit-reader", stage)
        for stage in ("Production", "Staging")
    }


@pytest.fixture(scope="module")
def layers(models, versions):
    return models[versions["Production"]["model_id"]]


@pytest.fixture(scope="module")
def images(sql, layers):
    rows = sql(
        f"SELECT * EXCLUDE image FROM ({VALID_IMAGES}) ORDER BY image_id"
    ).to_pylist()
    return add_scores(
        [row | {"image": standardise_pixels(row["pixels"])} for row in rows], layers
    )


@pytest.fixture(scope="module")
def splits(images):
    return {
        split: (
            np.array([row["image"] for row in rows]),
            np.array([row["label"] for row in rows]),
        )
        for (split,), rows in group_rows(images, "split")
    }


@pytest.fixture(scope="module")
def delivered(sql, layers):
    return add_scores(
        sql(f"SELECT *, {WEEK_START} AS week FROM ({VALID_DELIVERIES})").to_pylist(),
        layers,
    )


@pytest.fixture(scope="module")
def logged(sql):
    rows = sql("SELECT DISTINCT * FROM predict_requests").to_pylist()
    return [
        row | dict(zip(("values", "error"), brute_force.parse_request(row["body"])))
        for row in rows
    ]


@pytest.fixture(scope="module")
def answered(logged, layers):
    valid_rows = [
        row | {"image": brute_force.request_image(row["values"])}
        for row in logged
        if not row["error"]
    ]
    return add_scores(
        [row | {"week": week_start(row["received_at"])} for row in valid_rows], layers
    )


@pytest.fixture(scope="module")
def drawings(sql):
    return {
        row["drawing_id"]: brute_force.drawing_image(row)
        for row in sql("FROM canvas_drawings").to_pylist()
    }


@query(run=scoring.score_images)
def test_score_images(result, images):
    assert_rows_equal(
        result,
        [(row["image_id"], row["prediction"], row["log_probs"]) for row in images],
        FLOAT32_TOLERANCE,
    )


@query(run=scoring.evaluate_model)
def test_evaluation_per_split(result, images):
    expected = [
        (
            *key,
            len(rows),
            sum(row["hit"] for row in rows),
            mean(rows, "hit"),
            mean(rows, "loss"),
        )
        for key, rows in group_rows(images, "split")
    ]
    assert_rows_equal(result, expected, FLOAT32_TOLERANCE)


@query(run=scoring.evaluate_stored_models)
def test_stored_model_ranking(result, images, models):
    expected = []
    for model_id, model_layers in models.items():
        rows = add_scores(
            [row for row in images if row["split"] == "test"], model_layers
        )
        n_params = sum(
            len(layer[name] or [])
            for layer in model_layers
            for name in ("weight", "bias")
        )
        expected.append(
            (model_id, n_params, len(rows), mean(rows, "hit"), mean(rows, "loss"))
        )
    expected.sort(key=lambda row: (-row[3], row[1], row[0]))
    assert_rows_equal(
        result,
        [(*row, rank) for rank, row in enumerate(expected, 1)],
        FLOAT32_TOLERANCE,
    )


@query(run=scoring.evaluate_own_metrics)
def test_metrics_per_digit(result, images):
    test_rows = [row for row in images if row["split"] == "test"]
    expected = []
    for digit in range(10):
        class_rows = [row for row in test_rows if row["label"] == digit]
        n_predicted = sum(row["prediction"] == digit for row in test_rows)
        n_correct = sum(row["hit"] for row in class_rows)
        n_top3 = sum(
            digit in np.argsort(np.negative(row["log_probs"]), stable=True)[:3]
            for row in class_rows
        )
        ratios = (
            (n_correct, n_predicted),
            (n_correct, len(class_rows)),
            (2 * n_correct, len(class_rows) + n_predicted),
            (n_top3, len(class_rows)),
        )
        expected.append(
            (
                digit,
                len(class_rows),
                n_predicted,
                n_correct,
                *(a / b if b else None for a, b in ratios),
            )
        )
    assert_rows_equal(result, expected)


@query(run=scoring.evaluate_in_batches)
def test_evaluation_in_ordered_batches(result, images):
    expected = []
    for key, rows in group_rows(images, "split"):
        for start in range(0, len(rows), 128):
            batch = rows[start : start + 128]
            n_correct = sum(row["hit"] for row in batch)
            expected.append(
                (
                    *key,
                    start // 128,
                    batch[0]["image_id"],
                    len(batch),
                    n_correct,
                    mean(batch, "loss"),
                )
            )
    assert_rows_equal(result, expected, FLOAT32_TOLERANCE)


@query(run=scoring.confusion_matrix)
def test_confusion_matrix(result, delivered):
    cells = Counter((row["label"], row["prediction"]) for row in delivered)
    totals = Counter(row["label"] for row in delivered)
    expected = [
        (i, j, cells[i, j], cells[i, j] / totals[i] if totals[i] else None)
        for i, j in np.ndindex(10, 10)
    ]
    assert_rows_equal(result, expected)


@query(run=scoring.accuracy_by_site_week)
def test_accuracy_by_site_and_week(result, delivered):
    groups = group_rows(delivered, "site_code", "week")
    assert_rows_equal(
        result,
        [
            (*key, len(rows), mean(rows, "hit"), mean(rows, "loss"))
            for key, rows in groups
        ],
        FLOAT32_TOLERANCE,
    )


@query(run=scoring.accuracy_estimate)
def test_accuracy_estimate(result, delivered):
    [(n_usable, n, accuracy, margin)] = collect_rows(result)
    assert (n_usable, n) == (len(delivered), min(len(delivered), 5000))
    assert accuracy == pytest.approx(
        mean(delivered, "hit"), abs=0.03 if n < n_usable else 1e-12
    )
    assert margin == pytest.approx(
        1.96 * math.sqrt(accuracy * (1 - accuracy) / n * (1 - n / n_usable))
    )


@query(run=scoring.feature_maps)
def test_feature_maps(result, images, layers):
    depth = [layer["kind"] for layer in layers].index("maxpool") + 1
    activations = np.concatenate(
        [brute_force.forward(layers[:depth], row["image"]) for row in images]
    )
    sorted_result = result.sort_by(
        [("image_id", "ascending"), ("channel_no", "ascending")]
    )
    keys = [
        (row["image_id"], channel, *activations.shape[2:])
        for row in images
        for channel in range(activations.shape[1])
    ]
    assert collect_rows(sorted_result.drop_columns("activations")) == keys
    np.testing.assert_allclose(
        sorted_result["activations"].combine_chunks().flatten(),
        activations.ravel(),
        atol=1e-10,
    )


@query(run=scoring.channel_statistics)
def test_channel_statistics(result, splits, layers):
    activations = splits["train"][0].reshape(-1, 1, 28, 28)
    expected = []
    for layer_no, layer in enumerate(layers):
        for channel, running_stats in enumerate(
            zip(layer["running_mean"] or [], layer["running_var"] or [])
        ):
            values = activations[:, channel]
            expected.append(
                (
                    layer_no,
                    channel,
                    values.size,
                    values.mean(),
                    values.var(),
                    values.var(ddof=1),
                    *running_stats,
                )
            )
        activations = brute_force.layer_output(activations, layer)
    assert_rows_equal(result, expected)


@query(run=scoring.network_gradient)
def test_gradient_matches_finite_difference(result, splits, layers):
    """Compare the gradient with a central difference along one random direction across all parameter tensors."""
    eps = 1e-8
    directional_derivative = 0.0
    rng = np.random.default_rng(0)
    layers_plus = copy.deepcopy(layers)
    layers_minus = copy.deepcopy(layers)
    for layer_no, name, gradient, norm in sorted(collect_rows(result)):
        assert norm == pytest.approx(np.linalg.norm(gradient))
        direction = rng.normal(size=len(gradient))
        directional_derivative += direction @ gradient
        layers_plus[layer_no][name] = (
            layers[layer_no][name] + eps * direction
        ).tolist()
        layers_minus[layer_no][name] = (
            layers[layer_no][name] - eps * direction
        ).tolist()
    inputs, labels = splits["train"]
    loss_plus, loss_minus = (
        brute_force.losses(brute_force.log_probs(perturbed, inputs), labels).mean()
        for perturbed in (layers_plus, layers_minus)
    )
    assert result.num_rows == sum(
        layer[name] is not None for layer in layers for name in ("weight", "bias")
    )
    assert directional_derivative == pytest.approx(
        (loss_plus - loss_minus) / (2 * eps), rel=1e-4
    )


@query(run=requests.classify_requests)
def test_classify_requests(result, sql, layers):
    bodies = collect_rows(sql("SELECT DISTINCT request_id, body FROM predict_requests"))
    parsed = {
        request_id: brute_force.parse_request(body, coerce=True)
        for request_id, body in bodies
    }
    valid_rows = [
        {"id": key, "image": brute_force.request_image(values)}
        for key, (values, _) in parsed.items()
        if values
    ]
    predictions = {
        row["id"]: row["prediction"] for row in add_scores(valid_rows, layers)
    }
    assert_rows_equal(
        result,
        [(key, predictions.get(key), error) for key, (_, error) in parsed.items()],
    )


@query(run=datasets.store_nested_images)
def test_nested_images(result, sql):
    expected = []
    for request_id, body in collect_rows(
        sql("SELECT DISTINCT request_id, body FROM predict_requests")
    ):
        image, shape = brute_force.request_tensor(body)
        if len(shape) >= 2 and shape[:-2] in ((), (1,)) and all(shape):
            expected.append(
                (request_id, np.float32(image).ravel().tolist(), *shape[-2:])
            )
    assert expected
    assert_rows_equal(result, expected, tolerance=0)


@query(run=requests.classify_requests_as_of)
def test_classify_requests_as_of_arrival_time(result, logged, events, models):
    expected = []
    for row in logged:
        event = (
            brute_force.version_in_stage(
                events, "digit-reader", "Production", row["received_at"]
            )
            or {}
        )
        if event.get("model_id") not in models:
            response = None, "No model"
        elif row["error"]:
            response = None, "Invalid request"
        else:
            scores = brute_force.forward(
                models[event["model_id"]], brute_force.request_image(row["values"])
            )
            response = scores.argmax(), None
        expected.append((row["request_id"], event.get("version_no"), *response))
    assert_rows_equal(result, expected)


@query(run=requests.staging_vs_production)
def test_staging_vs_production(result, answered, versions, models):
    staging_rows = add_scores(answered, models[versions["Staging"]["model_id"]])
    pair_counts = Counter(
        (prod["prediction"], staging["prediction"])
        for prod, staging in zip(answered, staging_rows)
    )
    assert_rows_equal(
        result, [(*pair, n, n / len(answered)) for pair, n in pair_counts.items()]
    )


@query(run=requests.confidence_quantiles)
def test_confidence_quantiles(result, answered):
    groups = dict(group_rows(answered, "prediction"))
    assert_rows_equal(
        result.select([0, 1]), [(*key, len(rows)) for key, rows in groups.items()]
    )
    for digit, _, *estimates in collect_rows(result):
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_quantile(
                estimate,
                [math.exp(max(row["log_probs"])) for row in groups[digit,]],
                quantile,
            )


@query(run=drift.prediction_drift)
def test_prediction_drift(result, answered, sql):
    train_labels = sql(
        "SELECT label FROM digit_images WHERE split = 'train' AND label NOT NULL"
    )["label"].to_pylist()
    expected = []
    for key, rows in group_rows(answered, "week"):
        psi = brute_force.psi(train_labels, [row["prediction"] for row in rows])
        expected.append((*key, len(rows), psi, psi >= 0.2))
    assert_rows_equal(result, expected)


@query(run=datasets.drawings_to_images)
def test_drawings_to_images(result, drawings):
    assert_rows_equal(
        result,
        [
            (key, image, None if image else "Invalid bitmap")
            for key, image in drawings.items()
        ],
    )


@query(run=requests.classify_drawings)
def test_classify_drawings(result, drawings, layers):
    def classify(image):
        if image is None:
            return None, "Invalid bitmap"
        return (
            brute_force.forward(layers, (np.array(image) - 0.1307) / 0.3081).argmax(),
            None,
        )

    assert_rows_equal(
        result, [(key, *classify(image)) for key, image in drawings.items()]
    )


@query(run=runs.batch_loss_quantiles)
def test_batch_loss_quantiles(result, sql):
    groups = sql(
        """SELECT experiment_id, epoch_no, count(*), max(loss), list(loss)
        FROM (SELECT DISTINCT * FROM batch_losses) JOIN runs USING (run_id) WHERE isfinite(loss) GROUP BY ALL"""
    )
    assert_rows_equal(result.select(range(4)), groups.select(range(4)))
    for row, (*_, losses) in zip(
        sorted(collect_rows(result)), sorted(collect_rows(groups))
    ):
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            assert_quantile(estimate, losses, quantile)


@query(run=datasets.new_image_volume)
def test_image_volume(result, sql):
    exact_counts = sql(
        f"""WITH sent AS (SELECT site_code, {WEEK_START} AS week, image_id FROM delivery_rows WHERE label NOT NULL)
        SELECT site_code, week, count(*), count(DISTINCT image_id),
               (SELECT count(DISTINCT image_id) FROM sent e WHERE e.site_code = s.site_code AND e.week <= s.week)
        FROM sent s GROUP BY site_code, week"""
    )
    for actual, expected in zip(
        sorted(collect_rows(result)), sorted(collect_rows(exact_counts)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)
