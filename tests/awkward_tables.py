"""Small input tables covering edge cases. All values, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

BATCH_DATES = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 1, 20), date(2025, 2, 3)]


def _make_purchases(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> datetime:
        week = rng.choice(
            [1, 2, 3, 4, 5, 6, 8, 9, 10, 20, 21, 22, 23, 36, 48, 49, 50, 51, 52]
        )
        return datetime(2024, 1, 1) + timedelta(
            weeks=week - 1, hours=rng.randrange(0, 144, 6)
        )

    quantities = [0.5, 1.0, 1.0, 2.0, 2.5, 3.0, 7.0, 40.0, -2.0, 0.0]
    rows = [
        (
            rng.randint(1, 9),
            rng.randint(1, 7),
            rng.randint(1, 150),
            random_timestamp(),
            rng.choice(quantities),
            9.5,
        )
        for _ in range(240)
    ]
    # Skewed key: one customer-product pair accounts for a third of the rows.
    rows += [
        (
            1,
            1,
            rng.randint(1, 20),
            random_timestamp(),
            rng.choice(quantities),
            float(n % 3),
        )
        for n in range(130)
    ]
    sale = (2, 2, 900, datetime(2024, 3, 5, 10), 2.25, 5.0)
    rows += [sale] * 12 + [(*sale[:4], 2.75, 5.0), (*sale[:5], 0.0), (*sale[:5], -0.0)]
    rows += [
        (*sale[:null_idx], None, *sale[null_idx + 1 :]) for null_idx in range(6)
    ] * 2 + [(None,) * 6] * 2
    boundary_timestamps = [
        datetime(2023, 12, 31, 23),
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 12, 29),
        datetime(2024, 12, 29, 0, 0, 0, 1),
        datetime(2024, 12, 30, 8),
    ]
    rows += [(3, 3, 901, timestamp, 4.0, 1.0) for timestamp in boundary_timestamps]
    rows += [
        (-5, 8, 902, datetime(2024, 12, 31), 1e6, 1.0),
        (99, 99, 903, datetime(2024, 1, 2), 0.125, 1.0),
    ]
    return [*rows, (77, 66, None, None, None, None)]


def _make_batches(rng: random.Random, purchases: list[tuple]) -> list[tuple]:
    rows = []
    for day in BATCH_DATES[:3]:
        for _ in range(25):
            timestamp = datetime(day.year, day.month, day.day) - timedelta(
                days=rng.choice([1, 2, 3, 4, 30, 200])
            )
            ids = (rng.randint(1, 11), rng.randint(1, 9), rng.randint(1000, 1050))
            rows.append((day, *ids, timestamp, rng.choice([0.5, 1.0, 6.0, -1.0]), 2.0))
    rows += [(BATCH_DATES[1], *purchase) for purchase in purchases[-40:]]
    rows += [(BATCH_DATES[2], *row[1:]) for row in rows[:10]] + rows[:3]
    return [
        *rows,
        (BATCH_DATES[3], 4, 4, None, None, None, None),
        (BATCH_DATES[3], *(None,) * 6),
    ]


def _make_undated_purchases(rng: random.Random) -> list[tuple]:
    order_ids = ["WK_1", "wk_1", "WK_10", "WK_2", "é", "", None]
    weeks = [1, 2, 9, 53, None]
    rows = [
        (
            rng.randint(1, 3),
            rng.randint(1, 3),
            rng.choice(order_ids),
            rng.choice(weeks),
            rng.randint(-1, 9),
        )
        for _ in range(80)
    ]
    return [*rows, *rows[:5], (8, 8, "WK_9", 30, 1)]


def _make_outlets(rng: random.Random) -> list[tuple]:
    coords = [
        (-60 + rng.uniform(0, 0.02), -16 + rng.uniform(0, 0.02)) for _ in range(40)
    ]
    coords += [(-58.5, -17.25)] * 9 + [(-59 + 0.0019 * n, -15.5) for n in range(40)]
    coords += [
        (0.0, 0.0),
        (-0.0, 0.0),
        (-16.0, -60.0),
        (None, -16.0),
        (-60.0, None),
        (None, None),
        (-50.0, -16.0),
    ]
    rng.shuffle(coords)
    customer_types = [
        "BAR",
        "bar",
        "BAR ",
        "",
        "Unknown",
        "CAFÉ",
        "CAFÉ",
        "SHOP",
        "SHOP",
        None,
    ]
    rows = [
        (
            customer_id,
            rng.choice([10, 9, 9, 9, None]),
            1,
            rng.choice(customer_types),
            y,
            x,
            rng.choice([2, 3, 10]),
            1,
        )
        for customer_id, (x, y) in enumerate(coords, 1)
    ]
    return rows + [row for row in rows if row[5] == -58.5][:1] + rows[:2]


PRODUCTS = [
    (1, 'Fizz, "the" best', "SODA", "COLA", "LOW", "TIN", 0.35),
    (1, 'Fizz, "the" best', "SODA", "COLA", "LOW", "TIN", 0.35),
    (2, "a=b", "SODA", "LIME", "LOW", "GLASS", 1.0),
    (3, "\U0001f34b", "soda", "LIME", "HIGH", "TIN", 2.0),
    (4, "～", "JUICE", "APPLE", "HIGH", "", 0.5),
    (5, None, "JUICE", None, "LOW", "TIN", 0.5),
    (6, "it's", None, "APPLE", "LOW", "BOX", None),
    (7, "Unknown", "Unknown", "STILL", "LOW", "BOX", 5.0),
    (50, "Unsold", "WATER", "STILL", "LOW", "BOX", 5.0),
]


def _predictions(rng: random.Random) -> list[tuple]:
    probabilities = [
        0.0,
        0.1,
        0.29,
        0.3,
        0.5,
        0.57,
        0.58,
        0.60005,
        0.60015,
        0.9,
        0.1 + 0.8,
        1.0,
    ]
    pairs = [
        (customer, product) for customer in range(1, 9) for product in range(1, 21)
    ]
    rows = [
        (day, *pair, week, rng.choice(probabilities))
        for week, day in enumerate(BATCH_DATES[:2], 53)
        for pair in pairs
        if pair[0] == 1 or rng.random() < 0.6
    ]
    # Add a run with no positive predictions, on a date that has no purchase batch.
    return [
        *rows,
        (date(2025, 1, 27), 1, 1, 56, 0.5),
        (date(2025, 1, 27), 500, 2, 56, 0.0),
    ]


UPLOADS = [
    (1, date(2025, 1, 6), "outlets.parquet", 10, b"PAR1abcdef"),
    (2, date(2025, 1, 6), "products.parquet", 0, b""),
    (3, date(2025, 1, 6), "purchases.parquet", 9, b"PAR1"),
    (4, date(2025, 1, 6), "outlets.parquet", 6, b"PAR1\x00\xff"),
    (5, date(2025, 1, 13), "Outlets.parquet", 4, b"par1"),
    (6, date(2025, 1, 13), "products.parquet", 4, None),
    (7, date(2025, 1, 20), "../../escape.gz", 4, b"PAR1"),
    (8, date(2025, 1, 20), "purchases.parquet", 3, b"PAR"),
    (9, date(2025, 1, 20), "..", 4, b"PAR1"),
]


def _make_artifacts() -> list[tuple]:
    start = date(2023, 1, 2)
    flags = {
        0: "false",
        7: "false",
        8: "false",
        14: " TRUE\r\n",
        21: "tru",
        28: None,
        35: "",
        378: "no",
        385: "no",
    }
    json_payloads = [
        '{"accuracy": 1,\n "recall": 2.5e-1, "roc_auc": "0.5", "Threshold": 1, "more": {"precision": 3}}',
        '{"accuracy": 0.5, "recall',
        '{"accuracy": 0.5} trailing',
        '{"accuracy": 0.5}] ',
        '{"accuracy": 0.5}, {"accuracy": 0.6}',
        '[{"accuracy": 0.5}]',
        "{'accuracy': 0.5}",
        '{"accuracy": true, "precision": null, "recall": [1], "f1_score": -0.123456789012345}',
        " {} ",
        "null",
        "3",
        "",
        None,
    ]
    rows = [
        (start + timedelta(days), "drift_detection/drift_detected.txt", text)
        for days, text in flags.items()
    ]
    rows += [
        (start + timedelta(weeks=n), "model_export/metrics.json", text)
        for n, text in enumerate(json_payloads)
    ]
    for days in (0, 14):
        paths = (
            "model_export/model.bin",
            "model_export/feature_stats/products.parquet",
            "modelXexport/other",
        )
        rows += [(start + timedelta(days), path, None) for path in paths]
    return rows


def make_random_trees(
    rng: random.Random, model_date: date, splits: list[tuple[str, float]], trees: int
) -> list[tuple]:
    """Return the node rows of a random tree ensemble, with split conditions sampled from `splits`."""
    nodes = []

    def add_subtree(tree_id: int, node_id: int, cover: float, depth: int) -> None:
        if depth == 0 or (node_id and rng.random() < 0.15):
            nodes.append(
                (
                    model_date,
                    tree_id,
                    node_id,
                    "leaf",
                    0.0,
                    -1,
                    -1,
                    -1,
                    0.0,
                    cover,
                    rng.uniform(-1, 1),
                )
            )
            return
        yes = 2 * node_id + 1
        no = 2 * node_id + 2
        yes_fraction = rng.uniform(0.1, 0.9)
        split = rng.choice(splits)
        nodes.append(
            (
                model_date,
                tree_id,
                node_id,
                *split,
                yes,
                no,
                rng.choice([yes, no]),
                rng.random(),
                cover,
                0.0,
            )
        )
        add_subtree(tree_id, yes, cover * yes_fraction, depth - 1)
        add_subtree(tree_id, no, cover * (1 - yes_fraction), depth - 1)

    for tree_id in range(trees):
        add_subtree(tree_id, 0, 1000.0, 4 if splits and tree_id else 0)
    return nodes


def _make_models(rng: random.Random) -> list[tuple]:
    splits = [
        ("items_last_week", 1.0),
        ("items_last_week", 2.5),
        ("items_roll4_mean", 0.25),
        ("avg_time_between_sales", 4.0),
        ("total_transactions", 20.0),
        ("x", -59.5),
        ("size", 1e-05),
        ("brand=a=b", 0.5),
        ("package=", 0.5),
        ("customer_type=SHOP", 0.5),
        ("custom_zone=0", 0.5),
        ("week", 3.0),
        ("brand", 0.5),
    ]
    models = {
        date(2024, 12, 2): splits[:4],
        date(2024, 12, 9): [],
        date(2024, 12, 16): splits[2:],
    }
    models[date(2024, 12, 23)] = splits
    return [
        node
        for day, model_splits in models.items()
        for node in make_random_trees(rng, day, model_splits, trees=6)
    ]


RULES = [
    (1, 1, None),
    (2, 0, []),
    (
        3,
        1,
        [
            "size <= 0.50",
            "size > 0.35",
            None,
            "size != 1",
            "size  < 1",
            "size < 1\n",
            "size < 1.",
            "size < 1e3",
        ],
    ),
    (4, 0, ["total_transactions = 0"]),
    (5, 1, ["x >= -60", "y < -15.5", "X < 0"]),
    (6, 1, ["num_deliver_per_week > 99"]),
    (7, 2, ["size = 1"]),
]


def write(output_dir: Path) -> str:
    """Write the edge-case tables to `output_dir` and return its path."""
    rng = random.Random(7)
    purchases = _make_purchases(rng)
    return write_tables(
        output_dir,
        purchases=purchases,
        purchase_batches=_make_batches(rng, purchases),
        undated_purchases=_make_undated_purchases(rng),
        outlets=_make_outlets(rng),
        products=PRODUCTS,
        past_predictions=_predictions(rng),
        uploads=UPLOADS,
        run_artifacts=_make_artifacts(),
        model_nodes=_make_models(rng),
        explanation_rules=RULES,
    )
