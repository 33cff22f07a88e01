"""Synthetic test data, including deliberately malformed export lines."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.schema import FIELDS, MEASURES
from panelcast.sources.tables import SCHEMAS

SKEWED_STATION_ID = 999
HUGE_STATION_ID = 2**62 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()),
}


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def make_date(day_no):
    return date(2021, 12, 31) + timedelta(days=day_no)


def make_observation(obs_id, stn, day_no, received_at=datetime(2023, 1, 1), **measures):
    """Build a feed row for day `day_no` of 2022, with each measure defaulting to 1."""
    keys = {
        "obs_id": obs_id,
        "stn": stn,
        "obs_date": None if day_no is None else make_date(day_no),
    }
    return keys | dict.fromkeys(MEASURES, 1.0) | measures | {"received_at": received_at}


def make_text_line(stn, obs_date, **fields):
    """Build a CSV export line, with each field defaulting to its 1-based position."""
    values = {name: position for position, name in enumerate(FIELDS, start=1)}
    return ",".join(
        map(str, (values | {"stn": stn, "obs_date": obs_date} | fields).values())
    )


def make_export_line(
    line_id, text, file_name="daily.txt", received_at=datetime(2023, 1, 1)
):
    return dict(
        line_id=line_id, file_name=file_name, line_text=text, received_at=received_at
    )


def make_edge_case_tables():
    rng = random.Random(7)
    feed = _generate_feed(rng)
    models, nodes = _generate_models(rng)
    return {
        "daily_obs": feed,
        "export_lines": _generate_export_lines(rng, _generate_feed(rng)),
        "forecast_log": _generate_forecast_log(rng),
        "tree_models": models,
        "tree_nodes": nodes,
    }


def _generate_feed(rng):
    # The skewed station has over a third of the rows, half of them on a single day.
    days_by_station = {
        SKEWED_STATION_ID: [400] * 300 + [rng.randrange(1090) for _ in range(300)],
        HUGE_STATION_ID: list(range(600, 1000)),
        260: [day for day in range(0, 1090, 2) if not 200 < day < 420],
        -5: [3, 3, 900],
        7: [10],
        None: [1, 2, 2],
        270: [None, None, 5, 6],
    }
    obs_ids = count(2**40)
    rows = []
    for stn, days in days_by_station.items():
        prev_pressure = 10.0
        for day_no in sorted(days, key=lambda day: day or 0):
            measures = {name: float(rng.randint(-3, 20)) for name in MEASURES}
            measures["q"] = rng.uniform(0, 20)
            measures["rh"] = max(
                0.0, 14 - prev_pressure + rng.choice([-2, 0, 0.05, 0.1, 3])
            )
            prev_pressure = measures["pg"]
            if rng.random() < 0.08:
                sentinel_value = rng.choice([None, nan, -1.0, -9999.0])
                measures[rng.choice([*MEASURES, "rh", "rh"])] = sentinel_value
            delay_days = rng.choice([1] * 9 + [500])
            received_at = datetime.combine(
                make_date((day_no or 0) + delay_days), datetime.min.time()
            )
            rows.append(
                make_observation(next(obs_ids), stn, day_no, received_at, **measures)
            )
            if rng.random() < 0.04:
                rows.append(rows[-1] | {"obs_id": next(obs_ids)})
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng, feed):
    def format_measure(value):
        return "     " if value is None else f"{value:5g}"

    texts = [
        make_text_line(
            "" if row["stn"] is None else f"{row['stn']:5d}",
            f"{row['obs_date']:%Y%m%d}" if row["obs_date"] else "",
            **{name: format_measure(row[name]) for name in MEASURES},
        )
        for row in feed
    ]
    texts += [make_text_line(SKEWED_STATION_ID, 20230301)] * 90
    texts += [
        "",
        "   ",
        "#",
        "# µ, ±" + "," * 30_000,
        " # not a comment",
        ",".join(FIELDS),
    ]
    texts += [
        "260",
        "260,20220105",
        "," * 40,
        make_text_line(260, 20220107) + "," * 25_000,
    ]
    texts += [
        make_text_line(stn, 20220109)
        for stn in ("0260", "+260", "S260", "260.0", 2**63, '"260')
    ]
    edge_case_dates = (
        20220230,
        "2022-01-11",
        2022011,
        "+202201011",
        "00000101",
        " 20220111 ",
        15821010,
    )
    texts += [make_text_line(260, obs_date) for obs_date in edge_case_dates]
    edge_case_numbers = (
        *"+14 1e2 .5 5. 12mm 12d 0x1p3 −12".split(),
        "1 2",
        "Infinity",
        "~" * 5000,
    )
    texts += [
        make_text_line(280, 20220101 + i, tg=text)
        for i, text in enumerate(edge_case_numbers)
    ]
    rng.shuffle(texts)

    file_names = ["a.txt", "A.txt", "a (copy) [2].txt"]
    received_times = [datetime(2023, 6, 1), datetime(2024, 1, 1), datetime(2024, 6, 1)]
    lines = [
        make_export_line(
            line_id, text, rng.choice(file_names), rng.choice(received_times)
        )
        for line_id, text in enumerate(texts)
    ]
    return [*lines, make_export_line(-1, "# nothing but a comment", "notes.txt")]


def _generate_forecast_log(rng):
    probability_vectors = [
        None,
        [],
        [1.0, 0.0],
        [0.3, 0.7],
        [0.1, None, 0.9],
        [nan, 1.5, -0.1, 0.25],
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "model_name": rng.choice(["tree", "Tree ", "forêt"]),
            "split_name": rng.choice(["train", "test", "test", "Test", None]),
            "stn": rng.choice(
                [None, SKEWED_STATION_ID, HUGE_STATION_ID, *[rng.randrange(90)] * 4]
            ),
            "obs_date": rng.choice(
                [None, make_date(rng.randrange(70)), make_date(400)]
            ),
            "label": rng.choice([None, nan, 1.0, 1.0, 2.0, 2.0, 3.0]),
            "prediction": rng.choice([None, nan, 0.0, 1.0, 1.0, 2.0, 2.0]),
            "probability": rng.choice(probability_vectors),
            "logged_at": datetime(2023, 1, 1) + timedelta(hours=forecast_id),
        }
        for forecast_id in range(1500)
    ]
    return rows + rng.choices(rows, k=200)


def _generate_models(rng):
    model_specs = [
        ("tree", [0.1, 5.0], [4]),
        ("tree", [0.1], [0]),
        ("tree", [0.0, 3.0], [9]),
        ("forest", [0.0, 2.0, 8.0], [2, 0, 3, 1, 2]),
        ("boosted", [0.1], [2, 3, 0, 2]),
    ]
    models, nodes = [], []
    for model_id, (kind, class_thresholds, depths) in enumerate(
        model_specs, start=2**33
    ):
        weights = [
            0.1 if kind == "boosted" and tree_no else 1.0
            for tree_no in range(len(depths))
        ]
        models.append(
            dict(
                model_id=model_id,
                model_name=kind,
                kind=kind,
                cuts=class_thresholds,
                tree_weights=weights,
            )
        )
        n_classes = 0 if kind == "boosted" else len(class_thresholds) + 1
        for tree_no, depth in enumerate(depths):
            tree_key = {"model_id": model_id, "tree_no": tree_no}
            nodes += [
                tree_key | node for node in generate_random_tree(rng, depth, n_classes)
            ]
    rng.shuffle(nodes)
    return models, [node | {"node_id": node_id} for node_id, node in enumerate(nodes)]


def generate_random_tree(rng, depth, n_classes):
    """Yield the nodes of a full binary tree with shuffled numbering and many tied class counts."""
    n_nodes = 2 ** (depth + 1) - 1
    node_numbers = [0, *rng.sample(range(1, n_nodes), n_nodes - 1)]
    for i, node_no in enumerate(node_numbers):
        is_split = 2 * i + 1 < n_nodes
        class_counts = [rng.randint(0, 2) + (label == 1) for label in range(n_classes)]
        yield {
            "node_no": node_no,
            "left_no": node_numbers[2 * i + 1] if is_split else -1,
            "right_no": node_numbers[2 * i + 2] if is_split else -1,
            "feature_no": rng.randrange(12) if is_split else -1,
            "threshold": rng.randint(-4, 36) / 2 if is_split else 0.0,
            "gain": rng.random() if is_split else 0.0,
            "n_rows": sum(class_counts) or 5,
            "class_counts": class_counts,
            "leaf_value": 0.0 if is_split or n_classes else rng.uniform(-1, 1),
        }
