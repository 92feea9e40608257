"""Builders for test input tables. All respondents, CSV lines and model trees are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paxlens.schema import FEED_TYPES, RATING_SOURCES, RAW_TYPES
from paxlens.sources.tables import SAVED_LEVELS
from paxlens.versions import VERSIONS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LINE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
NODE_FIELDS = {
    "feature": pa.string(),
    "threshold": pa.float64(),
    "null_left": pa.bool_(),
    "left_node": pa.int32(),
    "right_node": pa.int32(),
    "leaf_value": pa.float64(),
}
TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "model_version": pa.string(),
        "tree_no": pa.int32(),
        "nodes": pa.list_(pa.struct(NODE_FIELDS)),
    }
)


def make_respondent(id, **overrides):
    """Build a raw survey row from default values and ``overrides``."""
    return {
        "id": id,
        "gender": "Female",
        "customer_type": "Loyal Customer",
        "age": 40,
        "type_of_travel": "Business travel",
        "travel_class": "Eco",
        "flight_distance": 500,
        **dict.fromkeys(RATING_SOURCES.values(), 4),
        "departure_delay_in_minutes": 0,
        "arrival_delay_in_minutes": 0.0,
        "satisfaction": "satisfied",
        **overrides,
    }


def make_delivery(delivery_id, id, received, submitted=None, **overrides):
    """Build a feed row. ``received`` and ``submitted`` are ISO 8601 timestamp strings."""
    return {
        "delivery_id": delivery_id,
        "received_at": dt.datetime.fromisoformat(received),
        "submitted_at": submitted and dt.datetime.fromisoformat(submitted),
        **make_respondent(id, **overrides),
    }


def csv_line(id, **overrides):
    """Build a CSV line, writing values verbatim without quoting or escaping."""
    return ",".join(str(value) for value in make_respondent(id, **overrides).values())


def arrow_table(rows, types):
    return pa.Table.from_pylist(
        rows, pa.schema({n: ARROW_TYPES[t] for n, t in types.items()})
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(arrow_table(rows, RAW_TYPES))


def write_table(data_dir, name, rows, types=RAW_TYPES):
    path = Path(data_dir) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, types), path)


def write_feed_file(data_dir, file_name, rows):
    """Add a Parquet file containing ``rows`` to the survey feed directory."""
    write_table(Path(data_dir) / "survey_feed.parquet", file_name, rows, FEED_TYPES)


def random_tree(rng, features, max_depth, leaf_probability=0.15):
    """Generate the nodes of a random decision tree, shuffled except for the root.

    Paths may split on a feature more than once or be unreachable.
    """
    nodes = []

    def build_subtree(remaining_depth):
        node = {}
        nodes.append(node)
        if remaining_depth == 0 or (
            remaining_depth < max_depth and rng.random() < leaf_probability
        ):
            node["leaf_value"] = rng.randint(-16, 16) / 16
        else:
            node["feature"] = rng.choice(features)
            node["threshold"] = rng.choice(
                [0.0, 0.5, 0.5, 1.0, 2.5, 3.0, 3.25, 4.5, 30.0, 412.0]
            )
            node["null_left"] = rng.random() < 0.5
            node["children"] = build_subtree(remaining_depth - 1), build_subtree(
                remaining_depth - 1
            )
        return node

    build_subtree(max_depth)
    nodes[1:] = rng.sample(nodes[1:], len(nodes) - 1)
    node_indices = {id(node): i for i, node in enumerate(nodes)}
    for node in nodes:
        for side, child in zip(("left_node", "right_node"), node.pop("children", ())):
            node[side] = node_indices[id(child)]
    return nodes


def write_models(data_dir, seed=5):
    """Write random trees for every model version.

    Each version has a single-leaf tree, a 128-leaf tree and a duplicate ``tree_no``.
    No tree uses ``is_loyal_customer``.
    """
    rng, trees = random.Random(seed), []
    for name, version in VERSIONS.items():
        features = [feature.name for feature in version.features.inputs(SAVED_LEVELS)]
        features.remove("is_loyal_customer")
        for tree_no, depth in [(3, 7), (1, 2), (2, 0), (4, 3), (4, 4), (6, 5)]:
            nodes = random_tree(
                rng, rng.sample(features, 6), depth, 0 if depth == 7 else 0.15
            )
            trees.append(
                {
                    "tree_id": len(trees),
                    "model_version": name,
                    "tree_no": tree_no,
                    "nodes": nodes,
                }
            )
    pq.write_table(
        pa.Table.from_pylist(trees, TREE_SCHEMA), Path(data_dir) / "model_trees.parquet"
    )


def edge_case_answers(rng):
    """Generate edge-case survey answers in which any field may be null.

    One rating is always null, and another is constant when present.
    """
    choices = {
        "gender": ["Female", "Male", "male", "", " ", "\U0001f642", "\uff5e"],
        "customer_type": ["Loyal Customer"] * 4
        + ["Loyal\u00a0Customer", 'a, "b"', "x" * 5000],
        "age": [0, 7, 25, 25, 40, 41, 63, 125, -3],
        "type_of_travel": ["Personal Travel", "Business travel", "personal travel"],
        "travel_class": ["Business"] * 3
        + ["Eco", "Eco Plus", "business", "Éco", "it's `x`"],
        "flight_distance": [412, rng.randint(1, 40), rng.randint(50, 5000)],
        **dict.fromkeys(RATING_SOURCES.values(), [0, 1, 2, 3, 4, 5] * 3 + [-1, 9]),
        "gate_location": [None],
        "food_and_drink": [2],
        "departure_delay_in_minutes": [
            0,
            0,
            0,
            4,
            5,
            10,
            11,
            195,
            196,
            1000,
            1600,
            1601,
            2000,
            -5,
        ],
        "arrival_delay_in_minutes": [
            None,
            0.0,
            -0.0,
            0.5,
            -0.5,
            2.5,
            -2.5,
            9.49,
            999.9,
            1000.0,
        ],
        "satisfaction": ["satisfied"] * 3
        + ["neutral or dissatisfied", "Satisfied", ""],
    }
    answers = {
        n: None if rng.random() < 0.1 else rng.choice(c) for n, c in choices.items()
    }
    if rng.random() < 0.8:
        answers["ease_of_online_booking"] = answers["inflight_wifi_service"]
    if rng.random() < 0.05:
        answers.update(dict.fromkeys(RATING_SOURCES.values()))
    return answers


def edge_case_feed(rng, size):
    """Generate deliveries that span a year boundary and include duplicates and corrections.

    The key is skewed: about a third of the deliveries have respondent ID 0.
    """
    days = [
        "2024-12-29",
        "2024-12-30",
        "2024-12-31",
        "2025-01-01",
        "2025-01-05",
        "2025-03-01",
    ]
    timestamps = [
        f"{day} {time}"
        for day in days
        for time in ("00:00:00", "12:00:00", "23:59:59.999")
    ]
    rows = [
        make_delivery(
            delivery_id,
            rng.choice(
                [0, 0, None, rng.randint(1, 20), *rng.sample(range(200, 500), 2)]
            ),
            rng.choice(timestamps),
            rng.choice([None, None, *timestamps]),
            **edge_case_answers(rng),
        )
        for delivery_id in range(size)
    ]
    rows += rng.choices(rows, k=size // 5) + [rows[0]] * (size // 2)
    return rng.sample(rows, len(rows))


# Deliberately malformed synthetic CSV lines, keyed by rejection reason.
BAD_LINES = {
    "blank line": [""],
    "stray quote": [
        csv_line(1, gender=text) for text in ('Fe"male', '"Female', '"a"b', ' "a"')
    ],
    "too few fields": [
        " ",
        csv_line(2).rpartition(",")[0],
        csv_line(3).replace(",", ";"),
    ],
    "too many fields": [csv_line(4) + ",", csv_line(5) * 40],
    "no id": [csv_line(""), csv_line('""')],
    "bad number in id": [",".join(RAW_TYPES), csv_line(2**63)],
    "bad number in age": [
        csv_line(6, age=t) for t in ("+4", " 4", "4.0", "1e1", "-", "\u0664")
    ],
    "bad number in arrival_delay_in_minutes": [
        csv_line(7, arrival_delay_in_minutes=text)
        for text in ("1.", ".5", "NaN", "1e3", "1d", "9" * 400, "1\u2028")
    ],
}
GOOD_LINES = [
    csv_line(10),
    csv_line(10),
    csv_line(-(2**63), age="007", arrival_delay_in_minutes="-12"),
    csv_line(
        '"11"', age='""', gender="", customer_type='"Loyal, ""gold"""', satisfaction=""
    ),
    csv_line(
        12, gender=" É ", customer_type='"' + 'ab""' * 5000 + '"', travel_class='""""'
    ),
    csv_line(
        13, gender="back\\slash", arrival_delay_in_minutes='"2.50"', satisfaction='","'
    ),
]


def write_edge_case_tables(data_dir, seed=1, size=300):
    """Write all five input tables with edge-case data and return the directory path."""
    rng = random.Random(seed)
    train = [
        make_respondent(id, **edge_case_answers(rng))
        for id in rng.sample(range(-9, 400), size)
    ]
    test = [
        make_respondent(id, **edge_case_answers(rng))
        for id in range(400, 400 + size // 3)
    ]
    write_table(data_dir, "train_raw", train)
    write_table(
        data_dir,
        "test_raw",
        [*test, *train[:3], make_respondent(999, travel_class="First")],
    )
    write_table(data_dir, "survey_feed", edge_case_feed(rng, size), FEED_TYPES)

    header = ",".join(RAW_TYPES)
    bad_lines = [line for lines in BAD_LINES.values() for line in lines]
    lines_by_file = {
        "train_000001.csv": [header, *GOOD_LINES, *bad_lines],
        "test_late_2.csv": [csv_line(99), *bad_lines, *GOOD_LINES],
        "holdout.csv": [header, csv_line(14)],
    }
    lines = [
        (name, *line)
        for name, texts in lines_by_file.items()
        for line in enumerate(texts, 1)
    ]
    rows = [
        dict(zip(LINE_TYPES, (line_id, *line))) for line_id, line in enumerate(lines)
    ]
    write_table(data_dir, "survey_lines", rows, LINE_TYPES)
    write_models(data_dir, seed)
    return str(data_dir)
