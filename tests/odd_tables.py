"""Small input tables of edge-case rows. All content, including the corrupted text, is synthetic test data."""

import json
import random
from pathlib import Path

from grainmill.layout import GRAINS
from tests.support import INF, NAN, make_arrow_table, at, append_input_file

HEADER = ",".join(GRAINS.features)
ROW = "[1, -2.5, 0, 1e-3, 0.25, 3E0, -0.0]"
TARGETS = [
    ("sorter-main", "a:1"),
    ("sorter-main", "A:1"),
    ("Sorter-main", "a:1"),
    ("other", "ü/=%"),
    ("other", ""),
]

# In the test time zone, daylight saving time skips 02:00 to 03:00 on the day after `START`.
DST_GAP_S = 9000


def grains(rng: random.Random) -> list[tuple]:
    labels = [
        "Arvena",
        "Toskal",
        "Toskal",
        "toskal",
        " Toskal",
        "",
        'a,"b"\nc\\',
        "\uffff",
        "\U0001f33e",
        None,
    ]
    rows = []
    for _ in range(240):
        size = rng.gauss(0, 1)
        features = [
            float(round(15000 + 2000 * size)),
            1e6 + size + rng.random(),
            rng.choice([0.0, -0.0, 1.0]),
            0.1,
            rng.expovariate(1) ** 4,
            -size,
            rng.random(),
        ]
        if rng.random() < 0.2:
            features[rng.randrange(7)] = rng.choice([None, NAN, INF, -INF])
        rows.append((*features, rng.choice(labels)))
    rows += [
        (1.0, 1e6, zero, 0.1, 2.0, 3.0, 0.5, label)
        for zero in (-0.0, 0.0)
        for label in ("Arvena", "Toskal")
    ] * 30
    rows += [(9.0, 1e6, 1.0, 0.1, 2.0, 3.0, 0.5, "single"), (None,) * 8]
    ids = rng.sample(range(-(2**40), 2**62), len(rows))
    return [(grain_id, *row) for grain_id, row in zip(ids, rows, strict=True)]


def lineitem(rng: random.Random) -> list[tuple]:
    values = [0.0, -0.0, 1.0, 2.0, 2.0, 3.0, None, NAN, INF]
    return [
        (*rng.choices(values, k=3), 0.07, rng.choice(["A", "N", "R", "r", None]))
        for _ in range(600)
    ]


def embeddings(rng: random.Random) -> list[tuple]:
    def make_vector() -> list:
        values = [rng.random(), 1e4 + rng.random(), 0.1, rng.gauss(0, 1), rng.random()]
        return [
            rng.choice([None, NAN, INF]) if rng.random() < 0.1 else x
            for x in values[: rng.randint(2, 5)]
        ]

    vectors = [make_vector() for _ in range(80)] + [
        None,
        [],
        [1.0] * 7,
        [1.0, 2.0, None, 3.0, 4.0, 5.0],
    ]
    return [(i, vector, 0) for i, vector in enumerate(vectors)]


def delivery_lines(rng: random.Random) -> list[tuple]:
    values = [
        "1",
        "-2.5",
        "+.5",
        "3.",
        "1e3",
        " 7 ",
        "",
        "NA",
        "NaN",
        "nan",
        "1e999",
        "1f",
        "0x10",
        "inf",
        "\t1",
        "٣",
    ]
    noisy_lines = [
        ",".join(rng.choices(values, k=rng.choice([7, 7, 7, 6, 8]))) for _ in range(60)
    ]
    files = {
        (1, "features"): [HEADER, "1,2,3,4,5,6,7", "", " \r", "8,9,10,11,12,13,NA\r"],
        (1, "targets"): ["", "variety", " Arvena\r", "NA"],
        (2, "features"): [HEADER, *noisy_lines],
        (2, "targets"): [
            "variety",
            *rng.choices(["Arvena", "toskal", "a,b", "na"], k=50),
        ],
        (3, "features"): [
            "extent, area ,remark,area,Perimeter",
            "0.5,1,hello,2,3",
            "1,2",
        ],
        (4, "targets"): ["variety", "Toskal"],
        (5, "features"): [HEADER],
        (5, "targets"): ["variety"],
        (6, "features"): ["", "  "],
        (7, "notes"): ["header", "ignored"],
    }
    # Space out the line numbers so that each file spans multiple blocks.
    return [
        (*file_key, 1 + 30_000 * i, line)
        for file_key, lines in files.items()
        for i, line in enumerate(lines)
    ]


def model_bundles(rng: random.Random) -> list[tuple]:
    means = [15000.0, 1e6, 0.3, 0.1, 20.0, 0.0, 0.5]
    scales = [2000.0, 1.0, 0.5, 1.0, 100.0, 1.0, 0.3]
    rows = []
    for bundle_id, classes in [
        (1, ["Arvena", "Toskal"]),
        (2, ["Arvena", "Zea"]),
        (7, ["Arvena", "Toskal"]),
    ]:
        weights, *fallback_rows = [
            [rng.gauss(0, 1) for _ in range(7)] for _ in range(6)
        ]
        rows.append(
            (
                bundle_id,
                "lr",
                classes,
                GRAINS.features,
                means,
                scales,
                weights,
                rng.random(),
                fallback_rows,
            )
        )
    return [*rows, (3, *rows[0][1:6], [0.0] * 7, 0.0, rows[0][-1])]


REQUEST_BODIES = [
    *[
        None,
        "",
        " ",
        "ping",
        "{} x",
        "{}{}",
        "{}]",
        "[],[]",
        "{},1",
        "{'instances': []}",
        '{"instances": [',
        "NaN",
    ],
    *[
        "{}",
        " { }\n",
        "null",
        "[]",
        "[ ]",
        "0",
        "-0",
        "0.0",
        "-0e3",
        "false",
        '""',
        "\ufeff{}",
        "{,}",
        "[1,]",
    ],
    *[
        "true",
        "1",
        '"0"',
        '"[]"',
        '"null"',
        '"{}"',
        "[0]",
        "[{}]",
        f"[{ROW}]",
        "01",
        "/* a */ {}",
    ],
    '{"instances": null}',
    '{"instances": []}',
    '{"instances": [[]]}',
    '{"instances": 0}',
    '{"instances": {}}',
    '{"instances": [null]}',
    '{"instances": [[1, 2, 3, 4, 5, 6]]}',
    '{"instances": [[1, 2, 3, 4, 5, 6, 7, 8]]}',
    '{"instances": [1, 2, 3, 4, 5, 6, 7]}',
    '{"dataframe_split": null}',
    '{"dataframe_split": []}',
    '{"dataframe_split": {"data": null}}',
    '{"dataframe_split": {"data": []}}',
    f'{{"Instances": [{ROW}]}}',
    f'{{"instances": "[{ROW}]"}}',
    f'{{"instances": ["{ROW.replace(" ", "")}"]}}',
    f'{{"instances": [{ROW}, {ROW}], "note": {{"a": 1, "a": 2}}}}',
    f'{{"inst\\u0061nces": [{ROW}]}}',
    f'{{"instances": [], "instances": [{ROW}]}}',
    f'{{"instances": [{ROW}], "instances": null}}',
    f'{{"instances": null, "dataframe_split": {{"columns": ["x"], "data": 1, "data": [{ROW}]}}}}',
    f'{{"instances": false, "dataframe_split": {{"data": [{ROW}]}}}}',
    f'{{"dataframe_split": {{"Data": [{ROW}]}}}}',
    *[
        f'{{"instances": [{ROW}, [1, 2, 3, 4, 5, 6, {value}], []]}}'.replace(
            ", []", suffix
        )
        for value in [
            '"7"',
            "true",
            "null",
            "[7]",
            "{}",
            "1e999",
            "NaN",
            "1e-999",
            "1" + "0" * 45,
            "0." + "3" * 50,
        ]
        for suffix in ("", ", []")
    ],
]


def scoring_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (at(30 * i), *rng.choice(TARGETS), rng.choice([1, 2, 3, 7]), body)
        for i, body in enumerate(REQUEST_BODIES)
    ]
    rows += [(at(5), *TARGETS[0], 99, body) for body in ("{}", "ping")]
    # Failed requests span midnight; their rate then drops and rises again.
    failure_offsets = [
        *range(1400, 2400, 5),
        *range(2400, 2900, 20),
        *range(2900, 3200, 5),
    ]
    rows += [(at(offset_s), *TARGETS[1], 1, "ping") for offset_s in failure_offsets]
    rows += [
        (at(DST_GAP_S + 600 + offset_s), *TARGETS[2], 1, "{}")
        for offset_s in (0, 0.000001, 30)
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def serving_log(rng: random.Random) -> list[tuple]:
    latencies = [None, NAN, INF, -1.0, 0.0, -0.0, 0.005, 0.1, 1.0, 10.0, 12.5]
    periods = [
        (0, 700, 0.1, 0.2),
        (1500, 2300, 0.95, 3.0),
        (DST_GAP_S - 200, DST_GAP_S + 500, 1.0, 0.05),
    ]
    rows = []
    for target in TARGETS[:4]:
        for start, end, failure_rate, mean_latency in periods:
            for _ in range(rng.choice([3, 150, 250])):
                offset_s = rng.choice(
                    [rng.uniform(start, end), 30 * round(rng.uniform(start, end) / 30)]
                )
                delay = rng.choice([0.1] * 6 + [-2, 400, 600, 600.000001, 3000])
                status = rng.choice([500, 404]) if rng.random() < failure_rate else 200
                latency = (
                    rng.choice(latencies)
                    if rng.random() < 0.2
                    else rng.expovariate(1 / mean_latency)
                )
                outcome = (
                    status,
                    rng.choice([None, 0, 1, 5]),
                    latency,
                    rng.choice([None, NAN, 0.5, rng.random()]),
                )
                rows.append(
                    (
                        at(offset_s),
                        at(offset_s) + (at(delay) - at(0)),
                        *target,
                        *outcome,
                    )
                )
    rows.append((at(61), at(62), *TARGETS[4], 500, None, None, None))
    return [
        (call_id, *row)
        for call_id, row in zip(rng.sample(range(10**6), len(rows)), rows, strict=True)
    ]


PAGE_BODIES = [
    *[
        None,
        "",
        "\n\n",
        "<html>busy</html>",
        "a 1\r\nb 2",
        "a  1",
        "a 1 ",
        " a 1",
        "a 1 17",
        "1a 1",
        "a",
        "a Inf",
    ],
    *[
        "a nan",
        "a 0x1",
        "a{",
        'a{k="v"',
        "a{k=v} 1",
        'a{k="v",} 1',
        'a{k="v",k="w"} 1',
        'a{k="\\t"} 1',
        "é 1",
    ],
    'a 3\n\nb:c 3.\n#x\n_d -0.5\ne 1e+06\nf NaN\ng +Inf\nh -Inf\ni{} 0\nj{k=""} 1\nup 7\n',
    r'a{k="x,k=\"y\" {z} é 1",K="\\n\n\\\"",l="\\"} 2',
    'a{k="x,k=",j="{i="} 2',
    'long{k="' + r"ab\"" * 20_000 + '"} 1',
    "prediction_total 1\n# HELP model_a first\n\nmodel_a 1\n# note\n# HELP other x\nmodel_b 2\n"
    "# HELP Prediction_x\nPrediction_x 3\n# HELP inference_up\ninference_up 1\n# HELP  model_c\nmodel_c 1\n"
    "# HELP last_predicted_class_arvena y\n#HELP other\nlast_predicted_class_arvena 0\n",
    "# HELP prediction_total x\r# HELP other\nbroken # HELP other\n",
]


def scrape_pages(rng: random.Random) -> list[tuple]:
    responses = [(200, body) for body in PAGE_BODIES] + [
        (None, None),
        (None, "a 1"),
        (503, "# HELP model_a\na 1"),
    ]
    return [
        (i, at(400 * i), *rng.choice(TARGETS), *response)
        for i, response in enumerate(responses)
    ]


def metric_samples(rng: random.Random) -> list[tuple]:
    bucket_metric = "prediction_latency_seconds_bucket"
    rows = []

    def add_sample(
        target: tuple, metric: str, labels: dict, offset_s: float, value: float
    ) -> None:
        if rng.random() < 0.04:
            value = rng.choice([None, NAN, INF])
        delay = rng.choice([0.1] * 12 + [200, 600, 601, 2000])
        zone_labels = rng.choice(
            [{}, {"zone": "z"}, {"zone": "", "Zone": "y"}, {"zone": None}]
        )
        rows.append(
            (
                *target,
                metric,
                zone_labels | labels,
                at(offset_s),
                at(offset_s) + (at(delay) - at(0)),
                value,
            )
        )

    for target, start in zip(
        TARGETS[:4], [600, 900, 1200, DST_GAP_S - 900], strict=True
    ):
        predictions = errors = n_fast = n_slow = 0.0
        states = [
            "healthy",
            "failing",
            "slow",
            "idle",
            "idle",
            "idle",
            "down",
            "gone",
            "gone",
            "healthy",
        ]
        for step in range(220):
            offset_s, state = (
                start + 10 * step + rng.choice([0, 0, 2.5, rng.random()]),
                states[step // 22],
            )
            if state == "gone":
                continue
            add_sample(
                target,
                "up",
                {},
                offset_s,
                0.0 if state == "down" or rng.random() < 0.1 else 1.0,
            )
            if state == "down":
                continue
            if step == 40:
                predictions = errors = n_fast = n_slow = 0.0
            predictions += 0 if state == "idle" else rng.randint(0, 9)
            errors += 3 * (state == "failing")
            n_fast = n_fast + 4 * (state != "idle")
            n_slow = n_slow + 2 * (state == "slow")
            add_sample(target, "prediction_total", {}, offset_s, predictions)
            add_sample(target, "prediction_errors_total", {}, offset_s, errors)
            add_sample(
                target,
                rng.choice(["model_probability_arvena", "model_probability_toskal"]),
                {},
                offset_s,
                rng.random(),
            )
            bucket_counts = {
                "0.5": n_fast / 2,
                rng.choice(["1", "1.0"]): n_fast,
                "2.5": n_fast + n_slow / 2,
                "+Inf": n_fast + n_slow,
            }
            for le, count in [
                *bucket_counts.items(),
                (rng.choice(["0", "-1", "inf", "x", "", None]), 1e6),
            ]:
                add_sample(target, bucket_metric, {"le": le}, offset_s, count)
            if step % 17 == 0:
                add_sample(
                    target,
                    "prediction_total",
                    {},
                    offset_s,
                    predictions + rng.choice([-1, 1]),
                )

    unreachable_target = TARGETS[4]
    partial_target = ("partial", "p:1")
    for offset_s in range(0, 200, 5):
        add_sample(unreachable_target, "up", {}, offset_s, 0.0)
        add_sample(
            partial_target, bucket_metric, {"le": "+Inf"}, offset_s, float(offset_s)
        )
        add_sample(
            partial_target, bucket_metric, {"le": "1"}, offset_s + 1000, float(offset_s)
        )
        add_sample(
            partial_target,
            "prediction_total",
            {},
            offset_s,
            rng.choice([-5.0, 0.5, 2.0]),
        )
    return rows


def scrape_targets(rng: random.Random) -> list[tuple]:
    intervals = [
        (("never", "n:1"), 5, None),
        (("never", "n:1"), 100, 200),
        (("later", "l:1"), 90_000, None),
    ]
    for target in [*TARGETS, ("never", "N:1")]:
        for _ in range(25):
            start = 30 * rng.randrange(-20, 140) + rng.choice([0, 0, 0.5, 10])
            intervals.append(
                (
                    target,
                    start,
                    start + rng.choice([-30, 0, 1, 10, 30, 60, 61, 90, 330]),
                )
            )
        intervals.append((target, rng.randrange(10_200, 10_320, 10), None))
    return [
        (i, *target, at(start), None if end is None else at(end))
        for i, (target, start, end) in enumerate(intervals)
    ]


def _make_alert(
    status: object = "firing",
    name: object = "Down",
    starts: object = "2026-03-08T02:30:00Z",
    **overrides,
) -> dict:
    labels = {
        "alertname": name,
        "job": overrides.pop("job", "j"),
        "instance": overrides.pop("instance", "i"),
    }
    return {
        "status": status,
        "labels": labels,
        "startsAt": starts,
        "endsAt": "0001-01-01T00:00:00Z",
    } | overrides


def webhook_posts(rng: random.Random) -> list[tuple]:
    invalid_timestamps = [
        "2026-02-30T00:00:00Z",
        "2026-03-08T24:00:00Z",
        "2026-03-08T02:30:60Z",
        "2026-03-08 02:30:00Z",
        5,
    ]
    alert_lists = [
        [
            _make_alert(),
            _make_alert(),
            _make_alert("resolved", endsAt="2026-03-08T03:30:00Z"),
        ],
        [
            _make_alert(endsAt="2030-01-01T00:00:00Z"),
            _make_alert("resolved", endsAt="2026-03-08T02:45:00Z"),
        ],
        [
            _make_alert(job=5, instance=None),
            _make_alert(job="", instance={}),
            _make_alert(name="«é»"),
            _make_alert(name=""),
        ],
        [
            _make_alert("Firing"),
            _make_alert(["firing"]),
            _make_alert(name=7),
            _make_alert(labels=[]),
            _make_alert(labels=None),
            1,
            None,
            "x",
        ],
        [
            _make_alert(starts=ts)
            for ts in [
                *invalid_timestamps,
                "0000-01-01T00:00:00Z",
                "2026-03-08T02:30:00Z\n",
            ]
        ],
        [_make_alert("resolved", "Open", endsAt=ts) for ts in invalid_timestamps]
        + [_make_alert("resolved", "Ancient")],
    ]
    bodies = [
        json.dumps({"alerts": alerts}, ensure_ascii=ensure_ascii)
        for alerts in alert_lists
        for ensure_ascii in (0, 1)
    ]
    bodies += [
        bodies[0] + " x",
        bodies[0][:-1],
        f"[{bodies[0]}]",
        bodies[0].replace('"alerts"', '"Alerts"'),
    ]
    bodies += [
        '{"alerts": 1, ' + bodies[0][1:],
        bodies[0][:-1] + ', "alerts": {}}',
        "{'a': 1}",
        "",
        "NaN",
        "[1e999]",
    ]
    bodies += [
        ' {"z": [], "a": {}, "z": [1, [2.50]], "\\u00e9": "\\ud800 \\n"}\n',
        "null",
        '"text"',
        "a\nb",
        "\ufeff1",
    ]
    return [
        (i, at(DST_GAP_S + rng.randrange(100) + i * 0.00012), body)
        for i, body in enumerate(bodies)
    ]


def holdout_scores(rng: random.Random) -> list[tuple]:
    labels = ["Toskal", "Toskal", "Arvena", "Arvena", "toskal", None]
    edge_case_scores = [None, NAN, INF, 0.0, -0.0, 1.0, 1.5, -0.5]
    row_generators = {
        "run-0": lambda: (
            rng.choice(labels),
            rng.choice(labels),
            rng.choice([*edge_case_scores, *[rng.random()] * 30]),
        ),
        "run-1": lambda: (rng.choice(labels), "Zea", round(rng.random(), 1)),
        "run-2": lambda: ("Toskal", rng.choice(labels), rng.random()),
        "constant": lambda: (rng.choice(labels), "Arvena", 0.5),
        "no scores": lambda: (rng.choice(labels), "Toskal", None),
        "no labels": lambda: (None, "Toskal", 0.5),
        "no predictions": lambda: (rng.choice(labels), None, rng.random()),
    }
    rows = [
        (run_id, i, *make_row())
        for run_id, make_row in row_generators.items()
        for i in range(400 if run_id == "run-0" else 40)
    ]
    for run_id, base_score, step in [
        ("crowded", 0.5, 1e-13),
        ("near 0", 0.0, 1e-300),
        ("near 1", 1 - 2**-40, 2**-52),
    ]:
        actuals = [
            "Toskal" if i + rng.gauss(0, 9) > 30 else "Arvena" for i in range(60)
        ]
        rows += [
            (run_id, i, actual, "Toskal", base_score + i * step)
            for i, actual in enumerate(actuals)
        ]
    return rows


def run_log(rng: random.Random) -> list[tuple]:
    keys = ["accuracy"] * 5 + [
        "Accuracy",
        "f1",
        "roc_auc",
        "best_family",
        "best_cv_accuracy",
    ]
    metric_values = [0.92, 0.92, 0.9199, 0.95, 0.95, 0.5, None, NAN, INF]
    return [
        (
            entry_id,
            f"run-{rng.randrange(60)}",
            rng.choice(["tuning", "tuning", "Tuning"]),
            rng.choice(["grain-sorter", "grain-sorter", "grader", "new-model", None]),
            rng.choice(["metric"] * 5 + ["tag", "tag", "param", "Metric", ""]),
            rng.choice(keys),
            rng.choice([None, "", "lr", "é" * 500]),
            rng.choice(metric_values),
            at(DST_GAP_S + 1200 * rng.randrange(5)),
        )
        for entry_id in range(500)
    ]


def registry_events(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(
                [
                    "grain-sorter",
                    "grain-sorter",
                    "Grain-sorter",
                    "grader",
                    f"model-{rng.randrange(12)}",
                ]
            ),
            rng.choice([1, 2, 3, 5, 9]),
            rng.choice(
                [
                    "None",
                    "Staging",
                    "Production",
                    "Production",
                    "production",
                    "Archived",
                ]
            ),
            rng.choice([None, "unknown", *[f"run-{rng.randrange(15)}"] * 4]),
            rng.choice([None, 1, 2, 99]),
            at(60 * rng.randrange(4)),
        )
        for _ in range(120)
    ]
    return [
        (i, *row)
        for i, row in enumerate(
            [*rows, ("grain-sorter", 12, "Production", "run-1", 2, at(0))]
        )
    ]


def trials(rng: random.Random) -> list[tuple]:
    scores = [0.9, 0.9, 0.91, 0.95, -INF, None, NAN]
    params = [
        None,
        {},
        {"C": "1.5"},
        {"C": "junk", "max_depth": "7", "n_estimators": None},
        {"subsample": "1"},
    ]
    states = ["COMPLETE"] * 4 + ["FAIL", "RUNNING", "complete"]
    rows = [
        (
            study,
            trial_no,
            rng.choice(["rf", "gbm", "lr", "svm", None]),
            *map(rng.choice, (params, scores, states)),
        )
        for study in range(6)
        for trial_no in rng.sample(range(400_000), 25)
    ]
    rows += [(6, trial_no, "lr", None, -INF, "COMPLETE") for trial_no in range(3)]
    return [*rows, (7, 0, "lr", {"C": "1"}, None, "RUNNING")]


_UNIQUE_ROW_GENERATORS = [grains, lineitem, embeddings, model_bundles, webhook_posts]
_DUPLICATED_ROW_GENERATORS = [
    delivery_lines,
    scoring_requests,
    serving_log,
    scrape_pages,
    metric_samples,
    scrape_targets,
    holdout_scores,
    run_log,
    registry_events,
    trials,
]


def write_edge_case_tables(data_dir: Path, seed: str = "") -> str:
    """Write each table as three files of shuffled rows, adding duplicates to the tables that allow them."""
    for generator in _UNIQUE_ROW_GENERATORS + _DUPLICATED_ROW_GENERATORS:
        rng = random.Random(generator.__name__ + seed)
        rows = generator(rng)
        if generator in _DUPLICATED_ROW_GENERATORS:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        for part in range(3):
            append_input_file(
                data_dir,
                generator.__name__,
                make_arrow_table(generator.__name__, rows[part::3]),
            )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except for `model_bundles`, which is populated."""
    for generator in _UNIQUE_ROW_GENERATORS + _DUPLICATED_ROW_GENERATORS:
        append_input_file(
            data_dir,
            generator.__name__,
            generator(random.Random(0)) if generator is model_bundles else [],
        )
    return str(data_dir)
