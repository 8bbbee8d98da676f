"""Edge-case test data for a small fleet.

All data is synthetic, including the deliberately malformed payloads and CSV lines.
"""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

from fleetpulse.layouts import CPU, DISK, LAYOUTS, MEM, METRICS, NET, Layout
from tests.building import timestamp_at, make_payload

SERVERS = [
    "web",
    "WEB",
    "web ",
    " ",
    'db,"old"',
    "café",
    "café",
    "�",
    "\U0001f5a5",
    "two\nlines",
    "#back\\slash\\",
    "null",
    "x" * 300,
]
BAD_TIMES = [
    None,
    "",
    "24:00:00",
    "21:60:00",
    "1:00:00",
    "21:00",
    "21:00:05.",
    "21:00:05.1234567",
    "21:00:05\n",
    " 21:00:05",
    "２1:00:05",
    "2025-03-14 21:00:05",
]
UNUSUAL_NUMBERS = [" 45.2 ", "3.5e1", ".5", "5.", "+7", "-0", "1E+2", "007"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12,5",
    "1d",
    "0x1p3",
    "4\t",
    "1 2",
]

# Each period crosses a boundary: midnight, the first reported window, an hour or a table partition.
_PERIOD_START_TIMES = [
    "00:00:03",
    "20:53:20",
    "20:59:10",
    "21:29:10",
    "21:59:10",
    "23:58:20",
]
_METRIC_LEVELS = {
    "cpu_pct": [20.0, 90.73, 90.735, 97.5],
    "mem_pct": [40.125, 77.73, 77.74, 88.0],
    "net_in": [100.0, 4672.74, 4672.744, 4672.745, 9000.0],
    "net_out": [0.0, 250.5],
    "disk_io": [10.0, 4519.4, 4519.404, 4519.405, 7000.0],
}
_GLITCH_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -1.0,
    255.0,
    99999999.995,
    4294967295.0,
]

_JSON_KEY_FIELDS = '"ts": "23:59:00", "server_id": "web"'
EDGE_CASE_PAYLOADS = {
    None: "not_json_object",
    "": "not_json_object",
    "null": "not_json_object",
    "41.5": "not_json_object",
    '["23:59:00", "web", 1]': "not_json_object",
    f'[{{{_JSON_KEY_FIELDS}, "cpu_pct": 1}}]': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1,}}': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1}} more': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1}}]': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1}},{{"end_marker":0}}]': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": NaN}}': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 01}}': "not_json_object",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1, "load": -Infinity}}': "not_json_object",
    f"{{{_JSON_KEY_FIELDS}, 'cpu_pct': 1}}": "not_json_object",
    '{"ts": "23:59:00", "server_id": "a\tb", "cpu_pct": 1}': "not_json_object",
    "{}": "missing_field",
    f"{{{_JSON_KEY_FIELDS}}}": "missing_field",
    f'{{{_JSON_KEY_FIELDS}, "CPU_PCT": 1}}': "missing_field",
    f'{{{_JSON_KEY_FIELDS}, "inner": {{"cpu_pct": 1}}}}': "missing_field",
    '{"ts": 5, "cpu_pct": 1}': "missing_field",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": "1"}}': "bad_value",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": true}}': "bad_value",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": [1]}}': "bad_value",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1e999}}': "bad_value",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 1, "cpu_pct": "x"}}': "bad_value",
    '{"ts": null, "server_id": "web", "cpu_pct": 1}': "bad_value",
    '{"ts": "23:59:00", "server_id": 7, "cpu_pct": 1}': "bad_value",
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": null}}': None,
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 4.15E1}}': None,
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": "x", "cpu_pct": 2}}': None,
    f'{{{_JSON_KEY_FIELDS}, "cpu_pct": 3, "mem_pct": "x", "end_marker": [{{}}]}}': None,
    f' {{"cpu_pct":4,\n{_JSON_KEY_FIELDS}}}\n': None,
    '{"ts":"23:59:00","server_id":"a:b}","cpu_pct":-0.0}': None,
    '{"t\\u0073": "23:59:00", "server_id": "caf\\u00e9", "cpu_pct": 5}': None,
}

Sample = tuple[datetime, str | None, str | None, dict[str, float | None]]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, deterministically for a given seed."""
    rng = random.Random(seed)
    samples = list(_generate_samples(rng))
    return {
        "server_metrics": list(_generate_wide_rows(samples, rng)),
        "topic_messages": _generate_messages(samples, rng),
        **{
            layout.table: _generate_raw_rows(samples, layout, rng) for layout in LAYOUTS
        },
        "csv_lines": list(_generate_csv_lines()),
        "threshold_sets": [
            (9, 50.0, 77.73, 100.0, 10.0),
            (-1, 90.73, 77.73, 4672.74, 4519.4),
            (3, None, 10.0, 10.0, math.nan),
            (4, -math.inf, 10.0, math.inf, 10.0),
        ],
    }


def _generate_samples(rng: random.Random) -> Iterator[Sample]:
    levels = {metric: values[0] for metric, values in _METRIC_LEVELS.items()}

    def generate_readings() -> dict[str, float | None]:
        for metric, values in _METRIC_LEVELS.items():
            if rng.random() < 0.15:
                levels[metric] = rng.choice(values)
        return {
            metric: rng.choice(_GLITCH_VALUES) if rng.random() < 0.04 else level
            for metric, level in levels.items()
        }

    for start in _PERIOD_START_TIMES:
        intervals = {
            server: rng.choice([5, 10, 30, 31]) for server in rng.sample(SERVERS, 7)
        }
        for server, interval in {**intervals, "gateway": 1.249999}.items():
            for index in range(int(100 / interval)):
                event_time = timestamp_at(start, index * interval)
                yield event_time, event_time.time().isoformat(), server, generate_readings()
                if rng.random() < 0.05:
                    yield event_time, event_time.time().isoformat(
                        "microseconds"
                    ), server, generate_readings()
    yield timestamp_at("23:59:59.999999"), "23:59:59.999999", "web", generate_readings()
    yield timestamp_at("22:10:00"), "22:10:00", "silent", dict.fromkeys(METRICS)
    for ts in BAD_TIMES:
        yield timestamp_at("21:00:05"), ts, "web", generate_readings()
    for server in (None, ""):
        yield timestamp_at("21:00:05"), "21:00:05", server, generate_readings()


def _drop_and_duplicate(samples: list[Sample], rng: random.Random) -> Iterator[Sample]:
    for sample in samples:
        yield from [sample] * rng.choices([0, 1, 2, 3], [5, 85, 7, 3])[0]


def _generate_raw_rows(
    samples: list[Sample], layout: Layout, rng: random.Random
) -> list[tuple]:
    rows = [
        (ts, server, *(values[metric] for metric in layout.metrics))
        for _, ts, server, values in _drop_and_duplicate(samples, rng)
    ]
    return rng.sample(rows, len(rows))


def _generate_wide_rows(samples: list[Sample], rng: random.Random) -> Iterator[tuple]:
    for _, ts, server, values in _drop_and_duplicate(samples, rng):
        yield ts, server, *(
            None if value is None else str(value) for value in values.values()
        )
    for second, field in enumerate(UNUSUAL_NUMBERS + INVALID_NUMBERS):
        yield f"21:10:{second:02}", "web", field, "1", "2", "3", "4"
        yield f"21:11:{second:02}", "web", "1", field, "2", field, field
    yield (None,) * 7


def _generate_messages(samples: list[Sample], rng: random.Random) -> list[tuple]:
    messages = []
    for layout in LAYOUTS:
        for event_time, ts, server, values in _drop_and_duplicate(samples, rng):
            day_offset = timedelta(days=event_time.hour == 0)
            lag = timedelta(
                seconds=rng.choice([-20, 0, 0.25, 0.25, 30, 30.000001, 2400])
            )
            payload = make_payload(
                layout, ts, server, *(values[metric] for metric in layout.metrics)
            )
            messages.append((event_time + day_offset + lag, layout.topic, payload))
    for payload in EDGE_CASE_PAYLOADS:
        messages += [
            (timestamp_at("23:59:01"), layout.topic, payload) for layout in (CPU, NET)
        ]
    messages.append(
        (
            timestamp_at("23:59:01"),
            MEM.topic,
            make_payload(MEM, "23:59:00.0", "web", 80),
        )
    )
    for unknown_topic in ("topic-gpu", "Topic-DISK", "topic-disk ", ""):
        messages.append(
            (
                timestamp_at("23:59:02"),
                unknown_topic,
                make_payload(DISK, "23:59:00", "web", 1),
            )
        )
    messages.sort(key=lambda message: message[0])
    return [
        (topic, rng.randrange(3), 2**18 - 900 + 3 * index, arrival_time, payload)
        for index, (arrival_time, topic, payload) in enumerate(messages)
    ]


def _generate_csv_lines() -> Iterator[tuple]:
    def build_data_lines(num_metrics: int) -> list[str]:
        metric_fields = ",1" * num_metrics
        prefixes = [
            "21:00:00,web",
            ",",
            '"21:00:00","db,""old"""',
            ' 21:00:00 ,""',
            '21:00:00,"open',
            '21:00:00,"a"b',
            '21:00:00,a"b',
            f'21:00:00,"{"y" * 20_000}"',
            "21:00:00",
            "21:00:00,web,9",
        ]
        fields = [
            *UNUSUAL_NUMBERS,
            *filter(None, INVALID_NUMBERS),
            "",
            '""',
            '"2.5"',
            "1e39",
        ]
        edge_case_lines = [
            f"21:00:00,web{metric_fields[2:]},{field}" for field in fields
        ]
        return [
            "",
            " ",
            *(prefix + metric_fields for prefix in prefixes),
            *edge_case_lines,
        ]

    headers = {
        "a/dataset.csv": "ts,server_id,cpu_pct,mem_pct,net_in,net_out,disk_io",
        "b/dataset.csv": 'server_id,"ts",disk_io,mem_pct,net_in,net_out,cpu_pct',
        "c/dataset.csv": "ts,server_id,rack,cpu_pct,mem_pct,net_in,net_out,disk_io",
        "d/dataset.csv": "ts,server_id,ts,cpu_pct,mem_pct,net_in,net_out,disk_io",
        "e/dataset.csv": "ts,server_id,cpu_pct,mem_pct,net_in,net_out",
        "f/dataset.csv": 'ts,"server_id,cpu_pct,mem_pct,net_in,net_out,disk_io',
        "cpu_data.csv": "ts,server_id,cpu_pct",
        "b/cpu_data.csv": "server_id,ts,cpu_pct",
        "c/cpu_data.csv": "ts,server_id,CPU_PCT",
        "d/cpu_data.csv": "",
        "a/mem_data.csv": "ts,server_id,mem_pct",
        "a/net_data.csv": "ts,server_id,net_in,net_out",
        "a/disk_data.csv": "ts,server_id,disk_io",
        "a/old_cpu_data.csv": "ts,server_id,cpu_pct",
    }
    for first_line_no, (path, header) in enumerate(headers.items(), -2):
        for index, text in enumerate(
            [header, *build_data_lines(header.count(",") - 1), header]
        ):
            yield path, first_line_no + 2 * index, text
    yield "b/disk_data.csv", 1, "ts,server_id,disk_io"
