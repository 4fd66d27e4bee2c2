"""Small synthetic traffic tables that cover edge cases for the tests."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clusterwatch.sources.schema import FEATURES, NUMERICS, RECORD_COLUMNS, RECORD_TYPES

ARROW_TYPES = {"INT": pa.int32(), "DOUBLE": pa.float64(), "STRING": pa.string()}
RECORD_FIELDS = [
    (name, ARROW_TYPES[sql_type]) for name, sql_type in RECORD_TYPES.items()
]
KEY_FIELDS = [
    ("conn_id", pa.int64()),
    ("host_id", pa.int64()),
    ("started_at", pa.timestamp("us")),
]
ARCHIVE_SCHEMA = pa.schema(KEY_FIELDS + RECORD_FIELDS)
LIVE_SCHEMA = pa.schema(
    [*KEY_FIELDS, ("received_at", pa.timestamp("us")), *RECORD_FIELDS]
)

RARE_SERVICES = ["WEB", "web ", "", "café", "café", "～", "\U0001f600", "o'`\\${x}"]
LABELS = ["normal."] * 8 + [
    "sweep.",
    "pry.",
    "normal",
    "NORMAL.",
    "sweep..",
    "pry. ",
    "new.",
    None,
]
LIVE_START = datetime(2025, 3, 8, 22)


def make_record(**values):
    """Build a valid record with the given overrides. Numeric fields default to 0."""
    defaults = {
        "protocol_type": "tcp",
        "service": "web",
        "flag": "DONE",
        "label": "normal.",
    }
    return {**dict.fromkeys(NUMERICS, 0), **defaults, **values}


def line(**values):
    """Format a record as a capture file CSV line, leaving null and non-finite values empty."""
    record = make_record(**values)
    fields = (
        "" if record[name] is None else str(record[name]) for name in RECORD_COLUMNS
    )
    return ",".join(
        "" if field in ("nan", "inf", "-inf") else field for field in fields
    )


def records(n, rng):
    """Generate ``n`` records, a third of them from a single flood attack.

    The rest vary and include outliers, rare categories and invalid values.
    """
    flood = {"protocol_type": "icmp", "service": "echo", "src_bytes": 596, "count": 511}
    rows = [
        make_record(**flood, label=rng.choice(["storm."] * 9 + [None]))
        for _ in range(n // 3)
    ]
    rows += [
        make_record(service=name, src_bytes=size)
        for name in RARE_SERVICES
        for size in (10, 20)
    ]
    rows += [
        make_record(dst_bytes=2**31 - 1),
        make_record(src_bytes=1_300_000_000, label="sweep."),
    ]
    rows += [
        make_record(duration=-1),
        make_record(serror_rate=2.55),
        make_record(serror_rate=-0.0),
    ]
    rows += [make_record(flag=None), make_record(hot=None, same_srv_rate=math.nan)]
    rows += [
        make_record(rerror_rate=math.nan),
        make_record(rerror_rate=-math.inf, diff_srv_rate=math.inf),
    ]
    while len(rows) < n:
        random_record = make_record(
            protocol_type=rng.choice(["tcp", "tcp", "udp"]),
            service=rng.choice(["web", "web", "mail", "names"]),
            flag=rng.choice(["DONE"] * 5 + ["REFUSED", "HALF"]),
            duration=int(rng.expovariate(0.2)),
            src_bytes=int(rng.lognormvariate(6, 2)),
            dst_bytes=int(rng.lognormvariate(7, 2)),
            logged_in=rng.randrange(2),
            count=rng.randrange(1, 300),
            srv_count=rng.randrange(1, 30),
            same_srv_rate=rng.randrange(101) / 100,
            dst_host_count=rng.randrange(256),
            label=rng.choice(LABELS),
        )
        rows += [random_record] * rng.choice([1] * 12 + [2, 7])
    # Use a nonzero constant that has no exact floating-point representation.
    return [{**row, "dst_host_rerror_rate": 0.1} for row in rng.sample(rows[:n], n)]


def build_tables():
    rng = random.Random(7)

    def make_key_fields(conn_id, start, window_minutes):
        started_at = start + timedelta(minutes=rng.randrange(window_minutes))
        host_id = rng.choice([1] * 5 + [None] + list(range(2, 10)))
        return {"conn_id": conn_id, "host_id": host_id, "started_at": started_at}

    archive = [
        make_key_fields(3 * i - 40, datetime(2025, 2, 3), 9000) | row
        for i, row in enumerate(records(1500, rng))
    ]

    unseen = [
        make_record(service="fresh", flag="ODD", num_outbound_cmds=2),
        make_record(protocol_type="sctp"),
    ]
    outliers = [make_record(duration=900 + i) for i in range(150)]
    live = []
    for i, row in enumerate(records(400, rng) + unseen * 2 + outliers):
        row = make_key_fields(i, LIVE_START, 1700) | row
        delay = timedelta(minutes=rng.choice([0] * 9 + [1500]))
        live += [row | {"received_at": row["started_at"] + delay}] * rng.choice(
            [1] * 8 + [2, 3]
        )
    rng.shuffle(live)

    valid_rows = [row for row in archive if row["flag"] and row["duration"] > 0][:24]
    centroids = [{name: row[name] for name in FEATURES} for row in valid_rows]
    centroids = [row | {"count": row["count"] + rng.random()} for row in centroids]
    centroids += [
        centroids[0],
        centroids[1] | {"service": "retired"},
        centroids[2] | {"duration": 1e6},
    ]
    ids = rng.sample(range(100, 400), len(centroids))
    profiles = [
        {"profile_id": profile_id, "detail_level": 2 + i % 3, **row}
        for i, (profile_id, row) in enumerate(zip(ids, centroids))
    ]
    profile_fields = [
        (name, pa.float64() if name in NUMERICS else pa.string()) for name in FEATURES
    ]
    profile_schema = pa.schema(
        [("profile_id", pa.int64()), ("detail_level", pa.int32()), *profile_fields]
    )

    return {
        "connections": pa.Table.from_pylist(archive, ARCHIVE_SCHEMA),
        "live_connections": pa.Table.from_pylist(live, LIVE_SCHEMA),
        "traffic_profiles": pa.Table.from_pylist(profiles, profile_schema),
        "connection_lines": _build_connection_lines(rng),
        "attack_types": pa.table(
            {
                "attack": [
                    "storm",
                    "sweep",
                    "sweep",
                    "pry",
                    "pry",
                    "new",
                    None,
                    None,
                    "never",
                ],
                "family": [
                    "flood",
                    "recon",
                    "recon",
                    "recon",
                    "intrusion",
                    None,
                    None,
                    "x",
                    "x",
                ],
            }
        ),
        "known_labels": pa.table(
            {"label": ["normal", "storm", "sweep", "sweep", "never"]}
        ),
        "lineitem": _build_order_lines(rng),
        "embeddings": _build_embeddings(rng),
    }


def write(tables, output_dir):
    for name, table in tables.items():
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def _build_connection_lines(rng):
    # Mix deliberately malformed lines with unusual but well-formed ones.
    bad_ints = [
        "2147483648",
        "-2147483649",
        "1.0",
        "1e3",
        " 1",
        "7x",
        "٣",
        "+",
        "9" * 30,
    ]
    bad_doubles = ["NaN", "Infinity", "1d", "0x1p3", ".", "1e", "0.5 ", "1..2"]
    lines = [line(**row) for row in records(700, rng)]
    lines += [line(hot=text) for text in bad_ints] + [
        line(serror_rate=t) for t in bad_doubles
    ]
    lines += [
        line(hot=text) for text in ["2147483647", "-2147483648", "+5", "0" * 20 + "1"]
    ]
    lines += [line(serror_rate=text) for text in ["1.", ".5", "-1E-2", "+3"]]
    lines += [line(label='"quoted'), line(service="#x "), line(land="?", urgent="?")]
    lines += [
        None,
        "",
        "   ",
        "\t",
        ",",
        "," * 41,
        line() + ",",
        line()[:50],
        line() + line(),
    ]
    lines += [line().replace(",", ";"), "x" * 24_000, line(src_bytes="5000000000")]
    file_names = [rng.choice(["a.csv"] * 3 + ["b 1+1%.csv", "007"]) for _ in lines]
    lines += ["", "junk"]
    file_names += ["blank.csv", "junk.csv"]
    return pa.table(
        {"line_id": range(len(lines)), "file_name": file_names, "line": lines}
    )


def _build_order_lines(rng):
    rows = [
        {
            "l_orderkey": i // 3,
            "l_quantity": rng.choice(
                [None, math.nan] + [float(n) for n in range(1, 51)]
            ),
            "l_extendedprice": rng.uniform(900, 100_000),
            "l_discount": rng.randrange(11) / 100,
            "l_tax": rng.randrange(9) / 100,
            "l_returnflag": rng.choice(["A", "N", "R"] * 9 + [None]),
            "l_linestatus": "O",
            "l_shipdate": datetime(1995, 1, 1) + timedelta(days=i),
        }
        for i in range(700)
    ]
    return pa.Table.from_pylist(rows + rows[:150])


def _build_embeddings(rng):
    vectors = [
        [rng.gauss(dim % 7 == n % 7, 0.3) for dim in range(64)] for n in range(150)
    ]
    vectors += vectors[:5] + [None, [], [0.5] * 63, [0.5] * 65]
    vectors += [
        [invalid_value] + [0.5] * 63 for invalid_value in (None, math.nan, math.inf)
    ]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array([n % 7 or None for n in range(len(vectors))], pa.int32()),
        }
    )
