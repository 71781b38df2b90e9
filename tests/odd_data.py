"""A small dataset of edge-case records. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from flowweir.schema import MODEL_FEATURES
from tests.builders import timestamp_at, flow, make_review

HOSTS = ["192.0.2.1"] * 4 + [
    "192.0.2.2",
    "192.0.2.10",
    "2001:db8::1",
    "2001:DB8::1",
    " 192.0.2.2",
    "",
    "～",
    "😀",
    None,
]
CATEGORIES = [
    *["Reconnaissance", "Exploits"] * 3,
    *(
        "Normal",
        "normal",
        " ",
        "  ",
        "",
        None,
        "unknown",
        " DoS ",
        "WORMS",
        " exploits",
        "\tDoS",
        "é" * 101,
    ),
]
INVALID_SPLITS = [None, "Train", "test ", "", "unknown", "x" * 21]
MEASURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -1.0,
    0.999,
    1.0,
    10.0,
    100.0,
    1000.0,
]
BYTE_COUNTS = [None, -1, 0, 0, 1, 999, 1_000, 99_999, 100_000, 2**33]
SCORES = [
    None,
    math.nan,
    -1.0,
    100.0,
    -0.0,
    0.0,
    0.1,
    0.3,
    0.3 - 2**-54,
    0.5,
    0.5,
    0.6,
    0.7,
    0.9,
    1.0,
]
DELAYS = [-30, 0, 5, 5, 5, 300, 300.000001, 3_600, 3_600.000001, 86_400, 86_401]

TRAIN_HEADER = (
    'id,dur,sbytes,dbytes,spkts,rate,proto,state,attack_cat,label,"note, free",note.x'
)
TRAIN_LINES = [
    "1,0.5,10,0,2,1e3,tcp,FIN,Normal,0,plain,",
    '"1","0.50",+10,0,2,1000.,"tcp",FIN,Normal,0,"plain",""',
    "1,0.5,10,,2,1e3,tcp,FIN,Normal,0,plain,",
    "1,0.5,10,0,2,1e3,tcp,FIN,Normal,0,Plain,",
    "1,0.5,10,0,2,1e3,tcp,FIN,Normal,0,plain,,surplus",
    '2,NaN,4294967296,7,2.5,Inf,udp,CON, ,0,"a ""quoted"", text",',
    '2,NaN,4294967296,7,-,Inf,udp,CON, ,0,"a ""quoted"", text",',
    '3,1d, 5,0x1f,2147483648,infinity,TCP,,  ,1,"back\\slash\\",""""',
    "#4,1000,99999999999999999999,100000,٣,-Inf, tcp,fin, DoS ,1,監視,",
    "5,.5e1,999,0,,+Inf,,,,1",
    '6,Inf,1,1,1,1,tcp,FIN,",",+1,",,,",',
    "",
]
TEST_HEADER = "Label, Dur,ID,SBytes,DBytes,Attack Cat ,Vlan Tag,PROTO,State,Spkts"
TEST_LINES = [
    "0,0.5,1,10,0,Normal,,tcp,FIN,2",
    "1,10,x,500,500,Worms,,udp,INT,n/a",
    "1,10,x,500,500,Worms,,udp,INT",
    "1",
]


def _generate_flows(rng: random.Random) -> list[dict]:
    def maybe_inject_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    flows = []
    for flow_id in range(-5, 400):
        offset_seconds = (
            rng.choice([0, 1, 3, 8]) * 86_400 + rng.randrange(-12, 14) * 300
        )
        fields = {
            "dataset_split": maybe_inject_edge_case(
                INVALID_SPLITS, rng.choice(["train", "test"])
            ),
            "received_at": timestamp_at(offset_seconds + rng.choice(DELAYS)),
            "srcip": rng.choice(HOSTS),
            "dstip": rng.choice(HOSTS),
            "dsport": rng.choice([None, -1, 0, 22, 53, 80, 443, 445, 8080, 65535]),
            "proto": rng.choice(
                ["tcp", "udp", "TCP", "", "unknown", None, "😀" * 20, "😀" * 21]
            ),
            "state": rng.choice(["FIN", "CON", "INT", "fin", "CON ", None]),
            "service": rng.choice(["-", "dns", None]),
            "attack_cat": rng.choice(CATEGORIES),
            "label": maybe_inject_edge_case([None, 2, -1, 1, 1], rng.randrange(2)),
            "dloss": 0,
            "rate": None,
            **{
                name: maybe_inject_edge_case(MEASURES, rng.random() * 20)
                for name in ("dur", "sload", "dload")
            },
            **{
                name: maybe_inject_edge_case(BYTE_COUNTS, rng.randrange(2_000))
                for name in ("sbytes", "dbytes")
            },
            **{
                name: maybe_inject_edge_case([None, -3, 0], rng.randrange(255))
                for name in ("spkts", "dpkts", "sttl", "dttl")
            },
        }
        flows.append(
            flow(flow_id, offset_seconds, **fields)
            | ({"started_at": None} if flow_id % 37 == 0 else {})
        )

    burst_fields = {"srcip": "203.0.113.7", "label": 1, "attack_cat": "DoS"}
    flows += [
        flow(
            1_000 + n,
            86_340 + 3 * n,
            dsport=n,
            state="FIN" if n > 35 else None,
            **burst_fields,
        )
        for n in range(75)
    ]
    flows += [
        flow(2_000 + n, 60.5 * (n // 2), srcip="203.0.113.8", label=n % 2)
        for n in range(22)
    ]
    chain_fields = {"label": 1, "attack_cat": "Generic"}
    flows += [
        flow(
            3_000 + n,
            600 * n,
            srcip=f"10.0.0.{n}",
            dstip=f"10.0.0.{n + 1}",
            **chain_fields,
        )
        for n in range(1, 4)
    ]
    flows.append(
        flow(
            3_000, srcip="10.0.0.0", dstip="10.0.0.1", label=1, attack_cat=" Shellcode"
        )
    )
    flows.append(flow(4_000, srcip="10.9.9.9", dstip="10.9.9.9", label=1))
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    flows.append(
        flow(
            2**62,
            label=1,
            started_at=pre_epoch_time,
            received_at=pre_epoch_time + timedelta(seconds=1),
        )
    )
    return flows


def _generate_scores(rng: random.Random, flows: list[dict]) -> list[dict]:
    scores = []
    for score_id in range(600):
        scored_flow = (
            flows[20] if score_id % 3 == 0 else rng.choice([*flows[:150], flow(9_999)])
        )
        lag = timedelta(
            seconds=rng.choice([-3_601, -3_600, 0, 0, 7, 3_600, 3_600.000001])
        )
        scores.append(
            {
                "score_id": score_id,
                "flow_id": scored_flow["flow_id"],
                "detector": rng.choice(["edge", "Edge", "", "rules"]),
                "scored_at": scored_flow["received_at"] + lag,
                "score": rng.choice([*SCORES, *(rng.random() for _ in range(8))]),
            }
        )
    return [
        *scores,
        {
            "score_id": 600,
            "flow_id": 3_000,
            "detector": "one class",
            "scored_at": timestamp_at(0),
            "score": 0.2,
        },
    ]


def _generate_runs(rng: random.Random) -> dict[str, list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "experiment": rng.choice(["a", "a", "A", "b"]),
            "run_status": rng.choice(["FINISHED"] * 4 + ["finished", "FAILED"]),
            "started_at": timestamp_at(rng.randrange(3)),
        }
        for run_id in range(40)
    ]
    entries = [
        {
            "entry_id": entry_id,
            "run_id": rng.randrange(3, 43),
            "entry_kind": rng.choice(["param", "metric", "metric", "Metric"]),
            "entry_name": rng.choice(
                ["model", "model_type", "total_samples", "val_auc", "roc_auc", "val_f1"]
            ),
            "text_value": rng.choice(
                [None, "forest", "12", "007", "12\n", "+3", "٣", "9" * 18, "9" * 19]
            ),
            "number_value": rng.choice(
                [None, math.nan, math.inf, 0.5, 0.75, 0.75, 0.9]
            ),
            "logged_at": timestamp_at(rng.randrange(2)),
        }
        for entry_id in range(500)
    ]
    return {"training_runs": runs, "run_entries": entries + entries[:40]}


def _generate_models(rng: random.Random) -> dict[str, list[dict]]:
    models = [
        (1, "no terms", 0, 0.0),
        (2, "tied", 9, -0.5),
        (3, "newest", 9, 0.25),
        (4, "steep", 5, 0.1),
    ]
    terms = [
        (2, "sttl", 100.0, 50.0, 1.0),
        *(
            (3, name, rng.random() * 20, 500 + rng.random(), rng.uniform(-1, 1))
            for name in MODEL_FEATURES
        ),
        *(
            (3, "dur", 5.0, 0.0, -0.125),
            (3, "rate", 2.0, 4.0, 0.5),
            (3, "Dur", 1.0, 1.0, -0.25),
        ),
        (4, "sbytes", 500.0, 1.0, -7.0),
    ]
    term_fields = ("model_id", "feature", "center", "spread", "weight")
    return {
        "saved_models": [
            {
                "model_id": model_id,
                "model_name": name,
                "saved_at": timestamp_at(offset_seconds),
                "intercept": intercept,
            }
            for model_id, name, offset_seconds, intercept in models
        ],
        "model_terms": [
            {"term_id": term_id, **dict(zip(term_fields, term))}
            for term_id, term in enumerate(terms)
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, skewed so a third of flow records duplicate one flow and a third of scores share a flow ID."""
    rng = random.Random(seed)
    flows = _generate_flows(rng)
    scores = _generate_scores(rng, flows)
    reviews = [
        make_review(
            review_id,
            rng.randrange(-10, 60),
            rng.randrange(3),
            rng.choice([0, 1, 1, 2, None]),
        )
        | {"withdrawn": rng.random() < 0.25, "attack_cat": rng.choice(CATEGORIES)}
        for review_id in range(150)
    ]
    lines = [
        *((1, text) for text in TRAIN_LINES),
        *((2, text) for text in TEST_LINES),
        (3, "of no file"),
    ]
    tables = {
        "flow_records": flows + rng.sample(flows, 60) + [flows[410]] * 280,
        "detector_scores": scores + rng.sample(scores, 50),
        "label_reviews": reviews + reviews[:20],
        "csv_files": [
            {
                "file_id": 1,
                "file_name": "a.csv",
                "dataset_split": "train",
                "header_line": TRAIN_HEADER,
            },
            {
                "file_id": 2,
                "file_name": "b.csv",
                "dataset_split": "test",
                "header_line": TEST_HEADER,
            },
        ],
        "csv_lines": [
            {"line_id": n, "file_id": file_id, "line_text": text}
            for n, (file_id, text) in enumerate(lines)
        ],
        **_generate_runs(rng),
        **_generate_models(rng),
    }
    return {name: rng.sample(records, len(records)) for name, records in tables.items()}
