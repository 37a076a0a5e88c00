"""Small edge-case tables for tests. All keys, credentials and malformed documents are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common.
The data is skewed: one subnet, one owner and one entity each account for about a third of the rows.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from evenkeel.constants import FAR_FUTURE_EPOCH
from evenkeel.schemas import TABLES
from tests.support.frames import DAY, arrow_table, utc_timestamp, make_page_body

NAN, INF = float("nan"), float("inf")
ABSENT = object()

SUBNETS = [64, 64, 1, 2, 3, 0]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_KEYS = [None, "", " k1", "K1", "～", "\U0001f600"]
HOTKEYS = EDGE_CASE_KEYS + [f"k{i}" for i in range(10)]
UIDS = [None, -1, *range(6)]
BLOCKS = [None, 0, 7, 7, 8, -(2**63), 2**63 - 1]
EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0, -0.5, 0.05, 0.25, 0.25, 1.0]
BASE_UNITS = [None, 0, 5, 10**9, 3 * 10**12, 2**62, 2**62]

ADDRESS = "ab" * 20
ENTITIES = [
    None,
    "",
    "unknown",
    "UNKNOWN",
    "0x01",
    "0x00" + "0" * 22 + ADDRESS,
    "0x01" + "0" * 22 + ADDRESS,
    "0x02" + "0" * 22 + ADDRESS.upper(),
    *(f"e{i}" for i in range(60)),
    *["whale"] * 35,
]
FIRST_EPOCH, WEEK_EPOCHS = 306337, 1575
EPOCHS = [
    *(
        FIRST_EPOCH + week * WEEK_EPOCHS + offset
        for week in (0, 1, 9, 26)
        for offset in (-1, 0, 1, 300)
    ),
    *(0, 0, 1, 90_000, 369_562, 369_563, 383_287, 383_288, 2**63, FAR_FUTURE_EPOCH),
]


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(TABLES, []))


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    draw = random.Random(seed)
    return _write(
        output_dir,
        {
            "miner_pages": _random_pages(draw, 90, _random_miner_record),
            "price_pages": _random_pages(draw, 30, _random_price_record),
            "tracked_subnets": [
                {"netuid": netuid} for netuid in (64, 64, 0, 1, 2, 9000)
            ],
            "miner_observations": _with_duplicates(
                draw, [_random_observation(draw, i) for i in range(900)]
            ),
            "price_ticks": _with_duplicates(
                draw, [_random_tick(draw, i) for i in range(200)]
            ),
            "miner_history": _with_duplicates(
                draw, [_random_history_row(draw) for _ in range(1200)]
            ),
            "snapshot_shards": _random_shards(draw),
            "validators": [_random_validator(draw, index) for index in range(400)],
            "validator_updates": _with_duplicates(
                draw, [_random_update(draw, i) for i in range(40)]
            ),
            "entity_history": _random_entity_history(draw),
            "customer": _random_customers(draw),
        },
    )


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(arrow_table(TABLES[name], rows[part::2]), path)
    return str(output_dir)


def _with_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + draw.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)
    return draw.sample(all_rows, len(all_rows))


def _maybe_edge_case(
    draw: random.Random, edge_cases: list, default: object, rate: float = 0.3
) -> object:
    return draw.choice(edge_cases) if draw.random() < rate else default


def _random_score(draw: random.Random) -> float | None:
    return _maybe_edge_case(draw, EDGE_CASE_DOUBLES, draw.random() ** 3)


def _drop_absent_fields(**fields: object) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def _random_json_amount(draw: random.Random) -> object:
    edge_cases = [
        ABSENT,
        ABSENT,
        None,
        "",
        "n/a",
        "1,5",
        "NaN",
        "1d",
        True,
        False,
        [1],
        {"raw": "1"},
    ]
    valid_amounts = [
        0,
        3,
        0.25,
        "0.25",
        " 2.5e-1 ",
        "+.5",
        "-1",
        "7.",
        f"{draw.random():.6f}",
    ]
    return _maybe_edge_case(draw, edge_cases, draw.choice(valid_amounts), 0.08)


def _random_json_id(draw: random.Random, valid_id: int) -> object:
    return _maybe_edge_case(
        draw, [ABSENT, None, "x", 1.5, True, str(valid_id), 10**20], valid_id, 0.2
    )


def _random_miner_record(draw: random.Random) -> object:
    def random_key() -> object:
        edge_cases = [ABSENT, None, {}, "bare", ["k1"], '{"ss58": "text"}']
        return _maybe_edge_case(draw, edge_cases, {"ss58": draw.choice(HOTKEYS)}, 0.15)

    amount_fields = ("emission", "stake", "incentive", "consensus", "trust")
    record = _drop_absent_fields(
        uid=_random_json_id(draw, draw.randrange(12)),
        block_number=_random_json_id(draw, draw.randrange(3)),
        netuid=999,
        hotkey=random_key(),
        coldkey=random_key(),
        active=draw.choice([True, False, None, ABSENT, "true", 1]),
        note='quotes " and ]} and é\U0001f600',
        **{name: _random_json_amount(draw) for name in amount_fields},
    )
    return _maybe_edge_case(draw, [None, 7, [], json.dumps(record), {}], record, 0.08)


def _random_price_record(draw: random.Random) -> object:
    price = _maybe_edge_case(draw, [1, "1.0", ABSENT], _random_json_amount(draw), 0.2)
    record = _drop_absent_fields(
        netuid=_random_json_id(draw, draw.choice(SUBNETS)), price=price
    )
    return _maybe_edge_case(draw, [None, "text"], record, 0.05)


def _maybe_corrupt(draw: random.Random, body: str, rate: float) -> str:
    pretty = json.dumps(json.loads(body), indent=2, ensure_ascii=False)
    edge_cases = [
        body[:-9],
        body + " x",
        f"\n {pretty}\n",
        "",
        "<html>",
        "null",
        '{"data": {}}',
        "{}",
    ]
    return _maybe_edge_case(draw, edge_cases, body, rate)


def _random_pages(draw: random.Random, count: int, make_record) -> list[dict]:
    def random_body() -> str | None:
        records = [make_record(draw) for _ in range(draw.randrange(16))]
        text = _maybe_corrupt(
            draw, make_page_body(records, draw.choice([None, None, 2])), 0.25
        )
        return _maybe_edge_case(draw, [None, json.dumps(records)], text, 0.06)

    return [
        {
            "response_id": response_id,
            "fetch_id": draw.randrange(count // 3),
            "request_date": DAY
            + timedelta(days=draw.choice([-7, 0, 0, 0, 1, 7, 7, 91, 175, 182])),
            "netuid": draw.choice(SUBNETS),
            "page": draw.choice([1, 1, 1, 2, 3]),
            "fetched_at": utc_timestamp("2025-09-01"),
            "http_status": _maybe_edge_case(draw, [429, 502], 200, 0.15),
            "body": random_body(),
        }
        for response_id in draw.sample(range(count), count)
    ]


def _random_event_timestamps(draw: random.Random) -> dict:
    day = utc_timestamp("2025-02-13") + timedelta(
        days=draw.choice([-1, 0, 0, 1, 2, 4, 7, 8, 24, 182])
    )
    micros = draw.choice(
        [0, 0, 1, 3_600_000_000, 86_399_999_999, draw.randrange(86_400_000_000)]
    )
    observed_at = day + timedelta(microseconds=micros)
    delay = timedelta(seconds=draw.choice([-0.5, 1, 3600, 3600.9, 3601, 400_000]))
    return {"observed_at": observed_at, "received_at": observed_at + delay}


def _random_observation(draw: random.Random, obs_id: int) -> dict:
    owner = _maybe_edge_case(draw, [0], draw.randrange(40))
    return {
        "obs_id": obs_id,
        "netuid": _maybe_edge_case(
            draw, list(range(10, 16)), draw.choice(SUBNETS), 0.1
        ),
        "uid": draw.choice(UIDS),
        "block_number": draw.choice(BLOCKS),
        "hotkey": _maybe_edge_case(
            draw, [*EDGE_CASE_KEYS, *[f"k{owner + 1}"] * 6], f"k{owner}", 0.03
        ),
        "coldkey": _maybe_edge_case(
            draw, [*EDGE_CASE_KEYS, *[None] * 12], f"owner{owner}", 0.03
        ),
        "emission": draw.choice(BASE_UNITS),
        "stake": draw.choice(BASE_UNITS),
        **{name: _random_score(draw) for name in ("incentive", "consensus", "trust")},
        **{
            name: draw.choice([True, False, None])
            for name in ("active", "validator_permit")
        },
        **_random_event_timestamps(draw),
    }


def _random_tick(draw: random.Random, tick_id: int) -> dict:
    netuid = draw.choice([None, *SUBNETS[:-1]])
    return {
        "tick_id": tick_id,
        "netuid": netuid,
        "price": _random_score(draw),
        **_random_event_timestamps(draw),
    }


def _random_history_row(draw: random.Random) -> dict:
    day_offset = draw.choice([*range(-70, 1, 7), 1, 8, 14, 21, 27, 28])
    measures = (
        "stake_tao_value",
        "emission_daily_tao",
        "incentive",
        "consensus",
        "trust",
    )
    return {
        "date": DAY + timedelta(days=_maybe_edge_case(draw, [0], day_offset, 0.1)),
        "block": draw.choice([*BLOCKS[:-1], 1]),
        "netuid": _maybe_edge_case(
            draw, list(range(10, 14)), draw.choice(SUBNETS), 0.05
        ),
        "uid": draw.choice(UIDS),
        "hotkey": draw.choice(HOTKEYS),
        **{name: _random_score(draw) for name in measures},
        "alpha_price": draw.choice([1.0, 1.0, 0.5, 0.0, None, NAN]),
        "active": draw.choice([True, False, None]),
    }


def _random_validator(draw: random.Random, index: int) -> dict:
    return {
        "validator_index": index,
        "entity_id": draw.choice(ENTITIES),
        "status": draw.choice([None, "active_ongoing"]),
        "effective_balance": draw.choice([None, 0, -1, 32 * 10**9, 32 * 10**9, 2**62]),
        "slashed": draw.choice([None, False]),
        "activation_epoch": Decimal(draw.choice(EPOCHS)),
        "exit_epoch": Decimal(_maybe_edge_case(draw, EPOCHS, FAR_FUTURE_EPOCH, 0.7)),
    }


def _random_update(draw: random.Random, update_id: int) -> dict:
    return {
        "update_id": update_id,
        "seen_epoch": draw.choice([370_000, 370_000, 371_000]),
        "received_at": utc_timestamp("2025-07-01"),
        **_random_validator(draw, draw.choice([*range(385, 405), 10**12])),
    }


def _random_snapshot_record(draw: random.Random) -> object:
    def random_epoch() -> object:
        value = draw.choice(EPOCHS)
        edge_cases = [
            ABSENT,
            ABSENT,
            None,
            "",
            "soon",
            "1.5",
            -1,
            FAR_FUTURE_EPOCH + 1,
            True,
            value,
        ]
        return _maybe_edge_case(draw, edge_cases, str(value), 0.2)

    fields = _drop_absent_fields(
        withdrawal_credentials=_maybe_edge_case(
            draw, [ABSENT], draw.choice(ENTITIES), 0.05
        ),
        activation_epoch=random_epoch(),
        exit_epoch=random_epoch(),
    )
    alt_layout = _maybe_edge_case(
        draw, [fields, {"validator": None}, {"validator": "{}"}], None, 0.2
    )
    record = _drop_absent_fields(
        index=_random_json_id(draw, draw.randrange(450)),
        **alt_layout or {"validator": fields},
    )
    return _maybe_edge_case(draw, [None, 3, "{}", []], record, 0.05)


def _random_shards(draw: random.Random) -> list[dict]:
    def random_body() -> str:
        records = [
            _random_snapshot_record(draw) for _ in range(draw.choice([0, 1, 10, 30]))
        ]
        return _maybe_corrupt(
            draw, json.dumps(draw.choice([records, {"data": records}])), 0.4
        )

    fetched_at = utc_timestamp("2025-08-25")
    return [
        {"shard_id": shard_id, "fetched_at": fetched_at, "body": random_body()}
        for shard_id in range(60)
    ]


def _random_entity_history(draw: random.Random) -> list[dict]:
    entities = sorted({*ENTITIES, *EDGE_CASE_KEYS} - {None})
    # Includes a pre-genesis week, a single-entity week, and a week that a load overwrites.
    entities_per_week = {
        date(2020, 11, 28): 3,
        date(2024, 3, 2): 60,
        date(2024, 3, 9): 40,
    }
    entities_per_week |= {
        date(2024, 3, 16): 1,
        date(2024, 3, 30): 50,
        date(2024, 8, 24): 20,
    }
    return [
        {
            "entity_id": entity,
            "validator_count": draw.choice(
                [1, 1, 1, 1, 2, 9, 10, 33, 99, 100, 999, 1000]
            ),
            "week": utc_timestamp(week.isoformat()),
        }
        for week, count in entities_per_week.items()
        for entity in draw.sample(entities, count)
    ]


def _random_customers(draw: random.Random) -> list[dict]:
    balances = {
        "mixed": [_random_score(draw) for _ in range(50)],
        "MIXED ": [-1.0, 0.0, 1.0],
        "tie": [33.0, 33.0, 33.0, 1.0],
        "zeros": [0.0, -0.0, 0.0],
        "debts": [-2.5, -2.5],
        "unusable": [None, NAN],
        "": [5.0],
        None: [1.0],
    }
    customers = [
        (segment, amount) for segment, amounts in balances.items() for amount in amounts
    ]
    return [
        {"c_custkey": key, "c_mktsegment": segment, "c_acctbal": amount}
        for key, (segment, amount) in enumerate(customers)
    ]
