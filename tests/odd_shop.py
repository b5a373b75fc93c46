"""Synthetic shop dataset with frequent edge cases and data quality issues.

Includes nulls, duplicates, ties, skewed keys, late-arriving rows, empty weeks, fractional seconds,
timestamps on every threshold boundary, and timestamps in the test session time zone's DST gap.
"""

import datetime as dt
import random
from decimal import Decimal

from tests.support import at

_NAMES = [
    "milk",
    "Milk",
    "milk ",
    "хлеб",
    "ДРУГОЕ",
    'a, "b"\nc',
    "",
    None,
    "café",
    "café",
]
_PRICES = [
    "0.87",
    "55.00",
    "80.05",
    "600.00",
    "0.01",
    "0.00",
    "-3.03",
    "24999.99",
    None,
]
_DAYS = [*range(6), *range(24, 66), 130, 131, 160]
_TIMES_OF_DAY = [
    0,
    0,
    900,
    1_800,
    3_600,
    36_000,
    43_200,
    43_200.5,
    43_320,
    43_320.75,
    50_400,
    86_399,
]
_DELAYS = [
    0,
    0,
    0,
    0,
    60,
    60,
    900,
    900,
    86_400,
    86_401,
    259_200,
    259_201,
    3_000_000,
    -1,
]
_WAITS = [0, 120, 1_800, 1_800.25, 3_600, 3_600.000001, 7_200, 7_201, 200_000, -60]
_GUEST, _FLEET, _HOT_ORDER = 1, 17, 5_000_000_003

# Synthetic export lines that are deliberately malformed or cover boundary cases.
_ORDER_LINES = [
    "order_id,creation_time,product_ids",
    None,
    "",
    ",,",
    "7,,",
    "007,,{}",
    '8,,"{}"',
    "9,,{NULL}",
    '10,,""',
    "11,,{1,2}",
    '12,,"{1,}"',
    '13,,"{1, 2}"',
    '14,,"{1,null}"',
    "15,,{1}\n",
    " 16,,{1}",
    "-17,,{1}",
    "١٨,,{1}",
    "1234567890123456789,,{1}",
    "123456789012345678,,{123456789012345678}",
    "19,,{1234567890123456789}",
    "20,2022-02-29 10:00:00,{1}",
    "21,2024-02-29 10:00:00,{1}",
    "22,2022-11-01 24:00:00,{1}",
    "23,2022-11-01 23:59:60,{1}",
    "24,2022-11-01T10:00:00,{1}",
    "25,2022-11-1 10:00:00,{1}",
    "26,2022-09-11 00:30:00,{1}",
    '27,2022-11-01 10:00:00,"{1,2}",x',
    "28;2022-11-01 10:00:00;{1}",
    '29,2022-11-01 10:00:00,"{1,2',
    '30,,"{' + ",".join(["4", "NULL"] * 20_000) + '}"',
]
_LOG_LINES = [
    "user_id,order_id,action,time",
    None,
    "",
    ",,,",
    '1,2, "odd" action ,2022-09-11 00:30:00',
    "1,2,cancel_order,2022-11-01 09:34:10",
    "1,2,cancel_order,2022-11-01 09:34:10",
    "1,2,cancel_order,2022-11-31 09:34:10",
    "1,2,cancel_order,2022-11-01 09:34:10,",
    "1,2,cancel_order",
    "x,2,cancel_order,",
    "1,1234567890123456789,cancel_order,",
    "1,2,two\nlines,",
]


def generate_edge_case_shop(seed=0, orders=900):
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.04):
        return None if rng.random() < null_rate else value

    def add_random_offset(timestamp, offsets_seconds):
        return timestamp + dt.timedelta(seconds=choice(offsets_seconds))

    def random_timestamp():
        day_offset = 47 if rng.random() < 0.15 else choice(_DAYS)
        return add_random_offset(
            at("07-26 00:00") + dt.timedelta(days=day_offset), _TIMES_OF_DAY
        )

    def random_price():
        return (text := choice(_PRICES)) and Decimal(text)

    def random_basket():
        size = choice([0, 1, 1, 1, 2, 2, 3, 4, 9])
        return [
            maybe_null(min(choice(range(1, 22)), choice(range(1, 22))))
            for _ in range(size)
        ]

    def append_event(rows, actor_id, order_id, action, event_time):
        row = (
            maybe_null(actor_id),
            maybe_null(order_id, 0.02),
            maybe_null(action, 0.02),
            maybe_null(event_time),
        )
        rows.extend(
            (*row, add_random_offset(event_time, _DELAYS))
            for _ in range(choice([1] * 14 + [2, 3]))
        )

    order_rows = []
    user_actions = []
    courier_actions = []
    user_id, created_at, items = _GUEST, random_timestamp(), random_basket()
    for i in range(orders):
        order_id = 5_000_000_000 + 3 * i if i else -4
        if rng.random() < 0.1:
            created_at, items = (
                add_random_offset(created_at, [0, 60, 120, 120.5]),
                items[::-1],
            )
        else:
            user_id = _GUEST if rng.random() < 0.33 else choice(range(-3, 150))
            created_at, items = random_timestamp(), random_basket()
        if rng.random() < 0.96:
            order_rows.append((order_id, maybe_null(created_at), maybe_null(items)))
        if rng.random() < 0.95:
            append_event(
                user_actions,
                user_id,
                order_id,
                "create_order",
                add_random_offset(created_at, [0] * 9 + [90_000]),
            )
        if rng.random() < 0.15:
            action = choice(
                ["cancel_order"] * 4 + ["CANCEL_ORDER", "cancel_order ", "édit", "😀"]
            )
            append_event(
                user_actions,
                choice([user_id, user_id, 2]),
                order_id,
                action,
                add_random_offset(created_at, _WAITS),
            )
        if rng.random() < 0.1:
            append_event(user_actions, user_id, _HOT_ORDER, "edit_order", created_at)
        courier_id = choice([_FLEET, _FLEET, _FLEET, 20, 21, None])
        append_event(courier_actions, courier_id, order_id, "accept_order", created_at)
        if rng.random() < 0.9:
            action = choice(["deliver_order"] * 15 + ["Deliver_Order"])
            append_event(
                courier_actions,
                courier_id,
                order_id,
                action,
                add_random_offset(created_at, _WAITS),
            )

    changes = []
    for i in range(120):
        is_deleted = rng.random() < 0.2
        state = (
            ("delete", None, None)
            if is_deleted
            else ("upsert", choice(_NAMES), random_price())
        )
        change = (choice(range(1, 21)), *state, random_timestamp())
        if changes and rng.random() < 0.3:
            change = choice(
                [
                    (*changes[-1][1:5], random_timestamp()),
                    (changes[-1][1], *state, changes[-1][5]),
                ]
            )
        changes.append((i, *change))

    def format_order_line(order_id, created_at, items):
        timestamp = f"{created_at:%Y-%m-%d %H:%M:%S}" if created_at else ""
        elements = ",".join(
            "NULL" if item is None else str(item) for item in items or []
        )
        return f"{order_id},{timestamp}," + (
            "" if items is None else f'"{{{elements}}}"'
        )

    resent_lines = [format_order_line(*row) for row in order_rows[:40]]
    updated_lines = [
        format_order_line(
            choice(order_rows[20:80])[0],
            maybe_null(random_timestamp()),
            random_basket(),
        )
        for _ in range(50)
    ]
    export_lines = [
        ("grocery_orders", line) for line in _ORDER_LINES + resent_lines + updated_lines
    ]
    for table in ("user_actions", "courier_actions", "User_Actions"):
        export_lines += [(table, line) for line in _LOG_LINES]

    return {
        "grocery_orders": order_rows,
        "products": [
            (product_id, choice(_NAMES), random_price()) for product_id in range(1, 19)
        ],
        "user_actions": sorted(user_actions, key=lambda row: row[-1]),
        "courier_actions": sorted(courier_actions, key=lambda row: row[-1]),
        "reduced_vat_names": [("milk",), ("хлеб",), ("café",), ("unsold",)],
        "product_changes": changes,
        "export_lines": [(i, *line) for i, line in enumerate(export_lines)],
    }
