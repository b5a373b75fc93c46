"""Synthetic shop dataset with 19 orders, small enough to verify every report by hand."""

from decimal import Decimal

from tests.support import at

PRODUCTS = [
    (1, "bread", "55.00"),
    (2, "milk", "80.00"),
    (3, "coffee", "600.00"),
    (4, "gum", "0.87"),
    (5, "matches", "3.00"),
    (6, "coffee", "300.00"),
    (7, "tea", "120.00"),
]

# Fields: order_id, user_id, created_at, product_ids, cancelled_at, courier_id, delivered_at.
ORDERS = [
    (101, 1, "08-26 10:00", [1, 1, 3], None, 1, "08-26 10:30"),
    (102, 2, "08-26 11:00", [2], "08-26 11:05", 2, "08-26 11:30"),
    (103, 3, "08-26 23:55", [3], "08-27 00:05", 2, None),
    (104, 1, "08-27 09:00", [2, 4], None, 1, "08-27 09:30"),
    (105, 2, "08-31 09:00", [1], None, 1, "08-31 09:30"),
    (106, 2, "08-31 10:00", [2], None, 1, "08-31 10:30"),
    (107, 4, "08-31 11:00", [6], None, 1, "08-31 11:30"),
    (108, 4, "08-31 12:00", [1, 5], None, 1, "08-31 12:30"),
    (109, 1, "08-31 13:00", [3], None, 1, "08-31 13:30"),
    (110, 1, "08-31 23:50", [2], None, 2, "09-01 00:20"),
    (111, 5, "09-01 09:00", [1], None, 2, "09-01 09:30"),
    (112, 5, "09-01 10:00", [2], None, 2, "09-01 10:30"),
    (113, 4, "09-01 11:00", [6], None, 2, "09-01 11:30"),
    (114, 2, "09-01 12:00", [1, 99], None, 2, "09-01 12:30"),
    (115, 1, "09-02 09:00", [3], None, 1, "09-02 09:30"),
    (116, 2, "09-02 10:00", [99], None, 1, "09-02 10:30"),
    (117, 6, "09-02 11:00", [], None, 1, "09-02 11:30"),
    (118, 3, "09-08 23:50", [6], None, 1, "09-09 00:20"),
    (119, 7, "09-09 00:00", [1, 2], None, 1, "09-09 00:30"),
]


def event(actor_id, order_id, action, event_time, loaded=None):
    """Build an action log row. The load time, `loaded`, defaults to the event time."""
    return (
        actor_id,
        order_id,
        action,
        event_time and at(event_time),
        at(loaded or event_time),
    )


def build_small_shop():
    orders, user_actions, courier_actions = [], [], []
    for (
        order_id,
        user_id,
        created_at,
        product_ids,
        cancelled_at,
        courier_id,
        delivered_at,
    ) in ORDERS:
        orders.append((order_id, at(created_at), product_ids))
        user_actions.append(event(user_id, order_id, "create_order", created_at))
        courier_actions.append(event(courier_id, order_id, "accept_order", created_at))
        if cancelled_at:
            user_actions.append(event(user_id, order_id, "cancel_order", cancelled_at))
        if delivered_at:
            courier_actions.append(
                event(courier_id, order_id, "deliver_order", delivered_at)
            )
    return {
        "grocery_orders": orders,
        "products": [
            (product_id, name, Decimal(price)) for product_id, name, price in PRODUCTS
        ],
        "user_actions": user_actions,
        "courier_actions": courier_actions,
        "reduced_vat_names": [("bread",), ("milk",)],
    }
