"""Joins of order rows to one row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aurum.session import stored


def join_users(orders: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``orders`` to ``users`` (one row per ``user_id``), also where one user has a large part of the orders.

    The per-user table is written first. Both sides of the join are then plain
    shuffles, so adaptive execution deals a hot user's orders to as many tasks as
    their size asks for. A small per-user table is broadcast instead, by Spark's
    own threshold. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return orders.join(stored(users), "user_id", how)
