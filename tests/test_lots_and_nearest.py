import datetime as dt
import random

import pytest
from quarry.plans.logins import usage_by_service
from quarry.plans.staff import payroll_by_day

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def minute(n):
    return START + dt.timedelta(minutes=n)


def test_service_at_the_moment_of_the_login(spark):
    starts = spark.createDataFrame([(0, 1, 7, "db", minute(0)), (0, 2, 7, "web", minute(90)), (1, 1, 7, None, minute(90)), (0, 3, 8, "db", minute(50))],
                                   "msg_partition int, msg_offset long, host_id long, service string, start_time timestamp")
    seen = spark.createDataFrame([(1, 7, minute(0)), (1, 7, minute(0)), (2, 7, minute(89)), (2, 7, minute(3000)), (3, 8, minute(49)), (3, 9, minute(1))],
                                 "staff_id long, host_id long, login_time timestamp")
    day = lambda n: dt.date(2024, 3, n)
    # Of two starts at the same minute, the one of the greater partition counts; it names no service.
    assert {tuple(r) for r in usage_by_service(seen, starts).collect()} == {
        ("db", day(4), 2, 2, 1), (None, day(6), 1, 1, 1), (None, day(4), 2, 1, 2)}


def test_payroll_follows_moves_and_nulls(spark):
    roster = spark.createDataFrame([(1, "it", 10), (2, "it", None), (3, None, 5)], "staff_id long, dept string, salary long")
    day = 1440
    moves = [(1, 1, "hr", 11, minute(1)), (2, 1, "it", 12, minute(2)), (3, 3, "hr", 5, minute(5)), (4, 9, "it", 7, minute(5)),
             (5, 1, None, 99, minute(2 * day)), (6, 2, "it", 20, minute(2 * day)), (7, 2, "it", 21, minute(2 * day))]
    changes = spark.createDataFrame(moves, "change_id long, staff_id long, dept string, salary long, changed_at timestamp")
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 6)
    assert {tuple(r) for r in payroll_by_day(roster, changes).collect()} == {
        (first, "it", 3, 19, 1, 0), (first, "hr", 1, 5, 1, 0), (second, "it", 2, 28, 0, 1), (second, "hr", 1, 5, 0, 0)}
    assert payroll_by_day(roster, changes.limit(0)).count() == 0
