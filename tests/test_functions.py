import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from dockledger.functions import filters, numbers, rules, text, times
from dockledger.functions.filters import TimeWindow
from dockledger.session import create_local_df
from tests.support import (
    assert_expression_results,
    at,
    evaluate_expression,
    collect_tuples,
)

JAKARTA = "Asia/Jakarta"
# This wall-clock time does not exist in the test session's time zone.
SESSION_DST_GAP_TIME = at("2025-03-09 02:30:00")


def test_format_local_minute(spark):
    cases = {
        at("2024-01-31 18:00:59.999999"): "24/02/01 01:00",
        SESSION_DST_GAP_TIME: "25/03/09 09:30",
        SESSION_DST_GAP_TIME - timedelta(hours=7): "25/03/09 02:30",
        at("1969-12-31 23:58:59.5"): "70/01/01 06:58",
        at("4712-12-31"): "12/12/31 07:00",
        None: None,
    }
    assert_expression_results(
        spark, times.format_local_minute("x", JAKARTA), "timestamp_ntz", cases
    )


def test_local_time_follows_daylight_saving(spark):
    timestamps = [at("2025-01-01") + timedelta(minutes=173 * n) for n in range(3000)]
    berlin = ZoneInfo("Europe/Berlin")
    expected = [
        ts.replace(tzinfo=timezone.utc).astimezone(berlin).replace(tzinfo=None)
        for ts in timestamps
    ]
    assert (
        evaluate_expression(
            spark, times.local_time("x", "Europe/Berlin"), "timestamp_ntz", timestamps
        )
        == expected
    )


def test_timestamp_formatting(spark):
    formatted = array(
        times.day_text("x"), times.second_text("x"), times.exact_text("x")
    )
    cases = {
        SESSION_DST_GAP_TIME: [
            "2025-03-09",
            "2025-03-09 02:30:00",
            "2025-03-09 02:30:00",
        ],
        at("2025-01-02 03:04:05.9"): [
            "2025-01-02",
            "2025-01-02 03:04:05",
            "2025-01-02 03:04:05.900000",
        ],
        None: [None, None, None],
    }
    assert_expression_results(spark, formatted, "timestamp_ntz", cases)


def test_hours_between_ignores_session_time_zone(spark):
    hours = times.hours_between(times.time_literal(at("2025-03-09 01:00")), "x")
    cases = {
        SESSION_DST_GAP_TIME: 1.5,
        at("2025-03-09 04:00"): 3.0,
        at("2025-03-09 00:59:58.2"): -0.0005,
        None: None,
    }
    assert_expression_results(spark, hours, "timestamp_ntz", cases)


def test_parse_day(spark):
    invalid = [
        "2025-02-30",
        "2025-2-3",
        " 2025-02-03",
        "2025-02-03\n",
        "2025-02-03T00:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        times.parse_day("x"),
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_short_time(spark):
    valid = {
        "95/12/31 23:59": at("2095-12-31 23:59"),
        "25/03/09 02:30": SESSION_DST_GAP_TIME,
    }
    invalid = [
        "00/00/00 00:00",
        "25/02/29 10:00",
        "25/01/01 24:00",
        "25/1/1 10:00",
        "25/01/01 10:00 ",
        "٢٥/01/01 10:00",
    ]
    assert_expression_results(
        spark,
        times.parse_short_time("x"),
        "string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_parse_day_first_time(spark):
    invalid = [
        "31/04/2025 10:00",
        "09/03/25 02:30",
        "09/03/2025",
        "01/01/0000 00:00",
        "TBD",
    ]
    cases = {"09/03/2025 02:30": SESSION_DST_GAP_TIME, **dict.fromkeys(invalid)}
    assert_expression_results(spark, times.parse_day_first_time("x"), "string", cases)


def test_parse_iso_time_converts_time_zone_only_with_offset(spark):
    valid = {
        "2025-03-01T20:00:00.000+00:00": at("2025-03-02 03:00"),
        "2025-03-01T20:00:00.1234567Z": at("2025-03-02 03:00:00.123456"),
        "2025-03-01 20:00:00-05:30": at("2025-03-02 08:30"),
        "2025-03-09 02:30:00": SESSION_DST_GAP_TIME,
        "2025-03-01": at("2025-03-01"),
    }
    invalid = [
        "2025-13-01T00:00:00+00:00",
        "2025-03-01T20:00",
        "2025-03-01T20:00:00+25:00",
        "2025-03-01Z",
        " ",
        "45678",
    ]
    assert_expression_results(
        spark,
        times.parse_iso_time("x", JAKARTA),
        "string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_parse_iso_day_ignores_utc_offset(spark):
    cases = {
        "2025-03-01T23:00:00-08:00": date(2025, 3, 1),
        "2025-03-01T25:00:00": None,
        "2025-03-01x": None,
    }
    assert_expression_results(spark, times.parse_iso_day("x"), "string", cases)


def test_plain_number(spark):
    normalized = {
        "12.0": "12",
        "1.2E1": "12",
        "100.00": "100",
        "12.": "12",
        "+.50": "0.5",
        "-0.0": "0",
        "007.50": "7.5",
        "-1.5e-3": "-0.0015",
        "9.223372036854775807E18": "9223372036854775807",
        "1.0E40": "1" + "0" * 40,
        "1.0E1000": "1" + "0" * 1000,
    }
    unchanged = [
        "007",
        "1E5",
        "n/a",
        " 12.0",
        "12.0\n",
        "1.250,5",
        "1.2.0",
        ".",
        "1.0E99999999999",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.plain_number("x"),
        "string",
        {**normalized, **{value: value for value in unchanged}},
    )


def test_plain_number_preserves_precision(spark):
    rng = random.Random(1)

    def random_digits(min_length: int) -> str:
        return "".join(rng.choices("0012345679", k=rng.randint(min_length, 30)))

    values = [
        f"{rng.choice(['', '-', '+'])}{random_digits(1)}.{random_digits(0)}{rng.choice(['', f'E{rng.randint(-60, 60)}'])}"
        for _ in range(500)
    ]
    expected = [f"{Decimal(value):z.100f}".rstrip("0").rstrip(".") for value in values]
    assert (
        evaluate_expression(spark, numbers.plain_number("x"), "string", values)
        == expected
    )


def test_number_parsers(spark):
    parsed = struct(
        numbers.parse_number("x"),
        numbers.parse_integer("x"),
        numbers.parse_rounded_integer("x"),
    )
    cases = {
        "+12": (12.0, 12, 12),
        "2.5": (2.5, None, 2),
        "3.5": (3.5, None, 4),
        "2.50000000000000000001": (2.5, None, 3),
        f"3.4{'9' * 60}": (3.5, None, 3),
        "0.05e1": (0.5, None, 0),
        "-.25e1": (-2.5, None, -2),
        "9223372036854775807": (2.0**63, 2**63 - 1, 2**63 - 1),
        "9223372036854775808": (2.0**63, None, None),
        **dict.fromkeys(
            ["NaN", "Infinity", "1d", "0x10", " 1", "1,5", "-", ""], (None, None, None)
        ),
    }
    assert_expression_results(spark, parsed, "string", cases)


def test_time_window_boundaries(spark):
    start, end = date(2024, 1, 1), date(2024, 1, 31)
    factories = (
        TimeWindow.half_open,
        TimeWindow.closed,
        TimeWindow.whole_days,
        TimeWindow.through_next_midnight,
    )
    cases = {
        at("2023-12-31 23:59:59.999999"): [False, False, False, False],
        at("2024-01-01"): [True, True, True, True],
        at("2024-01-31"): [False, True, True, True],
        at("2024-01-31 12:00"): [False, False, True, True],
        at("2024-02-01"): [False, False, False, True],
        at("2024-02-01 00:00:01"): [False, False, False, False],
    }
    assert_expression_results(
        spark,
        array(*(factory(start, end).covers("x") for factory in factories)),
        "timestamp_ntz",
        cases,
    )


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)), st.integers(0, 90))
def test_whole_days_lists_each_day_once(start, span_days):
    days = TimeWindow.whole_days(start, start + timedelta(span_days)).days()
    assert days == [start + timedelta(n) for n in range(span_days + 1)]


def test_time_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        TimeWindow.closed(date(2025, 2, 1), date(2025, 1, 1))


def test_timezone_aware_bounds_are_converted_to_utc():
    assert times.as_datetime(datetime(2025, 8, 1, 12, tzinfo=ZoneInfo(JAKARTA))) == at(
        "2025-08-01 05:00"
    )


def test_like_treats_backslash_as_literal(spark):
    cases = {"a\\x\nb": True, "a\\b": False, "a_b": False, "A\\xb": False, None: None}
    assert_expression_results(spark, filters.like("x", "a\\_%b"), "string", cases)


def test_empty_arguments_disable_optional_filters(spark):
    disabled_filters = [
        ("x", filters.equals, None),
        ("x", filters.like, ""),
        ("x", filters.one_of, []),
    ]
    predicates = array(
        filters.combine_optional_filters(*disabled_filters),
        filters.combine_optional_filters(
            *disabled_filters, ("x", filters.not_like, "a%")
        ),
    )
    assert_expression_results(
        spark,
        predicates,
        "string",
        {"ab": [True, False], "b": [True, True], None: [True, None]},
    )


def test_join_sorted_values(spark):
    arrays = [["9", "10", None], [None], [], [""]]
    assert evaluate_expression(
        spark, text.join_sorted_values("x", ", "), "array<string>", arrays
    ) == ["10, 9", None, None, ""]


def test_fulfillment_status(spark):
    cases = {
        (10, 10, 10, 10, "CLOSED"): "Shipped and Received",
        (10, 10, None, None, "OPEN"): "In Transit Shipped",
        (10, 10, 10, None, "OPEN"): "In Transit Delivered",
        (10, 6, 6, 6, "OPEN"): "Partially Shipped and Partially Received",
        (10, 10, 6, 6, "OPEN"): "Shipped and Partially Received",
        (10, None, None, None, "OPEN"): "Awaiting Fulfillment",
        (10, 0, 0, 0, "OPEN"): "Partially Shipped and Partially Received",
        (10, 10, 0, None, "OPEN"): "OPEN",
        (10, 10, 11, 11, "CLOSED"): "CLOSED",
        (None, None, None, None, None): None,
    }
    schema = "requested_qty int, shipped_qty int, delivered_qty int, received_qty int, status_lookup string"
    rows = collect_tuples(
        create_local_df(spark, cases, schema).select("*", rules.fulfillment_status())
    )
    assert {row[:-1]: row[-1] for row in rows} == cases


def test_code_labels_pass_unknown_codes_through(spark):
    labels = array(
        rules.release_label("x"), rules.interface_label("x"), rules.print_label("x")
    )
    cases = {
        "Y": ["Staged", "Y", "PRINTED"],
        "y": ["y", "y", "NOT PRINTED"],
        "ERR_OM": ["ERR_OM", "Order Management interface error", "NOT PRINTED"],
        "not printed": ["not printed", "not printed", "PRINTED"],
        None: [None, None, "NOT PRINTED"],
    }
    assert_expression_results(spark, labels, "string", cases)


def test_age_band_boundaries(spark):
    cases = {
        -1.0: "0 Day",
        23.99: "0 Day",
        24.0: "1 Day",
        48.0: "2 Day",
        72.0: "3-5 Days",
        120.0: "5-30 Days",
        720.0: "more than 30 Days",
        None: None,
    }
    assert_expression_results(spark, rules.age_band("x"), "double", cases)


def test_reservations_expire_after_one_calendar_month(spark):
    awaiting_status = rules.AWAITING_RESERVATION
    cases = {
        (awaiting_status, "Standard", at("2024-02-28 23:59")): "Cancelled",
        (awaiting_status, "Standard", at("2024-02-29")): awaiting_status,
        (awaiting_status, "air sda - ekspor", at("2024-02-28")): awaiting_status,
        (awaiting_status, None, at("2024-02-28")): awaiting_status,
        (awaiting_status, "Standard", None): awaiting_status,
        ("Shipped", "Standard", at("2024-02-28")): "Shipped",
    }
    lines_df = create_local_df(
        spark, cases, "status string, kind string, created timestamp_ntz"
    )
    status = rules.apply_reservation_expiry(
        "status", "kind", "created", date(2024, 3, 31), rules.EXPORT_ORDER_TYPE
    )
    assert {
        row[:-1]: row[-1] for row in collect_tuples(lines_df.select("*", status))
    } == cases
