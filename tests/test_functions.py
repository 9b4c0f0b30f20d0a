import datetime as dt
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, unix_seconds

from linemill.functions import numbers, paths, text, times
from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets, route_by_rules
from tests import brute_force
from tests.support import create_df, settings


def evaluate_expression(spark, values, expression, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def generate_all_strings(alphabet, max_length):
    empty = alphabet[0][:0]
    return [
        empty.join(p)
        for n in range(max_length + 1)
        for p in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("separator", [" ", "\t", "|", "§"])
def test_fields_drops_only_trailing_empty_fields(spark, separator):
    lines = generate_all_strings([separator, "a", "é"], 5)
    expected = [brute_force.fields(line, separator) for line in lines]
    assert evaluate_expression(
        spark, [*lines, None], text.fields("value", separator)
    ) == [*expected, None]
    min_field_checks = array(
        *(text.has_min_fields("value", separator, count) for count in range(5))
    )
    expected_checks = [
        [len(fields) >= count for count in range(5)] for fields in expected
    ]
    assert evaluate_expression(spark, [*lines, None], min_field_checks) == [
        *expected_checks,
        [None] * 5,
    ]


def test_empty_line_has_one_field_and_blank_line_has_none(spark):
    assert evaluate_expression(spark, ["", "  ", " a "], text.fields("value", " ")) == [
        [""],
        [],
        ["", "a"],
    ]


def test_fields_rejects_multi_character_separator():
    with pytest.raises(ValueError, match="one character"):
        text.fields("line", "::")


def test_decodes_file_bytes_to_lines(spark):
    # Synthetic malformed files: all short mixes of line endings, BOMs and truncated or invalid UTF-8.
    fragments = [
        b"\n",
        b"\r",
        b"a",
        b"\xef\xbb\xbf",
        b"\xff",
        b"\xe4\xb8",
        b"\x80",
        b"\xc2\x85",
    ]
    contents = generate_all_strings(fragments, 4)
    lines = evaluate_expression(
        spark, contents, text.split_lines(text.decode_file("value")), "binary"
    )
    assert lines == [brute_force.decode_lines(content) for content in contents]


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("+-0179 .e\n٣", max_size=21), min_size=50, max_size=100))
def test_parse_strict_integer_matches_reference(spark, raw_values):
    raw_values += [
        str(sign * 2**bits + d)
        for sign in (1, -1)
        for bits in (31, 63)
        for d in (-1, 0)
    ]
    for data_type, bits in [("int", 32), ("bigint", 64)]:
        parsed = evaluate_expression(
            spark, raw_values, numbers.parse_strict_integer("value", data_type)
        )
        assert parsed == [
            brute_force.parse_integer(value, bits) for value in raw_values
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for expression in [
            numbers.checked_sum("value"),
            numbers.checked_add("value", "value"),
            numbers.checked_multiply("value", "value"),
        ]:
            with pytest.raises(Exception, match=numbers.OVERFLOW_MESSAGE):
                create_df(spark, [(2**62,)] * 2, "value bigint").select(
                    expression
                ).collect()


def test_integer_division_is_exact(spark):
    values = [-7, -6, -1, 0, 1, 6, 7, 2**62 + 1]
    quotients = array(numbers.floor_div("value", 3), numbers.ceil_div("value", 3))
    assert evaluate_expression(spark, values, quotients, "bigint") == [
        [v // 3, -(-v // 3)] for v in values
    ]


def test_path_functions(spark):
    values = [
        "a",
        "/a",
        "a/b.c/order.txt",
        "order",
        "order.a.b",
        "x/_y/z",
        ".a",
        "a_/b.",
    ]
    assert evaluate_expression(spark, values, paths.parent_folder("value")) == [
        value.rpartition("/")[0] for value in values
    ]
    is_order = evaluate_expression(spark, values, paths.has_stem("value", "order"))
    assert [v for v, matched in zip(values, is_order) if matched] == [
        "a/b.c/order.txt",
        "order",
    ]
    is_hidden = evaluate_expression(spark, values, paths.is_hidden("value"))
    assert [v for v, matched in zip(values, is_hidden) if matched] == ["x/_y/z", ".a"]
    ancestors = evaluate_expression(
        spark, ["/a/b", ""], paths.folder_and_ancestors("value")
    )
    assert ancestors == [["", "/a", "/a/b"], [""]]


def test_buckets_use_longest_matching_prefix(spark):
    phones = ["1360", "137", "1381", "1399", "13", "", " 136", "150"]
    assert evaluate_expression(spark, phones, PHONE_BUCKETS.of("value")) == [
        0,
        1,
        2,
        3,
        4,
        4,
        4,
        4,
    ]
    overlapping_buckets = PrefixBuckets({"1": 0, "137": 1}, default=9)
    assert evaluate_expression(spark, phones, overlapping_buckets.of("value")) == [
        0,
        1,
        0,
        0,
        0,
        9,
        9,
        0,
    ]


def test_routing_uses_first_literal_match(spark):
    route = route_by_rules("value", [("a.b", "first"), ("c", "second")])
    routes = evaluate_expression(spark, ["c a.b", "axb c", "A.B", ""], route)
    assert routes == ["first", "second", "other", "other"]


def test_log_timestamps_are_parsed_strictly_to_utc(spark):
    valid = ["[05/Apr/2024:20:16:46 -0500]", "[01/Jan/1970:05:29:59 +0530]"]
    invalid = [
        "[31/Apr/2024:00:00:00 +0000]",
        "[05/Apr/2024:20:16:46 -0500] ",
        "[5/Apr/2024:0:0:0 Z]",
    ]
    parsed = times.parse_log_timestamp("value")
    assert evaluate_expression(spark, valid + invalid, unix_seconds(parsed)) == [
        1712366206,
        -1,
        None,
        None,
        None,
    ]
    dates = evaluate_expression(spark, valid, times.utc_date(parsed))
    assert dates == [dt.date(2024, 4, 6), dt.date(1969, 12, 31)]
    assert evaluate_expression(spark, valid, unix_seconds(times.utc_hour(parsed))) == [
        1712365200,
        -3600,
    ]
