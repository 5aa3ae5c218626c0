from halfstar.sources.lines import (
    parse_valid_ratings,
    parse_items,
    get_rejected_ratings,
)
from halfstar.sources.workspace import create_local_dataframe
from tests.support import assert_rows_equal

# All lines are synthetic test data; the malformed ones are intentional.
ACCEPTED_CASES = {
    "1::2::3.5::4": (1, 2, 3.5, 4),
    " 00 ::\t002 :: 05.00 :: 7\r": (0, 2, 5.0, 7),
    "1::2::0.5::yesterday": (1, 2, 0.5, None),
    "1::2::1:::4": (1, 2, 1.0, None),
    "1::2::2::4\n": (1, 2, 2.0, None),
}
REJECTED_CASES = {
    None: "blank",
    " \t\r": "blank",
    "1::2::3": "field_count",
    "1::2::3::4\n::5": "field_count",
    "1::2::3::::": "field_count",
    "user::item::rating::time": "bad_user",
    "1\n::2::3::4": "bad_user",
    "1::1234567890123456789::3::4": "bad_item",
    "1::2::4e0::4": "bad_rating",
    "1::2::10::4": "off_scale",
    "1::2::0.50000000000000000001::4": "off_scale",
}
ITEM_CASES = {
    '7::"Great" Film (1995)::Drama': (7, '"Great" Film (1995)', "Drama"),
    " 08\t:: A (2000) ::B::C": (8, " A (2000) ", "B::C"),
    "9::No Genre (2001)": (9, "No Genre (2001)", ""),
    "nine:::Colon": (None, ":Colon", ""),
    None: (None, "", ""),
}


def lines(spark, raw_lines):
    return create_local_dataframe(
        spark, [(line,) for line in raw_lines], "raw_line STRING"
    )


def test_each_rating_line_is_either_accepted_or_rejected(spark):
    raw_df = lines(spark, [*ACCEPTED_CASES, *REJECTED_CASES])
    assert_rows_equal(parse_valid_ratings(raw_df), ACCEPTED_CASES.values())
    assert_rows_equal(get_rejected_ratings(raw_df), REJECTED_CASES.items())


def test_catalogue_lines_parse_into_exactly_three_fields(spark):
    expected = [(line, *fields) for line, fields in ITEM_CASES.items()]
    assert_rows_equal(parse_items(lines(spark, ITEM_CASES)), expected)
