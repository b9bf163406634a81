"""Texts that almost are what they should be, and paths on other file systems."""

import pytest
from relayline.functions.json import json_object
from relayline.functions.numbers import parse_double, parse_long
from relayline.session import path_exists


@pytest.mark.parametrize("tail", ["]", "] junk", ",1", '],"x"', "}", " {}", "]]"])
def test_an_object_with_a_tail_is_no_json_line(spark, tail):
    rows = spark.createDataFrame([('{"a":1}',), (' {"a":[1]} ',), ('{"a":1}' + tail,)], "line STRING")
    assert [row[0] for row in rows.select(json_object("line").isNotNull()).collect()] == [True, True, False]


def test_numbers_end_where_their_text_ends(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("5\r",)], "t STRING").select(parse_long("t"), parse_double("t"))
    assert [tuple(row) for row in rows.collect()] == [(5, 5.0), (None, None), (None, None)]


def test_a_file_system_error_is_not_a_missing_path(spark):
    with pytest.raises(Exception, match="nowhere"):
        path_exists(spark, "nowhere://host/path")
