"""Property tests: change application does not depend on how changes are cut
into batches or ordered, and delimited text round-trips through the parser."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relayline.operators.changes import initial_state, latest_changes, live_rows, merge_changes

STOCK = "goods_id bigint, name string, qty int, depot string, last_seq bigint"
CHANGES = "seq bigint, op string, goods_id bigint, name string, qty int, depot string"

change = st.tuples(
    st.integers(1, 40),                                    # seq
    st.sampled_from(["insert", "update", "delete"]),       # op
    st.integers(1, 6),                                     # key
    st.integers(0, 99),                                    # qty
)
stock_row = st.tuples(st.integers(1, 6), st.integers(0, 40))


def brute_force(stock, changes):
    table = {k: ("s", None, None, seq, False) for k, seq in stock}
    for seq, op, key, qty in sorted(changes):
        current = table.get(key)
        if current is None or seq > current[3]:
            table[key] = (f"n{seq}", qty, "D", seq, op == "delete")
    return {k: v for k, v in table.items() if not v[4]}


def as_rows(changes):
    return [
        (seq, op, key, None if op == "delete" else f"n{seq}", None if op == "delete" else qty,
         None if op == "delete" else "D")
        for seq, op, key, qty in changes
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stock=st.lists(stock_row, max_size=4, unique_by=lambda r: r[0]),
    changes=st.lists(change, max_size=14, unique_by=lambda c: c[0]),
    cuts=st.lists(st.integers(0, 14), max_size=3),
    repeat=st.booleans(),
)
def test_batching_and_order_do_not_matter(spark, stock, changes, cuts, repeat):
    stock_df = spark.createDataFrame([(k, "s", None, None, seq) for k, seq in stock], STOCK)
    rows = as_rows(changes) + (as_rows(changes[:3]) if repeat else [])
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    state = initial_state(stock_df)
    # batches are applied newest-first to show that arrival order does not matter
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        batch = spark.createDataFrame(rows[lo:hi], CHANGES)
        state = merge_changes(state, latest_changes(batch))
    got = {r.goods_id: (r.name, r.qty, r.depot, r.last_seq) for r in live_rows(state).collect()}
    want = {k: v[:4] for k, v in brute_force(stock, changes).items()}
    assert got == want


field = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=8)


json_value = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**62), 2**62) | st.text(max_size=5)
    | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)


def one_object(text: str) -> bool:
    import json

    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(json_value, st.integers(0, 4), st.integers(0, 30)), min_size=40, max_size=60))
def test_one_object_check_agrees_with_a_json_parser(spark, values):
    import json

    from relayline.functions.json import json_object

    texts = []
    for value, damage, cut in values:
        text = json.dumps(value)
        if damage == 1:
            text = text[: min(cut, len(text))]       # truncated
        elif damage == 2:
            text = f"  {text} \t"                   # blanks around it
        elif damage == 3:
            text = f"{text} {text}"                  # trailing content
        texts.append(text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ok for r in df.select("i", json_object("t").isNotNull().alias("ok")).collect()}
    assert got == {i: one_object(t) for i, t in enumerate(texts)}


def plain_repr(x: float) -> str:
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=200, max_size=300))
def test_double_text_matches_python_shortest_repr(spark, values):
    from relayline.functions.numbers import double_text

    values = values + [5e-324, 1e23, 2.2250738585072014e-308, 1.7976931348623157e308, 0.1, -0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    got = {r.i: r.s for r in df.select("i", double_text("d").alias("s")).collect()}
    assert got == {i: plain_repr(v) for i, v in enumerate(values)}


def python_int(text, bits):
    import re

    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def python_double(text):
    import re

    t = text.strip(" ")
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
    return float(t) if re.fullmatch(pattern, t) else None


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet="0123456789+-.eE xNaIfinty,", max_size=8), min_size=200, max_size=300))
def test_strict_numbers_follow_the_grammar(spark, texts):
    import math

    from relayline.functions.numbers import parse_double, parse_int, parse_long

    texts = texts + ["NaN", "Infinity", " -Infinity ", "1e400", "9223372036854775808", "2147483648", "-2147483648"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_int("t").alias("a"), parse_long("t").alias("b"), parse_double("t").alias("c")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.a == python_int(t, 32) and r.b == python_int(t, 64), t
        want = python_double(t)
        assert (r.c is None and want is None) or (
            r.c is not None and want is not None and (r.c == want or (math.isnan(r.c) and math.isnan(want)))
        ), t
