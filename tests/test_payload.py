"""Payload encoding and decoding against strict-JSON brute force."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tidelog.functions import (
    decode_name,
    encode_event,
    event_text,
    keyed_name,
    payload_problem,
    random_name,
    render_bytes,
)

# Made-up payloads covering every decoding rule, including broken ones.
CASES = [
    (b'{"name":"a"}', "a"),
    (b'{"name":7}', "7"),
    (b'{"name":1e3}', "1e3"),
    (b'{"name":-3}', "-3"),
    (b'{"name":1.50}', "1.50"),
    (b'{"name":0.10}', "0.10"),
    (b'{"name":-0}', "-0"),
    (b'{"name":01}', None),
    (b'{"name":7.0,"x":{"name":7}}', "7.0"),
    (b'{"n\\u0061me":7.0}', "7.0"),
    (b'{"name":100000000000000000001,"y":{"name":100000000000000000002}}', "100000000000000000001"),
    (b'{"x":"\\"name\\":5","name":6.0}', "6.0"),
    (b'{"name":3,"name":4.0}', "4.0"),
    (b'{"z":[' + b'"1",' * 100_000 + b'2],"name":12.50}', "12.50"),
    (b'{"name":true}', "true"),
    (b'{"name":null}', None),
    (b"{}", None),
    (b"", None),
    (None, None),
    (b"EventMessage [name=a]", None),
    (b"\xc3\x28", None),
    (b'[{"name":"x"}]', None),
    (b'{"name":"abc', None),
    (b' { "name" : "sp" }\n', "sp"),
    (b'{"Name":"up"}', None),
    (b'{"name":"caf\\u00e9"}', "café"),
    (b'{"name":"a","source":"w"}', "a"),
    (b'{"name":{"x":1}}', None),
    (b'{"name":[1]}', None),
    (b"{'name':'sq'}", None),
    (b'{"name":"x\ty"}', None),
    (b'{"name":"ok\x80"}', None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value binary")
    got = {r.i: r.name for r in df.select("i", decode_name("value").alias("name")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_matches_brute_force(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    log = spark.read.parquet(f"{d}/topic_records.parquet").select("value")
    out = log.select("value", decode_name("value").alias("n"), payload_problem("value").alias("p")).collect()
    assert out
    for r in out:
        assert (r.n, r.p) == (brute.decode(r.value)[0], brute.problem(r.value)), r.value


FIXTURE_NAMES = [
    (None, b'{"name":null}'),
    ("", b'{"name":""}'),
    ('a"b\\c', b'{"name":"a\\"b\\\\c"}'),
    ("l1\nl2", b'{"name":"l1\\nl2"}'),
    ("a/b", b'{"name":"a/b"}'),
    ("é日本", '{"name":"é日本"}'.encode()),
    ("\x1f", b'{"name":"\\u001F"}'),
    ("\b\f\t\r", b'{"name":"\\b\\f\\t\\r"}'),
]


def test_encode_cases(spark):
    df = spark.createDataFrame([(n,) for n, _ in FIXTURE_NAMES], "name string")
    got = [bytes(r.v) for r in df.select(encode_event("name").alias("v")).collect()]
    assert got == [b for _, b in FIXTURE_NAMES]


def test_encode_outbox_matches_brute_force(spark, odd_dir):
    out = spark.read.parquet(f"{odd_dir}/outgoing_events.parquet").select("name", encode_event("name").alias("v"))
    for r in out.collect():
        assert bytes(r.v) == brute.encode(r.name)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=["Cs"]))), max_size=20))
def test_round_trip_property(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    back = [r.d for r in df.select(decode_name(encode_event("name")).alias("d")).collect()]
    assert back == names


def test_text_form_and_names(spark):
    df = spark.createDataFrame([(0, None), (1, ""), (2, "a\nb")], "event_id long, name string")
    out = df.select(event_text("name").alias("t"), keyed_name("event_id").alias("k"), random_name().alias("r")).collect()
    assert [r.t for r in out] == ["EventMessage [name=null]", "EventMessage [name=]", "EventMessage [name=a\nb]"]
    assert out[0].k == "cfcd2084-95d5-65ef-66e7-dff9f98764da"
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(r.r) for r in out)
    assert len({r.r for r in out}) == 3


def test_render_bytes(spark):
    df = spark.createDataFrame([(None,), (b"",), (b"ab",), (b"\xff\x00",)], "b binary")
    got = [r.x for r in df.select(render_bytes("b").alias("x")).collect()]
    assert got == ["null", "", "ab", "0xff00"]


def test_payload_problem_order(spark):
    df = spark.createDataFrame([(None,), (b"",), (b"\xc3\x28",), (b"[1]",), (b"{}",)], "value binary")
    got = [r.p for r in df.select(payload_problem("value").alias("p")).collect()]
    assert got == ["null_value", "empty", "invalid_utf8", "not_json_object", None]


def test_staged_decoding_matches_column_form(spark, odd_dir):
    from tidelog.functions import with_decoded

    log = spark.read.parquet(f"{odd_dir}/topic_records.parquet").select("offset", "value")
    staged = with_decoded(log, problem="p").select(
        "name", "p", decode_name("value").alias("n2"), payload_problem("value").alias("p2")
    )
    assert staged.columns == ["name", "p", "n2", "p2"]
    for r in staged.collect():
        assert (r.name, r.p) == (r.n2, r.p2)


def test_exactly_one_document(spark):
    """Made-up payloads: text after the object, repeated members, and other members called "name"."""
    from tidelog.functions import with_decoded

    bad = "not_json_object"
    cases = {
        '{"name":"a"}{"name":"b"}': (None, bad),
        '{"name":"a"} x}': (None, bad),
        '{"name":"a"}} x': (None, bad),
        '{"name":"a"}] x': (None, bad),
        '{"name":"a"},{"name":"b"}': (None, bad),
        ' {"name":"a"}\n': ("a", None),
        '{"x":1,"x":2,"name":"a"}': ("a", None),
        '{"x":{"name":1},"name":2}': ("2", None),
        '{"my\\"name":5,"name":6}': ("6", None),
        '{"name":1e3}': ("1e3", None),
    }
    df = spark.createDataFrame([(text, text.encode()) for text in cases], "text string, value binary")
    got = {r.text: (r.name, r.problem) for r in with_decoded(df, problem="problem").collect()}
    assert got == cases
