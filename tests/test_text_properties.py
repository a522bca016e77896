"""Generated inputs for the text and time helpers, log stamping and
startup parsing, checked against plain-Python statements of the same rules.
Each example is a batch of values run in one Spark job."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from urllib.parse import quote, unquote_plus
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import text as ftx
from shoplens.operators import activity, logs

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])

# -- form fields -----------------------------------------------------------------

_NAMES = st.sampled_from(["log", "LOG", "logs", "lo", "sdk", "sig", "data", "", "log "])
_TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
_RAW_VALUE = st.one_of(
    _TEXT.map(lambda t: quote(t, safe="")),            # well-formed encoding
    _TEXT.map(lambda t: quote(t, safe="").replace("%20", "+")),
    # made-up malformed escapes and stray separators
    st.sampled_from(["%", "%4", "%zz", "100%", "a%2", "%41%42", "+", "", "=", "a=b"]),
)
_FIELD = st.one_of(
    st.tuples(_NAMES, _RAW_VALUE).map(lambda nv: f"{nv[0]}={nv[1]}"),
    _NAMES,                                              # a field with no '='
)
_BODY = st.one_of(st.none(), st.lists(_FIELD, max_size=4).map("&".join))


def _first_log_field(body):
    """Raw value of the first field named exactly 'log'; '' for 'log' alone."""
    if body is None:
        return None
    for field in body.split("&"):
        name, _, value = field.partition("=")
        if name == "log":
            return value
    return None


def _decode(raw):
    """'+' is a space and %XX a UTF-8 byte; a '%' without two hex digits
    after it stands for itself."""
    return None if raw is None else unquote_plus(raw, errors="strict")


@SETTINGS
@given(st.lists(_BODY, min_size=1, max_size=40))
def test_form_field_and_decoding(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    raw = ftx.form_field_raw(F.col("body"), "log")
    got = df.select("i", raw.alias("raw"), ftx.percent_decode(raw).alias("log")).collect()
    for r in got:
        want_raw = _first_log_field(bodies[r["i"]])
        assert r["raw"] == want_raw, bodies[r["i"]]
        assert r["log"] == _decode(want_raw), bodies[r["i"]]


# -- key names and JSON objects ----------------------------------------------------

_SNAKE = st.text(alphabet="abcxyz019_", max_size=16)


def _camel(name: str) -> str:
    parts = name.split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


@SETTINGS
@given(st.lists(_SNAKE, min_size=1, max_size=40))
def test_snake_to_camel(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(ftx.snake_to_camel(F.col("name"))).collect()]
    assert got == [_camel(n) for n in names]


_PAIRS = st.lists(st.tuples(_SNAKE, st.one_of(st.none(), _TEXT)), max_size=6)


@SETTINGS
@given(st.lists(_PAIRS, min_size=1, max_size=20))
def test_json_object_text_keeps_members_in_order(spark, objects):
    rows = [(i, [{"name": k, "value": v} for k, v in pairs]) for i, pairs in enumerate(objects)]
    df = spark.createDataFrame(rows, "i int, pairs array<struct<name string, value string>>")
    got = df.select("i", ftx.json_object_text(F.col("pairs"), key=ftx.snake_to_camel).alias("doc")).collect()
    for r in got:
        members = json.loads(r["doc"], object_pairs_hook=list)
        assert members == [(_camel(k), v) for k, v in objects[r["i"]]]


# -- numerals ------------------------------------------------------------------------

_NUMERAL = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,12}(\.[0-9]{1,6})?\Z"),
    st.from_regex(r"\A[ \t]{0,2}[0-9]{1,4}\.[0-9]{1,3}[ \t]{0,2}\Z"),
    st.sampled_from(["", "-", "NaN", "1,204.50", "1e3", ".5", "5.", "0x10", "n/a", "99999999999999999999"]),
)


def _decimal_value(text: str, trim: bool):
    if trim:
        text = text.strip(" \t\n\x0b\f\r")
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def _integer_value(text: str, trim: bool):
    if trim:
        text = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


@SETTINGS
@given(st.lists(_NUMERAL, min_size=1, max_size=40), st.booleans())
def test_numerals(spark, texts, trim):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        ftx.numeral_value(F.col("t"), ftx.DECIMAL_NUMERAL, "double", trim=trim).alias("d"),
        ftx.numeral_value(F.col("t"), ftx.INTEGER_NUMERAL, "bigint", trim=trim).alias("n"),
    ).collect()
    for t, r in zip(texts, got):
        assert r["d"] == _decimal_value(t, trim), t
        assert r["n"] == _integer_value(t, trim), t


# -- time labels -----------------------------------------------------------------------

_ZONES = ["UTC", "Asia/Shanghai", "America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu",
          "Europe/London"]
_MILLIS_2000 = 946684800000
_MILLIS_2030 = 1893456000000


@SETTINGS
@given(st.lists(st.integers(_MILLIS_2000, _MILLIS_2030), min_size=1, max_size=40),
       st.sampled_from(_ZONES))
def test_time_labels_match_zoneinfo(spark, millis, tz):
    df = spark.createDataFrame([(m,) for m in millis], "ts bigint")
    got = activity.with_time_labels(df, tz).collect()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for m, r in zip(millis, got):
        local = (epoch + timedelta(milliseconds=m)).astimezone(ZoneInfo(tz))
        assert (r["log_date"], r["log_hour"], r["log_hour_minute"]) == \
            (local.strftime("%Y-%m-%d"), local.strftime("%H"), local.strftime("%H:%M")), (m, tz)


# -- stamping --------------------------------------------------------------------------

_SCALAR = st.one_of(
    st.none(), st.booleans(), st.integers(-(10 ** 18), 10 ** 18),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300),
    _TEXT,
)
_JSON = st.recursive(_SCALAR, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(_TEXT, inner, max_size=3)), max_leaves=8)
_OBJECT = st.dictionaries(st.one_of(_TEXT, st.just("ts"), st.just("type")), _JSON, max_size=5)


@SETTINGS
@given(st.lists(_OBJECT, min_size=1, max_size=20))
def test_stamping_keeps_every_other_member(spark, objects):
    received = datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=timezone.utc)
    millis = 1704164645678
    rows = [(i, received, "10.0.0.1", "log=" + quote(json.dumps(o), safe=""))
            for i, o in enumerate(objects)]
    got = logs.log_ingest(spark.createDataFrame(rows, schemas.LOG_REQUESTS)).collect()
    for r in got:
        obj = objects[r["request_id"]]
        members = json.loads(r["value"], object_pairs_hook=list)
        assert members[0] == ("ts", millis)
        assert json.loads(r["value"]) == {**{k: v for k, v in obj.items() if k != "ts"}, "ts": millis}
        startup = obj.get("type") == "startup"
        assert r["topic"] == ("app_startup" if startup else "app_event")


# -- startup parsing -------------------------------------------------------------------

_MISSING = object()
_MID = st.one_of(st.just(_MISSING), st.none(), st.sampled_from(["", " m1", "M1", "m1"]), _TEXT,
                 st.integers(0, 10 ** 6))
_TS = st.one_of(
    st.just(_MISSING), st.none(), st.integers(-(2 ** 70), 2 ** 70),
    st.integers(1_700_000_000_000, 1_720_000_000_000),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
    st.integers(0, 10 ** 13).map(str),
)
_MIN_MILLIS, _MAX_MILLIS = -62135596800000, 253402300799999


def _expected_record(mid, ts):
    """(mid, ts, reject_reason) as the startup parser should give them."""
    mid_text = None if mid is _MISSING or mid is None else str(mid)
    ts_value = ts if type(ts) is int and -(2 ** 63) <= ts < 2 ** 63 else None
    if mid_text is None or mid_text == "":
        return mid_text, ts_value, "missing_mid"
    if ts_value is None or not _MIN_MILLIS <= ts_value <= _MAX_MILLIS:
        return mid_text, ts_value, "bad_ts"
    return mid_text, ts_value, None


@SETTINGS
@given(st.lists(st.tuples(_MID, _TS), min_size=1, max_size=40))
def test_startup_rejects(spark, pairs):
    rows = []
    for i, (mid, ts) in enumerate(pairs):
        obj = {"type": "startup", "uid": "u"}
        if mid is not _MISSING:
            obj["mid"] = mid
        if ts is not _MISSING:
            obj["ts"] = ts
        rows.append(("app_startup", 0, i, None, json.dumps(obj), datetime(2024, 1, 1, tzinfo=timezone.utc)))
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    got = {r["kafka_offset"]: (r["mid"], r["ts"], r["reject_reason"])
           for r in activity.startup_records(df).collect()}
    for i, (mid, ts) in enumerate(pairs):
        assert got[i] == _expected_record(mid, ts), (mid, ts)
