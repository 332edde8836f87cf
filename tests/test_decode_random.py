"""The strict decoder against a plain-Python statement of the same rules, on random records.

Every record here is made up for the test: random JSON objects whose declared fields
take every JSON kind (strings, integers in and out of range, decimals, exponents,
booleans, null, objects, arrays) or are missing, plus some non-object texts.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from shoppulse import schemas
from shoppulse.sources import topics

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?")

TIMES = [
    "2026-02-01 10:00:00",
    "2026-02-01 10:00:00.5",
    "2026-02-01 10:00:00.25",
    "2026-02-01 23:59:59.999",
    "2026-02-29 10:00:00",
    "2026-02-01T10:00:00",
    "2026-02-01 10:00:00.1234",
    "2026-02-01 25:00:00",
    " 2026-02-01 10:00:00",
    "nope",
    "",
]
INTS = [0, 7, -3, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, -(2**63), 2**63, 10**30]
OTHERS = [1.5, -0.25, 1e3, True, False, None, {"a": 1}, [1, 2], "text", "12", "ünï ​"]


def _value(rng: random.Random):
    pool = rng.choice(["int", "other", "time"])
    if pool == "int":
        return rng.choice(INTS)
    if pool == "time":
        return rng.choice(TIMES)
    return rng.choice(OTHERS)


def _kind_ok(v, declared: str) -> bool:
    if v is None:
        return True
    if declared == "string":
        return isinstance(v, str)
    if declared == "time":
        if not isinstance(v, str) or not TIME_RE.fullmatch(v):
            return False
        try:
            dt.datetime.strptime(v.split(".")[0], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False
        return True
    if isinstance(v, bool):
        return False
    if declared == "long":
        return isinstance(v, int) and -(2**63) <= v < 2**63
    if declared == "int":
        return isinstance(v, int) and -(2**31) <= v < 2**31
    if declared == "double":
        return isinstance(v, (int, float))
    raise AssertionError(declared)


DECLARED = {
    schemas.ORDER_TOPIC: {"username": "string", "ts": "time", "order_id": "long", "items": "int", "referrer": "string"},
    schemas.PAYMENT_TOPIC: {"username": "string", "ts": "string", "amount": "double"},
}


def _records(rng: random.Random, topic: str, n: int) -> list[tuple[str, bool]]:
    out = []
    for _ in range(n):
        if rng.random() < 0.05:
            text = rng.choice(["[]", "null", "", "{", '"x"', "42", "{}{}"])
            out.append((text, text == "{}"))
            continue
        obj = {}
        for name in DECLARED[topic]:
            if rng.random() < 0.85:
                obj[name] = _value(rng)
        if rng.random() < 0.2:
            obj["client"] = {"app": "web"}
        ok = all(_kind_ok(obj.get(f), k) for f, k in DECLARED[topic].items())
        out.append((json.dumps(obj, ensure_ascii=rng.random() < 0.5), ok))
    return out


@pytest.mark.parametrize("topic", [schemas.ORDER_TOPIC, schemas.PAYMENT_TOPIC])
def test_decoder_agrees_with_plain_python_rules(spark, topic):
    rng = random.Random(11)
    cases = _records(rng, topic, 2000)
    rows = [(topic, 0, i, None, text, None) for i, (text, _) in enumerate(cases)]
    decoded = topics.decode_topic(spark.createDataFrame(rows, schemas.TOPIC_RECORDS), topic)
    got = {r.msg_offset: r for r in decoded.collect()}
    for i, (text, ok) in enumerate(cases):
        assert got[i].well_formed == ok, text
        if ok and text.startswith("{") and text != "{}":
            obj = json.loads(text)
            for field, kind in DECLARED[topic].items():
                want = obj.get(field)
                have = got[i][field]
                if kind == "time" and want is not None:
                    assert have is not None and have.strftime("%Y-%m-%d %H:%M:%S") == want[:19], text
                elif kind == "double" and want is not None:
                    assert have == float(want), text
                else:
                    assert have == want, text
