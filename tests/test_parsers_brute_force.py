"""The line parsers against plain-Python versions of their rules, on random lines made up for
the test (valid records mixed with padding, signs, overflow, control characters and cut lines)."""

from __future__ import annotations

import random
import re

from tests.compare import line_frame
from weft.plans import sensors as P
from weft.plans import weather as W

CONTROL = "".join(chr(c) for c in range(0x21))
INT32 = (-(2**31), 2**31 - 1)


def _int_or_none(text: str):
    text = text.strip(CONTROL)
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if INT32[0] <= value <= INT32[1] else None


def _expected_weather(line: str):
    if line.strip(CONTROL) == "":
        return ("blank", None)
    slices = {"station": (0, 5), "year": (24, 28), "month": (28, 32), "day": (32, 35),
              "avg_temp": (36, 42), "max_temp": (43, 49), "min_temp": (50, 56)}
    values = {k: _int_or_none(line[a:b]) for k, (a, b) in slices.items()}
    if len(line) < 56 or any(v is None for v in values.values()):
        return ("bad", None)
    values["station"] = line[0:5].strip(CONTROL)
    return ("valid", values)


def _field(rng: random.Random, width: int) -> str:
    choice = rng.random()
    if choice < 0.7:
        text = str(rng.randint(-999, 9999))
    elif choice < 0.8:
        text = rng.choice(["*", "N/A", "", "1.5", "+7", "-0", "00042", "\t3", "9" * 12])
    else:
        text = str(rng.randint(-99999, 99999))
    return text.rjust(width)[:width] if rng.random() < 0.95 else text


def _weather_line(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.05:
        return rng.choice(["", "   ", "\t\x0c ", "# comment"])
    station = rng.choice(["07315", "10001", " 4102", "x1234", "+0001"])
    parts = [station, " 1000 100000000100 ", _field(rng, 4), _field(rng, 4), _field(rng, 3), " ",
             _field(rng, 6), " ", _field(rng, 6), " ", _field(rng, 6), " 0 0 0"]
    line = "".join(parts)
    if rng.random() < 0.1:
        line = line[: rng.randint(0, len(line))]
    if rng.random() < 0.05:
        line += "\r"
    return line


def test_weather_classification_matches_python(spark):
    rng = random.Random(11)
    lines = [_weather_line(rng) for _ in range(600)]
    got = {r.line_id: r for r in W.classify_daily_lines(line_frame(spark, lines)).collect()}
    for i, line in enumerate(lines):
        status, values = _expected_weather(line)
        assert got[i].status == status, (line, got[i].status, status)
        if values:
            assert {k: getattr(got[i], k) for k in values} == values, line


def _expected_sensor(line: str):
    cleaned = line.strip(CONTROL).replace('"', "")
    if cleaned == "":
        return ("blank", None)
    fields = cleaned.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if fields and "id" in fields[0]:
        return ("header", None)
    if len(fields) < 6:
        return ("too_few_fields", None)
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", fields[1]):
        return ("bad_value", None)
    ident = int(fields[0]) if re.fullmatch(r"[+-]?[0-9]+", fields[0]) and \
        -(2**63) <= int(fields[0]) < 2**63 else None
    return ("valid", (ident, float(fields[1]), fields[2], fields[5]))


def _sensor_line(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.05:
        return rng.choice(["", "  ", "id,value,dateTime,quality,error,pointId,",
                           "\ufeffid,value,dateTime,quality,error,pointId,"])
    fields = [rng.choice([str(rng.randint(0, 999)), "x", "", "99999999999999999999"]),
              rng.choice([f"{rng.uniform(-50, 500):.1f}", "0.0", "", "null", "3.", ".5", "1e3"]),
              rng.choice(["2016-01-02 03:04:05", "2016-01-02T03:04:05", "2016-13-40 25:00:00"]),
              str(rng.randint(0, 2)), "0", rng.choice(["100001", "77001", ""])]
    if rng.random() < 0.3:
        fields = [f'"{f}"' for f in fields]
    line = ",".join(fields) + ","
    if rng.random() < 0.1:
        line = line[: rng.randint(0, len(line))]
    if rng.random() < 0.1:
        line = "  " + line + " \r"
    return line


def test_sensor_classification_matches_python(spark):
    rng = random.Random(12)
    lines = [_sensor_line(rng) for _ in range(600)]
    got = {r.line_id: r for r in P.classify_sensor_lines(line_frame(spark, lines)).collect()}
    for i, line in enumerate(lines):
        status, values = _expected_sensor(line)
        assert got[i].status == status, (line, got[i].status, status)
        if values:
            assert (got[i].id, got[i].value, got[i].date_time, got[i].point_id) == values, line
