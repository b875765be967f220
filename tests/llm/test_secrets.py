"""Secret spans against Python's regular expressions, and linked parts."""

from __future__ import annotations

import random
import re

from tests.llm.rows import SCHEMA, documents, no_documents
from weft.llm.secrets import find_secrets, join_secrets, redacted, span_list, text_digest

# All credentials below are made up for the tests.
ACCESS = "AKIA" + "Q7" * 8
BARE_KEY = "Ab/9" * 10
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _spans(spark, texts):
    docs = spark.createDataFrame([(i, t, None, None, 0, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = join_secrets(docs.withColumn("__text_digest", text_digest()), find_secrets(docs), spans_column="__found")
    rows = found.select("doc_id", span_list("__found").alias("s"), redacted(found["text"], found["__found"]).alias("t")).collect()
    return {r["doc_id"]: (r["s"] or "", r["t"]) for r in rows}


def test_plain_spans_are_leftmost_matches(spark):
    texts = ["password: token: abcdefgh", "é token = \"abcdef\" Secret='x' API_KEY:123456789", "deadbeef" * 4, ACCESS + "x",
             None, "", "token=token=abcdefgh " * 300, "AKIAshort " + "a1" * 11]
    found = _spans(spark, texts)
    for i, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert found[i][0] == ",".join(w[2] for w in sorted(want))


def test_weak_parts_count_only_together(spark):
    far = " word" * 100
    found = _spans(spark, [BARE_KEY, f"{ACCESS} {BARE_KEY}", f"{ACCESS}{far}{BARE_KEY}", "see https://host.example/a",
                           f"https://host.example/a {ACCESS} {BARE_KEY}", "login: some.one", "login: some.one password=abcdef1"])
    kinds = {i: [s.split(":")[0] for s in v[0].split(",") if s] for i, v in found.items()}
    assert kinds == {0: [], 1: ["access", "bare_key"], 2: ["access"], 3: [], 4: ["endpoint", "access", "bare_key"],
                     5: [], 6: ["account", "assign"]}
    assert found[1][1] == "[SECRET] [SECRET]" and found[3][1] == "see https://host.example/a"


def test_key_assigned_without_a_space(spark):
    found = _spans(spark, [f"AWS_ACCESS_KEY_ID={ACCESS}\nexport AWS_SECRET_ACCESS_KEY={BARE_KEY}\n", f"AWS_SECRET_ACCESS_KEY={BARE_KEY}",
                           f"{ACCESS} {BARE_KEY}="])
    assert found[0][1] == "AWS_ACCESS_KEY_ID=[SECRET]\nexport AWS_SECRET_ACCESS_KEY=[SECRET]\n"
    assert found[1][0] == "" and found[2][1] == f"[SECRET] {BARE_KEY}="


def test_masks_in_a_long_text(spark):
    rng = random.Random(6)
    words = ["é" * rng.randint(0, 300), "token=abcdef", "🙂", "x" * 256, "password: token: abcdefgh", ACCESS]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 5, 60, 60_000)]
    for i, (spans, masked) in _spans(spark, texts).items():
        want, at = [], 0
        for start, end in sorted(tuple(map(int, s.split(":")[1:])) for s in spans.split(",") if s):
            if start >= at:
                want += [texts[i][at:start], "[SECRET]"]
            at = max(at, end)
        assert masked == "".join(want) + texts[i][at:]


def test_odd_documents(spark):
    assert find_secrets(documents(spark)).count() == 0
    assert find_secrets(no_documents(spark)).count() == 0
