"""Records recovered from clean files, against a reader that walks over the
whole text of each file."""

from __future__ import annotations

import json
import random

import pytest
from smogline.sources.landed import is_valid_json

SPACE = " \t\r\n"


def walk(text: str):
    """Objects of an array as (start, end), and whether the array is whole."""
    at, found, first = len(text) - len(text.lstrip(SPACE)) + 1, [], True
    while True:
        rest = text[at:].lstrip(SPACE)
        at = len(text) - len(rest)
        if rest.startswith("]") and first:
            return found, not rest[1:].strip(SPACE)
        try:
            value, end = json.JSONDecoder().raw_decode(text, at)
        except ValueError:
            return found, False
        # A value counts only if the text may end right after it.
        if isinstance(value, dict):
            found.append((at, end))
        rest = text[end:].lstrip(SPACE)
        at, first = len(text) - len(rest) + 1, False
        if rest.startswith("]"):
            return found, not rest[1:].strip(SPACE)
        if not rest.startswith(","):
            return found, False


def expected(name: str, lines: list[str]):
    text = "\n".join(lines)
    if text.lstrip(SPACE).startswith("["):
        spans, whole = walk(text)
        return [(name, i + 1, text.count("\n", 0, a) + 1, text.count("\n", 0, b) + 1, text[a:b])
                for i, (a, b) in enumerate(spans)], whole
    rows, whole = [], True
    for no, line in enumerate(lines, start=1):
        try:
            is_record = isinstance(json.loads(line), dict)
        except ValueError:
            is_record = False
        if is_record:
            rows.append((name, len(rows) + 1, no, no, line.strip(SPACE)))
        elif line.strip(SPACE):
            whole = False
    return rows, whole


def made_up_files() -> dict[str, list[str]]:
    """Arrays and line files, whole and damaged in many places."""
    rng = random.Random(5)
    records = [{"city": 'a "b" [c] {d} \\', "pm25": [1, {"x": None}]}, {"location_id": 3, "t": "]}"}, {}, {"é": "ü,"}]
    texts = [json.dumps(records, indent=2), json.dumps(records), "[" + ",\n".join(map(json.dumps, records)) + "]",
             json.dumps([1, "x", *records, [2, {"in": "list"}], None, {"last": 1}], indent=1), "[]", " \n[ ]\n",
             "\n".join(map(json.dumps, records)), "", "\n\n", '[{"a": 1} {"b": 2}]', '[{"a": 1},]', '[{"a": 1}] x', '[,{"a": 1}]',
             '[{"a": 1}}, {"b": 2}]', '[{"a": 1]}, {"b": 2}]', '[{"a": "x\ny"}, {"b": 2}]', '[{"a": 1}], [{"b": 2}]', "[1 2, {}]",
             '[{"a": tru}, {"b": 2}]', '{"a": 1} {"b": 2}\n{"c": 3}', '[{"a": 1}, "x" "y", {"b": 2}]', '[{"a":1}, [1}, {"b": 2}]']
    for text in texts[:4]:
        for _ in range(25):
            at = rng.randrange(len(text))
            texts.append(rng.choice([text[:at], text[:at] + text[at + 1:], text[:at] + rng.choice('[]{},"\n1') + text[at:]]))
    return {f"f{i:03d}": text.split("\n") for i, text in enumerate(texts)}


def test_only_whole_json_is_valid(spark):
    valid = ['{"a":1}', ' {"a":1}\n', "[1,2]", "null", '"x"', "{}", '{"a":NaN}']
    broken = ['{"a":1} x', '{"a":1}}', "{'a':1}", '{"a":1}]', '{"a":1}]}', '{"a":1},{"b":2}', '{"a":1},"b":2', "", " ", '{"a":1',
              "[1,2", "tru", "1 2", '{"a":"x\ny"}']
    rows = spark.createDataFrame([(t,) for t in valid + broken], "text string")
    got = {r["text"]: r["ok"] for r in rows.select("text", is_valid_json(rows["text"]).alias("ok")).collect()}
    assert got == {t: t in valid for t in valid + broken}
