"""The JSON and CSV expressions against Python's own parsers, on deliberately damaged text."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from percase.functions import csv_text, json_text

SAMPLES = [
    '{"2025-01-05": {"ML": {"cost": "1.5", "hours": 2e1}, "n\\"{": null}, "b": [1, true]}',
    '[{"week": "1/5/2025", "note": "{\\"a\\": 1}"}, -0.5, "\\u007b", []]',
    " {}\n",
]


def corrupt_text(text, chance):
    for _ in range(chance.randrange(3)):
        at = chance.randrange(len(text) + 1)
        piece = chance.choice(
            ["", "", *"{}[],:\"'\\ 0x\t", "NaN", "null", "/**/", "],", ',"1"']
        )
        text = text[:at] + piece + text[at + chance.randrange(2) :]
    return text


def parse_with_python(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict | list) else None


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(2)
    endings = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '"{}"',
        "12",
        "",
        "[1,]",
    ]
    return endings + [corrupt_text(chance.choice(SAMPLES), chance) for _ in range(3000)]


def test_a_document_is_valid_exactly_when_python_says_so(evaluate, texts):
    found = evaluate(json_text.document, "string", texts)
    disagreeing = [
        text
        for text, compact in zip(texts, found, strict=True)
        if (compact is None) != (parse_with_python(text) is None)
    ]
    assert not disagreeing


def test_members_keep_their_keys_and_only_real_objects_count_as_objects(
    evaluate, texts
):
    objects = [text for text in texts if isinstance(parse_with_python(text), dict)]
    objects += ['{"{k": "{}", "e": "\\u007b}", "a": 1, "a": {}, "q\\\\": "{\\\\"}']

    def shapes(text):
        listed = json_text.parse_unique_members(json_text.document(text))
        return F.transform(
            listed, lambda it: F.struct(it["key"], json_text.is_object(it["value"]))
        )

    expected = [
        {key: isinstance(value, dict) for key, value in json.loads(text).items()}
        for text in objects
    ]
    assert list(map(dict, evaluate(shapes, "string", objects))) == expected


@pytest.mark.parametrize("separator", [",", "\t"])
def test_records_and_cells_are_cut_as_python_cuts_them(evaluate, separator):
    chance = random.Random(3)
    pieces = ["a", "é", " ", ",", "\t", '"', '"', '""', "\n", "\r\n", "\r"]
    texts = [
        "".join(chance.choices(pieces, k=chance.randrange(14))) for _ in range(3000)
    ]

    def cut(text):
        lines = F.filter(
            csv_text.split_records(text, separator), lambda line: line != ""
        )
        return F.transform(lines, lambda line: csv_text.split_cells(line, separator))

    def python_cut(text):
        rows = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        return [row for row in rows if row]

    assert evaluate(cut, "string", texts) == list(map(python_cut, texts))


def test_a_very_long_quoted_cell_is_read_whole(evaluate):
    cell = 'say ""when"",\n' * 100_000

    def cells(text):
        return csv_text.split_cells(csv_text.split_records(text, ",")[0], ",")

    assert evaluate(cells, "string", [f'1,"{cell}",2\n']) == [
        ["1", cell.replace('""', '"'), "2"]
    ]
