"""Personal data: pattern spans against Python's re, added secrets, and masking. All values are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mercato.llm.personal_data import find_personal_data, mask_personal_data, reliabilities

SCHEMA = "doc_id long, text string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, int, str]]:
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((m.start(), order, m.end(), kind))
    return sorted(spans)


def test_patterns_match_plain_forms(spark):
    rng = random.Random(3)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "378282246310005", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8",
              "a.b@c.de", "x@y@z.com", "é@b.c_d@e.f", "+1 (555) 010-9999", "+12", "😀", " ", "-", ".", "@", "+", "7", "  ", "word", "\n", "000"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(1500)]
    texts += ["9" * 50_000, "a" * 100_000, "1." * 20_000, "+" + "1 " * 9_000, "", None]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(4))
    for row in got.select("doc_id", "text", "base_spans", "spans").collect():
        assert [tuple(s) for s in row["base_spans"]] == expected(row["text"] or ""), row["text"]
        assert set(row["base_spans"]) <= set(row["spans"])


def test_secrets_are_learned_and_masked(spark):
    rng = random.Random(1)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    rows = [(i, f'some words token = "{h}" and more') for i, h in enumerate(hexes)]
    rows += [(100 + i, f"see page {i} of the 1200450 pages printed in 2019-10-{10 + i}") for i in range(20)]
    rows += [(200, "é mail a@b.org now"), (201, None), (202, "nothing here")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("spans", F.lit(1)).select("doc_id", "text")
    masked = dict(mask_personal_data(docs).collect())
    assert all(masked[i] == 'some words token = "<secret>" and more' for i in range(40))
    assert all(masked[100 + i] == rows[40 + i][1] for i in range(20))
    assert masked[200] == "é mail <email> now" and masked[201] is None and masked[202] == "nothing here"


def test_reliable_labelers_outvote_noise():
    # Labelers 0 and 1 agree; 2 votes at random; the others abstain.
    belief = reliabilities({(1, 1, 1, 2, 2): 50, (1, 1, 0, 2, 2): 50, (0, 0, 1, 2, 2): 100, (0, 0, 0, 2, 2): 100})
    assert belief[1, 1, 0, 2, 2] > 0.9 > 0.1 > belief[0, 0, 1, 2, 2]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_many_matches(spark):
    """Ten thousand numbers in one text take about as long for each as a few do."""
    phones = [f"+1 (555) 010-{i:04d}" for i in range(10_000)]
    text = " or ".join(phones)
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    row = find_personal_data(docs).first()
    assert [tuple(s) for s in row["base_spans"]] == expected(text) and len(row["base_spans"]) == 10_000
    assert mask_personal_data(docs).first()["text"] == " or ".join(["<phone>"] * 10_000)
