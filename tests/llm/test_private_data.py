"""Personal data is found where plain patterns find it, and nowhere else.

All addresses, numbers and tokens here are made up for the tests.
"""

import random
import re
import time

import pytest

from tidepool.llm import queries
from tidepool.llm.private_data import PLAIN_KINDS, find_private_data, passes_luhn, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """Search with the four patterns, then check each match."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], PLAIN_KINDS.index(span[0])))


@pytest.mark.parametrize("seed", range(8))
def test_equals_plain_patterns(seed):
    rng = random.Random(seed)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "B", "é", "😀", "1", "25", "255", "256", "0", "%", "_", "\n",
              "a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "4111111111111111", "token ", "http://"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 16)))
        assert [span for span in spans_of(text) if span[0] in PLAIN_KINDS] == plainly(text), text


@pytest.mark.parametrize("text, kinds", [
    ("card 4111-1111-1111-1111 ok", ["card"]), ("card 4111-1111-1111-1112 no", []),
    ("from 192.168.0.256 or 192.168.0.25", ["ip"]), ("", []), (" \n", []),
    ('token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"', ["account"]), ("a token of thanks in 2024", []),
    ("IBAN DE12 3456 7890 1234 5678 90", ["account"]), ("see http://example.com/news/1", []),
    ("see https://example.com/@someone.", ["url"]),
])
def test_kinds(text, kinds):
    assert [kind for kind, _, _ in spans_of(text)] == kinds


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("piece", ["1", "a", "@", "1.", "1 ", "+1 ", "a@", "a@b.", "token ", "http://", " ", "+1" + " " * 50])
def test_time_grows_with_the_text(piece):
    start = time.time()
    spans_of(piece * (1_000_000 // len(piece)))
    assert time.time() - start < 20


def test_query_counts_and_places(spark, odd_documents, tmp_path):
    more = spark.createDataFrame([(20, "é mail a@b.cd or +1 (555) 555-1234", 1)], "doc_id long, text string, found int")
    documents = odd_documents.unionByName(more, allowMissingColumns=True)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == documents.count()
    [row] = [row for row in rows if row["doc_id"] == 20]
    assert (row["n_email"], row["n_phone"], row["n_card"], row["n_ip"]) == (1, 1, 0, 0)
    assert row["spans"] == "email:7:13,phone:17:34"


def test_no_rows(spark, no_documents):
    assert no_documents.select(find_private_data(no_documents["text"])).count() == 0
