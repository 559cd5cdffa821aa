import hashlib
import random
import re

import pytest

from banklens.llm.personal_data import KINDS, find_personal_data, pattern_spans, train_field
from tests.llm.conftest import ODD_TEXTS

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0]))


# invented addresses and numbers
PARTS = ["me.x@mail.example.com", "a@b", "@", "x@y.z", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "0000012.1.1.1", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+1 (446) 555-8962", "+44 20", "12", ".", " ", "é", "word", "\n", "-", "+", "٣"]


def test_patterns_equal_plain_expressions():
    pick = random.Random(7)
    for _ in range(3000):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randrange(1, 12)))
        assert pattern_spans(text) == expected(text), text


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_field(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_base_stays_and_distant_repeats_agree(docs_of, model):
    texts = ODD_TEXTS + ["Call +1 (446) 555-8962 today. " + "word " * 200 + "That was 446 555-8962, ask for more.",
                         "mail greks.95@mail8.example.com or 87.230.120.115", "version 2.0 of 4.0.", "1" * 9000 + "@" + "a" * 9000]
    rows = {r.doc_id: r for r in find_personal_data(docs_of(texts), model).collect()}
    for i, text in enumerate(texts):
        base = [f"{KINDS[k]}:{a}:{b}" for a, k, b in expected(text)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(rows[i].spans.split(","))
        assert [rows[i][f"n_{k}"] for k in KINDS] == [sum(b.startswith(k) for b in base) for k in KINDS]
    repeat = rows[len(ODD_TEXTS)]
    assert repeat.spans.count("phone") == 2 and "8962" not in repeat.redacted and "ask for more." in repeat.redacted
    assert rows[len(ODD_TEXTS) + 2].spans == "" and rows[len(ODD_TEXTS) + 2].redacted == "version 2.0 of 4.0."
    assert find_personal_data(docs_of(texts).limit(0), model).collect() == []
