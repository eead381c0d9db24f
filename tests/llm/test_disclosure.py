"""Personal data against the plain patterns, and the terms that give it away."""

import random
import re

from starforge.llm import disclosure
from starforge.llm.disclosure import entities, luhn, personal_data, sanitised, terms

# The patterns that define each kind.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


def test_entities_equal_the_patterns():
    rng = random.Random(2)
    # All addresses and numbers are made up for this test.
    parts = ["a", "b.c", "@", "@x.de", "-", ".", " ", "+", "+1", "é", "𝄞", "1", "25", "256", "1.2.3.4", "4111 1111 1111 1111", "4111-1111", "(030) 555", "%", "\n", "٣"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert entities(text) == list(_plain(text)), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "1." * 1_000_000, "+1" + " " * 3_000_000, "a@" * 1_000_000, "1 " * 1_000_000):
        assert all(kind in PATTERNS for kind, _, _ in entities(text))


def test_terms(monkeypatch):
    text = "Ab, cd_ab été 42!ÉTÉ ab".encode()
    whole = terms(text)
    assert [text[s:e].decode() for s, e in zip(*whole[1:])] == ["Ab", "cd", "ab", "été", "42", "ÉTÉ", "ab"]
    assert whole[0][0] == whole[0][2] == whole[0][6] and len(set(whole[0].tolist())) == 5
    monkeypatch.setattr(disclosure, "_PIECE", 9)
    assert all((a == b).all() for a, b in zip(whole, terms(text)))
    assert len(terms(b"")[0]) == len(terms(b" ,")[0]) == 0


SCHEMA = "doc_id long, text string, digest int"


def _documents():
    """Made-up texts: zorro stands near one made-up address and elsewhere once; copies hold a rare word beside another one."""
    rng = random.Random(4)
    common = ["river", "stone", "cloud", "paper", "green", "seven"]
    words = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(i, f"{words(30)} Zorro wrote from z@masks.example {words(20)}", 1) for i in range(12)]
    rows += [(i, f"{words(40)}", 1) for i in range(12, 400)]
    rows.append((400, f"é𝄞 {words(5)} zorro 77 left", 1))
    rows += [(i, "the unheard quagga of q@zoo.example sleeps", 1) for i in range(401, 440)]
    return rows + [(440, None, 1), (441, "", None), (None, "to y@x.example", 1), (None, None, None), (3, rows[3][1], 1)]


def test_terms_that_stand_by_an_address_are_marked(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {(r.doc_id, len(r.spans)): [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    marked = {text[s:e].lower() for i, text, _ in rows for (of, _), spans in found.items() if of == i and i is not None for kind, s, e in spans if kind == "term"}
    assert marked == {"zorro", "wrote", "from"}
    at = rows[400][1].index("zorro")
    assert found[400, 1] == [("term", at, at + 5)]
    assert found[401, 1][0][0] == "email" and found[440, 0] == found[441, 0] == []
    for i, text, _ in rows[:12]:
        assert [s for (of, _), spans in found.items() if of == i for s in spans if s[0] != "term"] == entities(text)
    assert personal_data(docs).count() == len(rows)
    assert personal_data(docs.limit(0)).count() == 0


def test_sanitised_texts(spark):
    rows = _documents()
    texts = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert "<name>   <email>" in texts[0] and "masks" not in texts[0] and "Zorro" not in texts[0]
    assert texts[20] == rows[20][1] and texts[440] is None and texts[441] == ""
    assert texts[401] == "the unheard quagga of <email> sleeps"
