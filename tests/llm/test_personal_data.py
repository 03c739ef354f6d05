"""The addresses and numbers here are made up for the tests."""

import re

from feedgate.llm import personal_data
from feedgate.llm.tables import table
from tests.llm.helpers import documents, rows, sha256

BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def brute_force(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(BASE)
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    found.sort()
    return ([sum(f[3] == kind for f in found) for kind, _ in BASE],
            ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found))


def compare(docs):
    got = rows(personal_data.personal_data(docs))
    for r in docs.collect():
        counts, joined = brute_force(r.text)
        mine = got[r.doc_id]
        assert [mine.n_email, mine.n_ip, mine.n_card, mine.n_phone] == counts, r.text
        assert mine.base_sha256 == sha256(joined)
        assert not joined or set(joined.split(",")) <= set(mine.spans.split(","))
    return got


def test_small_documents(spark):
    texts = [
        "mail a.b@x.example.com_c@d.org, or e@f", "\U0001F600 é 10.0.0.255 and 10.0.0.256 1.2.3.4.5.6.7.8 0010.1.1.1",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 +49 30 1234567890123 + 12", None, "",
        "@@ a@b.c.@d.e..f", "1" * 5000, "x" * 20000 + "@y.z", "+1.5+1 555 0100 200)", "a@b" + ".c" * 3000,
        "call 555-010-9999", "9" * 3 + ".1" * 30, "a@b.co@c.de"]
    got = compare(documents(spark, texts))
    assert got[5].spans == ""


def test_empty_table(spark):
    assert personal_data.personal_data(documents(spark, ["x"]).limit(0)).count() == 0


def test_unreliable_labeler_is_outvoted():
    patterns = [((True, True, False), 80), ((False, False, True), 90), ((True, True, True), 75),
                ((False, False, False), 85), ((True, False, False), 4), ((False, True, True), 5)]
    truth = estimate = personal_data.estimate_truth(patterns)
    assert estimate[0] > 0.9 and truth[1] < 0.1


def test_corpus(spark, sf001):
    got = compare(table(spark, sf001, "documents"))
    assert any(r.n_email for r in got.values()) and any(r.n_phone for r in got.values())
