"""Personal data against a plain regular-expression scan.  All numbers and addresses are made up."""

import random
import re

from lexigraph.llm import personal_data as P

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def naive(text):
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [f[2] for f in sorted(found)]


def _texts():
    rng = random.Random(1)
    bits = ["a.b@c.de", "@", "x_@q.w_r@s.t", "1.2.3.4", "255.256.1.1", "007.1.1.0001.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (917) 555-2670", "+49 30 1234567", "é", "𝄞", "\n", " ", "-", "--", ".", "12", "word", "%", "+", "++1 2", "5500 0000 0000 0004 7"]
    yield from ("".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400))
    yield from ("1" * 20000, "a" * 20000 + "@", "1 " * 5000, "a@b.c " * 700, "+1" + " " * 9000, "1.2.3.4" + "." * 500, None, "", " ")


def _spans(df):
    return {r["doc_id"]: r["s"].split(",") if r["s"] else [] for r in df.select("doc_id", P.findings_text(df["findings"]).alias("s")).collect()}


def test_base_kinds_match_a_plain_scan(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    got = _spans(P.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, findings string")))
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert [s for s in got[i] if s.split(":")[0] in BASE] == naive(text), repr(text)[:200]


def test_further_kinds_need_checksum_and_context(spark):
    texts = ["Bank account GB82WEST12345698765432.", "Bank account GB83WEST12345698765432.", "ssn 123-45-6789", "part 123-45-6789", "ssn 000-45-6789"]
    got = _spans(P.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i] for i in range(5)] == [["iban:13:35"], [], ["ssn:4:15"], [], []]


def test_account_numbers_in_groups(spark):
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF", "IBAN ES91 2100 0418 4502 0005 1332 BIC X",
        "IBAN GB82 WEST 1234 5698 7654 32", "IBAN DE88 3704 0044 0532 0130 00", "IBAN NO93 8601 1117 947",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _spans(P.find_personal_data(docs))
    assert [[s for s in got[i] if s.startswith("iban")] for i in range(6)] == [
        ["iban:5:32"], ["iban:5:32"], ["iban:5:34"], ["iban:5:32"], [], ["iban:5:23"]]
    assert P.mask_personal_data(docs.where("doc_id = 1")).first()["text"] == "IBAN <IBAN> BIC COBADEFF"


def test_checksums_outweigh_words_and_neighbouring_numbers(spark):
    texts = [
        "Invoice 42, please send the money to DE89370400440532013000", "room 3 4111 1111 1111 1111", "pay 4111-1111-1111-1111 12 now", "3 4111111111111111",
        "room 3 4111 1111 1111 1112", "card 4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in P.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert got == ["Invoice 42, please send the money to <IBAN>", "room 3 <PAYCARD>", "pay <PAYCARD> 12 now", "3 <PAYCARD>", texts[4], "card <CARD>"]
    assert _spans(P.find_personal_data(docs))[5] == ["card:5:24"]


def test_masking_keeps_the_rest(spark):
    rows = [(1, "Mail é@x.y a.b@c.de, call +1 (917) 555-2670.\nid 12", 3), (2, None, 4), (3, "", 5), (4, "clean text", None)]
    got = P.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, findings int"))
    assert got.columns == ["doc_id", "text", "findings"]
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, "Mail é@x.y <EMAIL>, call <PHONE>.\nid 12", 3), *rows[1:]]


def test_no_python_in_the_plan(spark):
    plan = P.find_personal_data(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
