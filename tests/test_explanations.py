"""Whole derivations: every step is checked against the axioms and rules.  The knowledge base is made up for the test."""

from naive_inference import closure
from lexigraph.operators import explanations as E
from test_demand import ATOM, AXIOMS, FACTS, RULES


def follows(fact, reason, premises):
    """Whether the fact follows from exactly these premises by one application of the named clause."""
    s, p, o = fact
    axioms = {(k, c, u or (q, v)) for k, c, u, q, v in AXIOMS}
    if reason == "same":
        if p == "owl:sameAs" and premises == {(o, p, s)}:
            return True
        return any(b == "owl:sameAs" and f in premises and {f, (a, b, c)} == premises and fact in {(c if f[0] == a else f[0], f[1], f[2]), (f[0], f[1], c if f[2] == a else f[2])}
                   for a, b, c in premises for f in premises)
    if reason == "subclass":
        return p == "rdf:type" and any({(s, p, c)} == premises for k, c, u in axioms if k == "subclass" and u == o)
    if reason == "equivalent":
        defined = {c: u for k, c, u in axioms if k == "equivalent"}
        conditions = {c: {u for k, d, u in axioms if k == "has_value" and d == c} for c in defined}
        up = p == "rdf:type" and o in defined and premises == {(s, p, defined[o])} | {(s, *c) for c in conditions[o]}
        return up or any(premises == {(s, "rdf:type", c)} and (p, o) in conditions[c] | {("rdf:type", defined[c])} for c in defined)
    body, head = next(r[1:] for r in RULES if f"rule {r[0]}" == reason)

    def bind(atoms, known):
        if not atoms:
            return any(fact == (known.get(a[0], a[0]), q, known.get(a[1], a[1])) for q, a in head)
        (q, args), *rest = atoms
        return any(
            bind(rest, known | new) for f in premises if f[1] == q
            for new in [dict(zip(args, (f[0], f[2])))] if all((known | new).get(a, a) == v and (a.startswith("?") or a == v) for a, v in zip(args, (f[0], f[2]))) and all(known.get(k, v) == v for k, v in new.items()))
    return bind(body, {})


def test_every_inferred_type_has_a_valid_derivation(spark):
    named = [(i, *([{"predicate": p, "args": a} for p, a in side] for side in sides)) for i, *sides in RULES]
    full = closure(set(FACTS), AXIOMS, named, 2026)
    stated = {f[:3] for f in FACTS}
    got = E.explain_types(
        spark.createDataFrame(sorted(FACTS) * 2, "subject string, predicate string, object string, datatype string, lang string"),
        spark.createDataFrame(AXIOMS, "kind string, cls string, super_cls string, predicate string, value string"),
        spark.createDataFrame(RULES, f"rule_id int, body {ATOM}, head {ATOM}")).collect()
    assert sorted((r["individual"], r["cls"]) for r in got) == sorted((s, o) for s, p, o, _, _ in full if p == "rdf:type" and (s, p, o) not in stated)
    reasons = set()
    for r in got:
        steps = [(s["subject"], s["predicate"], s["object"]) for s in r["steps"]]
        assert len(set(steps)) == len(steps) and steps[-1] == (r["individual"], "rdf:type", r["cls"])
        used = set()
        for i, s in enumerate(r["steps"]):
            used |= set(s["premises"])
            reasons.add(s["reason"])
            assert all(p < i for p in s["premises"])
            if s["reason"] == "stated":
                assert steps[i] in stated and not s["premises"]
            else:
                assert steps[i] not in stated and follows(steps[i], s["reason"], {steps[p] for p in s["premises"]}), (steps, s)
        assert used == set(range(len(steps) - 1))
    assert reasons == {"stated", "same", "subclass", "equivalent", "rule 2"}


def test_derivations_are_read_by_column(spark):
    derivations = E.first_derivations(
        spark.createDataFrame(sorted(FACTS), "subject string, predicate string, object string, datatype string, lang string"),
        spark.createDataFrame(AXIOMS, "kind string, cls string, super_cls string, predicate string, value string"), None, this_year=2026)
    assert derivations.inputFiles() and all(f.endswith(".parquet") for f in derivations.inputFiles())
