"""A plain-Python fixpoint of the inference rules, used to check the Spark loop.

It re-derives every fact from scratch each round with nested loops, which
is only feasible on small tables, and shares no code with the library.
"""

import re

import duckdb

INT = re.compile(r"^[+-]?[0-9]+$")


def load(base_dir):
    con = duckdb.connect()

    def q(t, cols):
        return con.execute(f"SELECT {cols} FROM read_parquet('{base_dir}/{t}.parquet')").fetchall()

    facts = set(q("facts", "subject, predicate, object, datatype, lang"))
    axioms = q("class_axioms", "kind, cls, super_cls, predicate, value")
    rules = q("rules", "rule_id, body, head")
    return facts, axioms, rules


def closure(facts, axioms, rules, this_year):
    sup = {}
    base = {}
    conds = {}
    for kind, cls, sc, pred, val in axioms:
        if kind == "subclass":
            sup.setdefault(cls, set()).add(sc)
        elif kind == "equivalent":
            base[cls] = sc
        elif kind == "has_value":
            conds.setdefault(cls, set()).add((pred, val))
    known = set(facts)
    while True:
        new = set()
        by_pred = {}
        for f in known:
            by_pred.setdefault(f[1], []).append(f)
        has = {(s, p, o) for s, p, o, _, _ in known}
        types = [(s, o) for s, p, o, _, _ in by_pred.get("rdf:type", [])]
        for s, c in types:
            for d in sup.get(c, ()):
                new.add((s, "rdf:type", d, None, None))
            if c in base:
                new.add((s, "rdf:type", base[c], None, None))
                for p, v in conds.get(c, ()):
                    new.add((s, p, v, None, None))
        for e, b in base.items():
            for s, c in types:
                if c == b and all((s, p, v) in has for p, v in conds.get(e, ())):
                    new.add((s, "rdf:type", e, None, None))
        # sameAs groups
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for s, p, o, _, _ in by_pred.get("owl:sameAs", []):
            ra, rb = find(s), find(o)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        groups = {}
        for x in list(parent):
            groups.setdefault(find(x), set()).add(x)
        member = {x: groups[find(x)] for x in parent}
        for s, p, o, dt, lg in known:
            for y in member.get(s, ()):
                new.add((y, p, o, dt, lg))
            if dt is None and lg is None:
                for y in member.get(o, ()):
                    new.add((s, p, y, dt, lg))
        for _, body, head in rules:
            for b in _bindings(body, by_pred, this_year):
                for atom in head:
                    s, o = atom["args"]
                    sv = b[s][0] if s.startswith("?") else s
                    ot = b[o] if o.startswith("?") else (o, None, None)
                    new.add((sv, atom["predicate"], ot[0], ot[1], ot[2]))
        added = new - known
        if not added:
            return known
        known |= added


def _bindings(body, by_pred, this_year):
    results = [{}]
    atoms = [a for a in body if not a["predicate"].startswith("builtin:")]
    builtins = [a for a in body if a["predicate"].startswith("builtin:")]
    for atom in atoms:
        s, o = atom["args"]
        nxt = []
        for b in results:
            for fs, fp, fo, fdt, flg in by_pred.get(atom["predicate"], []):
                nb = dict(b)
                ok = True
                for arg, term, value in ((s, (fs, None, None), fs), (o, (fo, fdt, flg), fo)):
                    if arg.startswith("?"):
                        if arg in nb and nb[arg] != term:
                            ok = False
                        nb[arg] = term
                    elif value != arg:
                        ok = False
                if ok:
                    nxt.append(nb)
        results = nxt
    for atom in builtins:
        nxt = []
        for b in results:
            if atom["predicate"] == "builtin:thisYear":
                (t,) = atom["args"]
                term = (str(this_year), "xsd:integer", None)
                if t in b and b[t] != term:
                    continue
                nxt.append({**b, t: term})
            else:
                a, x, y = atom["args"]
                xs, ys = b[x][0].strip(), b[y][0].strip()
                if not (INT.match(xs) and INT.match(ys)):
                    continue
                diff = int(xs) - int(ys)
                if a in b:
                    if b[a][0].strip() == str(diff) or (INT.match(b[a][0].strip()) and int(b[a][0]) == diff):
                        nxt.append(b)
                else:
                    nxt.append({**b, a: (str(diff), "xsd:integer", None)})
        results = nxt
    return results
