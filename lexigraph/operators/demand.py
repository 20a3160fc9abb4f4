"""Inference for one question: only facts that can take part in its answer are derived.

The demanded predicates and classes are traced back through the class axioms
and rules.  Facts, axioms and rules that lead to none of them are left out
before inference starts.  What is derived of the demanded predicates and
classes is then the same as in the full closure.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators import ontology as O


@dataclass
class Demand:
    """Predicates and classes whose facts are needed; ``all_types`` stands for every class."""

    predicates: set[str] = field(default_factory=set)
    classes: set[str] = field(default_factory=set)
    all_types: bool = False

    def wants(self, atom: O.Atom) -> bool:
        """Whether facts that match the atom are needed."""
        if atom.predicate != O.RDF_TYPE:
            return atom.predicate in self.predicates
        return self.all_types or (bool(self.classes) if O.is_variable(atom.args[1]) else atom.args[1] in self.classes)

    def holds(self, predicate: Column, value: Column) -> Column:
        """Whether a fact is needed."""
        typed = F.lit(True) if self.all_types else value.isin(sorted(self.classes))
        return predicate.isin(sorted(self.predicates)) | ((predicate == O.RDF_TYPE) & typed)


def trace_demand(predicates: Iterable[str], classes: Iterable[str], axioms: Sequence, rules: Sequence[O.Rule]) -> Demand:
    """Everything that facts of the given predicates and classes can be derived from.

    ``axioms`` are rows of the class-axioms table.  Statements of sameness are
    always needed, since a fact also holds for whatever is the same.
    """
    below, conditions, using = defaultdict(set), defaultdict(set), defaultdict(set)
    for a in axioms:
        if a["kind"] == "has_value":
            conditions[a["cls"]].add(a["predicate"])
            using[a["predicate"]].add(a["cls"])
        else:
            below[a["super_cls"]].add(a["cls"])
            if a["kind"] == "equivalent":
                below[a["cls"]].add(a["super_cls"])
    need = Demand()
    names = {c for a in axioms for c in (a["cls"], a["super_cls"]) if c}
    todo = [O.Atom(p, ("?s", "?o")) for p in {*predicates, O.SAME_AS}] + [O.Atom(O.RDF_TYPE, ("?s", c)) for c in classes]
    while todo:
        atom = todo.pop()
        is_type = atom.predicate == O.RDF_TYPE
        if is_type and O.is_variable(atom.args[1]):
            if need.all_types:
                continue
            need.all_types = True
            todo += [O.Atom(O.RDF_TYPE, ("?s", c)) for c in names]
        elif is_type:
            cls = atom.args[1]
            if cls in need.classes:
                continue
            need.classes.add(cls)
            todo += [O.Atom(O.RDF_TYPE, ("?s", c)) for c in below[cls]] + [O.Atom(p, ("?s", "?o")) for p in conditions[cls] if p]
        elif atom.predicate in need.predicates:
            continue
        else:
            need.predicates.add(atom.predicate)
            todo += [O.Atom(O.RDF_TYPE, ("?s", c)) for c in using[atom.predicate]]
        for rule in rules:
            if any(need.wants(h) for h in rule.head):
                todo += [a for a in rule.body if not O.is_call(a)]
        # Types can also be derived by a condition or a rule that names the type predicate itself.
        if O.RDF_TYPE in using and (need.classes or need.all_types):
            todo += [O.Atom(O.RDF_TYPE, ("?s", c)) for c in using[O.RDF_TYPE]]
    return need


def needed_input(
    facts: DataFrame, class_axioms: DataFrame, rules: DataFrame | None, predicates: Iterable[str] = (), classes: Iterable[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The facts, class axioms and rules that facts of ``predicates`` and members of ``classes`` can follow from."""
    axioms = class_axioms.select("kind", "cls", "super_cls", "predicate", "value").collect()
    program = O.load_rules(rules) if rules is not None else []
    need = trace_demand(predicates, classes, axioms, program)
    if not need.all_types and need.classes:
        # A class that is the same as something else can turn up in place of it.
        same = facts.where(F.col("predicate") == O.SAME_AS)
        derived = any(h.predicate == O.SAME_AS for r in program for h in r.head)
        if derived or not same.where(F.col("subject").isin(sorted(need.classes)) | F.col("object").isin(sorted(need.classes))).isEmpty():
            need = trace_demand({*predicates, O.RDF_TYPE}, classes, axioms, program)
    kept_rules = [r.rule_id for r in program if any(need.wants(h) for h in r.head)]
    return (
        facts.where(need.holds(F.col("predicate"), F.col("object"))),
        class_axioms if need.all_types else class_axioms.where(F.col("cls").isin(sorted(need.classes))),
        None if rules is None else rules.where(F.col("rule_id").isin(kept_rules)),
    )


def answer_facts(
    facts: DataFrame, class_axioms: DataFrame, rules: DataFrame | None, predicates: Iterable[str] = (), classes: Iterable[str] = (), **options,
) -> DataFrame:
    """The part of the closure that holds all facts of ``predicates`` and all members of ``classes``.

    Facts of other predicates and classes can be missing from it.  ``options``
    are those of ``materialize_facts``.
    """
    closure, _ = O.materialize_facts(*needed_input(facts, class_axioms, rules, predicates, classes), **options)
    return closure
