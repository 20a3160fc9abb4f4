"""Whole derivations of inferred facts, down to stated ones.

Facts are derived in rounds, each by a single step from facts of earlier
rounds, and the first derivation of every fact is kept.  A backward walk from
the facts to explain then gathers what they rest on.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators import ontology as O
from lexigraph.operators.demand import needed_input
from lexigraph.runtime import saved

STATED = "stated"


def fact_key(table: str = "") -> Column:
    """One text for a fact's five fields."""
    return F.to_json(F.struct(*(F.col(f"{table}{c}").alias(c) for c in O.FACT_COLS)))


def _link(subject: Column, predicate: Column | str, value: Column, reason: str, *premises: Column) -> list[Column]:
    """Columns of a derived fact whose object is an individual."""
    predicate = F.lit(predicate) if isinstance(predicate, str) else predicate
    return [
        subject.alias("subject"), predicate.alias("predicate"), value.alias("object"), F.lit(O.NULL_TAG).alias("datatype"), F.lit(O.NULL_TAG).alias("lang"),
        F.lit(reason).alias("reason"), F.array(*premises).alias("premises")]


def _by_definition(known: DataFrame, delta: DataFrame, bases: DataFrame, conds: DataFrame) -> DataFrame:
    """Members of a defined class's base that meet all its conditions, for subjects with a new fact."""
    counts = conds.groupBy("cls").agg(F.count(F.lit(1)).alias("n"))
    parts = bases.select("cls", "base", F.lit(O.RDF_TYPE).alias("predicate"), F.col("base").alias("object")).unionByName(
        bases.join(conds, "cls").select("cls", "base", "predicate", F.col("value").alias("object")))
    individual = (F.col("datatype") == O.NULL_TAG) & (F.col("lang") == O.NULL_TAG)
    fits = lambda facts: facts.where(individual).join(F.broadcast(parts), ["predicate", "object"])
    # Definitions are part of the program, so a subject has a bounded number of parts.
    touched = fits(delta).select("subject", "cls", "base").distinct()
    met = fits(known).join(touched, ["subject", "cls", "base"], "left_semi").groupBy("subject", "cls", "base").agg(F.collect_set(fact_key()).alias("premises"))
    whole = met.join(counts, "cls", "left").where(F.size("premises") == F.coalesce("n", F.lit(0)) + 1)
    return whole.select(*_link(F.col("subject"), O.RDF_TYPE, F.col("cls"), "equivalent")[:-1], F.array_sort("premises").alias("premises"))


def _by_sameness(facts: DataFrame, same: DataFrame) -> DataFrame:
    """Facts with their subject, or an individual as object, replaced by what a statement of ``same`` says is the same."""
    links = same.where(F.col("subject") != F.col("object")).select(F.col("subject").alias("old"), F.col("object").alias("new"), fact_key().alias("link"))
    tail = lambda s, o: [s.alias("subject"), "predicate", o.alias("object"), "datatype", "lang", F.lit("same").alias("reason"), F.array_distinct(F.array(fact_key(), F.col("link"))).alias("premises")]
    by_subject = facts.join(links, F.col("subject") == F.col("old")).select(*tail(F.col("new"), F.col("object")))
    individual = facts.where((F.col("datatype") == O.NULL_TAG) & (F.col("lang") == O.NULL_TAG))
    return by_subject.unionByName(individual.join(links, F.col("object") == F.col("old")).select(*tail(F.col("subject"), F.col("new"))))


def first_derivations(
    facts: DataFrame, class_axioms: DataFrame, rules: DataFrame | None, this_year: int | None = None, max_rounds: int = O.DEFAULT_MAX_ROUNDS,
    functions: Mapping[str, O.RuleFunction] | None = None,
) -> DataFrame:
    """(subject, predicate, object, datatype, lang, round, reason, premises) of every fact of the closure.

    ``premises`` are keys of the facts from which the fact follows in one step,
    all from earlier rounds.  Stated facts have round 0 and none.  Null
    datatypes and languages are ``NULL_TAG``.  Raises ``RuntimeError`` after
    ``max_rounds`` without an end.
    """
    program = O.load_rules(rules) if rules is not None else []
    functions = O.builtin_functions(this_year or datetime.date.today().year) | dict(functions or {})
    O.check_calls(program, functions)
    bases, conds = O.definitions(class_axioms)
    bases, conds = bases.dropna().distinct(), conds.dropna()
    above = class_axioms.where(F.col("kind") == "subclass").select("cls", F.col("super_cls").alias("up"), F.lit("subclass").alias("why")).unionByName(
        bases.select("cls", F.col("base").alias("up"), F.lit("equivalent").alias("why"))).dropna().distinct()
    stated = O._tagged(O.distinct_facts(facts).dropna(subset=["subject", "predicate", "object"]))
    # Rounds are saved by predicate, since every use below reads a few columns of one predicate.
    kept = lambda found: saved(found.sortWithinPartitions("predicate"), "derivations")
    rounds = [kept(stated.select(*O.FACT_COLS, F.lit(0).alias("round"), F.lit(STATED).alias("reason"), F.array().cast("array<string>").alias("premises")))]
    known = delta = rounds[0].select(*O.FACT_COLS)
    for number in range(1, max_rounds + 1):
        present = {r[0] for r in delta.select("predicate").distinct().collect()}
        if not present:
            return reduce(DataFrame.unionByName, rounds)
        types, same = (lambda table, p=p: table.where(F.col("predicate") == p) for p in (O.RDF_TYPE, O.SAME_AS))
        found = [_by_definition(known, delta, bases, conds), _by_sameness(delta, same(known))]
        if O.RDF_TYPE in present:
            up = types(delta).join(F.broadcast(above), F.col("object") == F.col("cls"))
            found.append(up.select(
                "subject", "predicate", F.col("up").alias("object"), "datatype", "lang", F.col("why").alias("reason"), F.array(fact_key()).alias("premises")))
            met = types(delta).withColumn("key", fact_key()).drop("predicate").join(F.broadcast(conds), F.col("object") == F.col("cls"))
            found.append(met.select(*_link(F.col("subject"), F.col("predicate"), F.col("value"), "equivalent", F.col("key"))))
        if O.SAME_AS in present:
            found.append(_by_sameness(known, same(delta)))
            found.append(same(delta).select(*_link(F.col("object"), O.SAME_AS, F.col("subject"), "same", fact_key())))
        for rule in program:
            atoms = [a for a in rule.body if not O.is_call(a)]
            for place in [-1] if number == 1 else [i for i, a in enumerate(atoms) if a.predicate in present]:
                heads = O._rule_heads(rule, O._rule_bindings(rule, known, delta, place, functions, fact_key))
                found.append(heads.withColumnRenamed("rule", "reason").withColumn("premises", F.array_distinct("premises")))
        first = reduce(DataFrame.unionByName, found).groupBy(*O.FACT_COLS).agg(F.min(F.struct("reason", "premises")).alias("why"))
        new = first.join(known, list(O.FACT_COLS), "left_anti")
        rounds.append(kept(new.select(*O.FACT_COLS, F.lit(number).alias("round"), "why.reason", "why.premises")))
        delta = rounds[-1].select(*O.FACT_COLS)
        known = known.unionByName(delta)
    raise RuntimeError(f"inference did not end within {max_rounds} rounds")


def explain(derivations: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, steps): a whole derivation of every target fact, the fact itself last.

    ``targets`` has a column ``target`` of fact keys.  Each step is a fact with
    its reason and the places of its premises in the list, from 0.  A premise
    that several steps share appears once.
    """
    held = saved(derivations.withColumn("key", fact_key()), "keyed-derivations")
    front = saved(targets.select("target", F.col("target").alias("key")).distinct(), "explained")
    needed = front
    while not front.isEmpty():
        below = front.join(held.where(F.size("premises") > 0), "key").select("target", F.explode("premises").alias("key")).distinct()
        front = saved(below.join(needed, ["target", "key"], "left_anti"), "explained")
        needed = needed.unionByName(front)
    untag = lambda c: F.nullif(F.col(c), F.lit(O.NULL_TAG)).alias(c)
    step = F.struct("round", "key", "subject", "predicate", "object", untag("datatype"), untag("lang"), "reason", "premises")
    listed = needed.join(held, "key").groupBy("target").agg(F.array_sort(F.collect_list(step)).alias("s")).withColumn("keys", F.col("s.key"))
    places = lambda s: F.array_sort(F.transform(s["premises"], lambda p: (F.array_position("keys", p) - 1).cast("int")))
    return listed.select("target", F.transform("s", lambda s: F.struct(
        *(s[c].alias(c) for c in (*O.FACT_COLS, "reason")), places(s).alias("premises"))).alias("steps"))


def explain_types(facts: DataFrame, class_axioms: DataFrame, rules: DataFrame | None, **options) -> DataFrame:
    """(individual, cls, steps): why each individual belongs to each class that is not stated for it."""
    derivations = first_derivations(*needed_input(facts, class_axioms, rules, [O.RDF_TYPE]), **options)
    inferred = derivations.where((F.col("predicate") == O.RDF_TYPE) & (F.col("round") > 0) & (F.col("datatype") == O.NULL_TAG) & (F.col("lang") == O.NULL_TAG))
    last = F.element_at("steps", -1)
    return explain(derivations, inferred.select(fact_key().alias("target"))).select(
        last["subject"].alias("individual"), last["object"].alias("cls"), "steps")
