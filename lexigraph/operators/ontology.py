"""Ontology inference and queries over a ``facts`` table.

Facts are (subject, predicate, object, datatype, lang); a null datatype
means the object is an individual.  Inference is forward materialisation:
subclass closure, defined (equivalent) classes both ways, ``owl:sameAs``
substitution and conjunctive rules, repeated until a round adds nothing.

The loop is semi-naive.  Every round joins only the facts that were new in
the previous round (the delta) against all known facts; in a rule with
several body atoms each atom takes a turn as the delta side.  Derived
facts already known are removed with an anti-join, and both the known set
and the delta are checkpointed so each round's plan stays one round long.

Inside the loop null ``datatype``/``lang`` values are carried as a tag
string, so fact identity ("nulls equal") is a plain equi-join key.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import connected_components, transitive_closure
from lexigraph.runtime import cut_lineage
from lexigraph.sources.ontology_document import DEFAULT_PREFIXES, FUNCTION_PREFIXES

RDF_TYPE = "rdf:type"
SAME_AS = "owl:sameAs"
RDFS_LABEL = "rdfs:label"
XSD_INTEGER = "xsd:integer"
THIS_YEAR = "builtin:thisYear"
SUBTRACT = "builtin:subtract"
FACT_COLS = ("subject", "predicate", "object", "datatype", "lang")
# Stand-in for a null datatype or lang inside the inference loop.
NULL_TAG = "\u0000"
DEFAULT_MAX_ROUNDS = 50
# The known set is a union of checkpointed deltas; every few rounds it is
# checkpointed whole so the union stays short.
CHECKPOINT_EVERY = 4
# An integer literal: optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal literal: digits with an optional sign and point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _tagged(df: DataFrame) -> DataFrame:
    return df.select(
        "subject", "predicate", "object",
        F.coalesce("datatype", F.lit(NULL_TAG)).alias("datatype"),
        F.coalesce("lang", F.lit(NULL_TAG)).alias("lang"),
    )


def _untagged(df: DataFrame) -> DataFrame:
    def back(c):
        return F.when(F.col(c) == NULL_TAG, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)

    return df.withColumns({"datatype": back("datatype"), "lang": back("lang")})


def distinct_facts(facts: DataFrame) -> DataFrame:
    """The fact set: repeats collapsed, nulls equal."""
    return facts.select(*FACT_COLS).distinct()


def render_fact(prefix: str = "") -> Column:
    """``s p o`` text of a fact, with ``^^datatype`` or ``@lang`` when present."""
    def c(name):
        return F.col(prefix + name)

    suffix = (
        F.when(c("datatype") != NULL_TAG, F.concat(F.lit("^^"), c("datatype")))
        .when(c("lang") != NULL_TAG, F.concat(F.lit("@"), c("lang")))
        .otherwise(F.lit(""))
    )
    return F.concat_ws(" ", c("subject"), c("predicate"), F.concat(c("object"), suffix))


# ---------------------------------------------------------------- schema parts

def subclass_closure(class_axioms: DataFrame) -> DataFrame:
    """(cls, super_cls): reachable through one or more subclass rows; cycles allowed."""
    edges = class_axioms.where(F.col("kind") == "subclass").select(
        F.col("cls").alias("src"), F.col("super_cls").alias("dst")
    )
    closure = transitive_closure(edges, max_depth=None)
    return closure.select(F.col("src").alias("cls"), F.col("dst").alias("super_cls"))


def definitions(class_axioms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cls, base) of defined classes and (cls, predicate, value) of their conditions."""
    bases = class_axioms.where(F.col("kind") == "equivalent").select("cls", F.col("super_cls").alias("base"))
    conds = class_axioms.where(F.col("kind") == "has_value").select("cls", "predicate", "value").distinct()
    return bases, conds


def infer_types(facts: DataFrame, class_axioms: DataFrame) -> DataFrame:
    """(individual, cls, asserted): asserted classes and all their superclasses."""
    types = facts.where(F.col("predicate") == RDF_TYPE).select(
        F.col("subject").alias("individual"), F.col("object").alias("cls")
    ).distinct()
    sup = subclass_closure(class_axioms)
    inferred = types.join(sup, "cls").select("individual", F.col("super_cls").alias("cls"))
    flagged = types.withColumn("asserted", F.lit(True))
    return (
        types.unionByName(inferred).distinct()
        .join(flagged, ["individual", "cls"], "left")
        .select("individual", "cls", F.coalesce("asserted", F.lit(False)).alias("asserted"))
    )


def classify_defined(facts: DataFrame, class_axioms: DataFrame) -> DataFrame:
    """(subject, predicate, object) derived through defined classes, not already asserted.

    Forward: members of the base class (through the subclass closure) that
    hold every condition join the defined class; this is a relational
    division, counting the distinct conditions met per individual.
    Backward: asserted members gain the base class and every condition.
    """
    bases, conds = definitions(class_axioms)
    types = infer_types(facts, class_axioms)
    n_conds = conds.groupBy("cls").agg(F.count(F.lit(1)).alias("need"))
    met = (
        facts.select("subject", "predicate", F.col("object").alias("value")).distinct()
        .join(conds, ["predicate", "value"])
        .groupBy("subject", "cls").agg(F.count(F.lit(1)).alias("got"))
    )
    in_base = types.join(bases.withColumnRenamed("cls", "defined"), F.col("cls") == F.col("base")).select(
        F.col("individual").alias("subject"), F.col("defined").alias("cls")
    ).distinct()
    forward = (
        in_base.join(met, ["subject", "cls"]).join(n_conds, "cls").where(F.col("got") == F.col("need"))
        .select("subject", F.lit(RDF_TYPE).alias("predicate"), F.col("cls").alias("object"))
    )
    members = facts.where(F.col("predicate") == RDF_TYPE).select("subject", F.col("object").alias("cls")).distinct()
    back_base = members.join(bases, "cls").select("subject", F.lit(RDF_TYPE).alias("predicate"), F.col("base").alias("object"))
    back_vals = members.join(conds, "cls").select("subject", "predicate", F.col("value").alias("object"))
    derived = forward.unionByName(back_base).unionByName(back_vals).distinct()
    return derived.join(facts.select("subject", "predicate", "object"), ["subject", "predicate", "object"], "left_anti")


def same_individuals(facts: DataFrame) -> DataFrame:
    """(individual, canonical): sameAs groups, named by their smallest member."""
    edges = facts.where(F.col("predicate") == SAME_AS).select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("individual"), F.col("component").alias("canonical"))


# ---------------------------------------------------------------- rules

@dataclass(frozen=True)
class Atom:
    predicate: str
    args: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    body: tuple[Atom, ...]
    head: tuple[Atom, ...]


def load_rules(rules: DataFrame) -> list[Rule]:
    """The rule table as Python objects.

    Rules are the program, not the data: a rule set is small and fixed, and
    each rule becomes a chain of joins in the plan, so it is read on the
    driver.
    """
    out = []
    for r in rules.orderBy("rule_id").collect():
        out.append(Rule(
            int(r["rule_id"]),
            tuple(Atom(a["predicate"], tuple(a["args"])) for a in r["body"]),
            tuple(Atom(a["predicate"], tuple(a["args"])) for a in r["head"]),
        ))
    return out


def is_variable(arg: str) -> bool:
    return arg.startswith("?")


def _var_cols(name: str) -> tuple[str, str, str]:
    base = "v_" + name[1:]
    return base, base + "__d", base + "__l"


def _atom_frame(source: DataFrame, atom: Atom, idx: int, premise: Callable[[], Column] = render_fact) -> DataFrame:
    """Bindings of one body atom: a column triple per variable plus the premise."""
    s, o = atom.args
    df = source.where(F.col("predicate") == atom.predicate)
    if not is_variable(s):
        df = df.where(F.col("subject") == s)
    if not is_variable(o):
        df = df.where(F.col("object") == o)
    if is_variable(s) and is_variable(o) and s == o:
        df = df.where((F.col("subject") == F.col("object")) & (F.col("datatype") == NULL_TAG) & (F.col("lang") == NULL_TAG))
    cols = [premise().alias(f"p_{idx}")]
    if is_variable(s):
        v, d, l = _var_cols(s)
        cols += [F.col("subject").alias(v), F.lit(NULL_TAG).alias(d), F.lit(NULL_TAG).alias(l)]
    if is_variable(o) and o != s:
        v, d, l = _var_cols(o)
        cols += [F.col("object").alias(v), F.col("datatype").alias(d), F.col("lang").alias(l)]
    return df.select(*cols)


# A function that rule bodies call.  It takes one argument per place: the text
# of a bound variable or constant as a column, or None for an unbound variable.
# It returns whether the call holds, and a (text, datatype) for each place that it binds.
RuleFunction = Callable[..., tuple[Column, dict[int, tuple[Column, str]]]]


def _integer(c: Column) -> Column:
    text = F.trim(c)
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast("bigint")


def decimal_number(c: Column) -> Column:
    """The number that a text states in digits, with an optional sign and point; else null."""
    text = F.trim(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def subtract(a: Column | None, b: Column, c: Column) -> tuple[Column, dict]:
    """Binds or tests a = b - c; fails unless b and c are integers."""
    difference = _integer(b) - _integer(c)
    if a is None:
        return difference.isNotNull(), {0: (difference.cast("string"), XSD_INTEGER)}
    return _integer(a) == difference, {}


def builtin_functions(this_year: int) -> dict[str, RuleFunction]:
    """The functions that every rule may call."""
    return {
        THIS_YEAR: lambda _: (F.lit(True), {0: (F.lit(str(this_year)), XSD_INTEGER)}),
        SUBTRACT: subtract,
    }


def is_call(atom: Atom) -> bool:
    return atom.predicate.startswith(FUNCTION_PREFIXES)


def check_calls(rules: Sequence[Rule], functions: Mapping[str, RuleFunction]) -> None:
    """Raise ``ValueError`` for a rule that calls an unregistered function, or a function whose name is no call."""
    for name in functions:
        if not name.startswith(FUNCTION_PREFIXES):
            raise ValueError(f"name of function {name} must start with one of {FUNCTION_PREFIXES}")
    for rule in rules:
        for atom in rule.body:
            if is_call(atom) and atom.predicate not in functions:
                raise ValueError(f"rule {rule.rule_id} calls the unregistered function {atom.predicate}")


def _call_function(df: DataFrame, atom: Atom, function: RuleFunction) -> DataFrame:
    """Bindings for which the call holds, with the variables that it binds.

    A variable that is bound already keeps its value: the function must then
    give the same one.
    """
    def argument(arg: str) -> Column | None:
        if not is_variable(arg):
            return F.lit(arg)
        name = _var_cols(arg)[0]
        return F.col(name) if name in df.columns else None

    holds, binds = function(*(argument(a) for a in atom.args))
    new = {}
    for place, (text, datatype) in binds.items():
        arg = atom.args[place]
        if not is_variable(arg):
            holds = holds & (text == arg)
            continue
        value, kind, lang = _var_cols(arg)
        if value in df.columns:
            holds = holds & (F.col(value) == text) & (F.col(kind) == datatype)
        elif value in new:
            holds = holds & (new[value] == text)
        else:
            new |= {value: text, kind: F.lit(datatype), lang: F.lit(NULL_TAG)}
    return df.where(holds).withColumns(new) if new else df.where(holds)


def _rule_bindings(
    rule: Rule, known: DataFrame, delta: DataFrame, delta_pos: int, functions: Mapping[str, RuleFunction],
    premise: Callable[[], Column] = render_fact,
) -> DataFrame:
    """Bindings of a rule body with atom ``delta_pos`` read from the delta."""
    atoms = [a for a in rule.body if not is_call(a)]
    calls = [a for a in rule.body if is_call(a)]
    df = None
    for i, atom in enumerate(atoms):
        part = _atom_frame(delta if i == delta_pos else known, atom, i, premise)
        if df is None:
            df = part
            continue
        shared = [c for c in part.columns if c in df.columns]
        if not shared:
            raise ValueError(f"rule {rule.rule_id}: body atom {atom.predicate} shares no variable with earlier atoms")
        df = df.join(part, shared)
    for call in calls:
        df = _call_function(df, call, functions[call.predicate])
    return df


def _rule_heads(rule: Rule, bindings: DataFrame) -> DataFrame:
    premises = F.array(*[F.col(c) for c in bindings.columns if c.startswith("p_")])
    outs = []
    for atom in rule.head:
        s, o = atom.args
        if is_variable(s):
            subj = F.col(_var_cols(s)[0])
        else:
            subj = F.lit(s)
        if is_variable(o):
            v, d, l = _var_cols(o)
            obj, dt, lg = F.col(v), F.col(d), F.col(l)
        else:
            obj, dt, lg = F.lit(o), F.lit(NULL_TAG), F.lit(NULL_TAG)
        outs.append(bindings.select(
            subj.alias("subject"), F.lit(atom.predicate).alias("predicate"), obj.alias("object"),
            dt.alias("datatype"), lg.alias("lang"),
            F.lit(f"rule {rule.rule_id}").alias("rule"), premises.alias("premises"),
        ))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def derive_once(facts: DataFrame, rules: Sequence[Rule], functions: Mapping[str, RuleFunction]) -> DataFrame:
    """Distinct facts that the rules derive from the given facts alone, without further rounds."""
    check_calls(rules, functions)
    known = _tagged(distinct_facts(facts))
    heads = [_rule_heads(rule, _rule_bindings(rule, known, known, -1, functions)).select(*FACT_COLS) for rule in rules]
    return _union_all(heads).distinct()


def _derivations(df: DataFrame, rule: str, premises: Column) -> DataFrame:
    return df.select(*FACT_COLS, F.lit(rule).alias("rule"), premises.alias("premises"))


def _same_as_pairs(known: DataFrame) -> DataFrame:
    """(x, y) for every x, y of one sameAs group, x = y included.

    The pairs are the closure of the undirected sameAs edges (every member
    reaches itself through a neighbour), computed by path doubling.
    """
    same = known.where(F.col("predicate") == SAME_AS).select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    both = same.unionByName(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return transitive_closure(both, max_depth=None).select(F.col("src").alias("x"), F.col("dst").alias("y"))


def _substitute(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Facts with subject, or individual object, replaced by each same individual."""
    by_subject = facts.join(pairs.withColumnRenamed("x", "subject"), "subject").select(
        F.col("y").alias("subject"), "predicate", "object", "datatype", "lang",
        F.array(render_fact()).alias("premises"),
    )
    individual_object = (F.col("datatype") == NULL_TAG) & (F.col("lang") == NULL_TAG)
    by_object = facts.where(individual_object).join(pairs.withColumnRenamed("x", "object"), "object").select(
        "subject", "predicate", F.col("y").alias("object"), "datatype", "lang",
        F.array(render_fact()).alias("premises"),
    )
    return by_subject.unionByName(by_object).withColumn("rule", F.lit("sameAs"))


def materialize_facts(
    facts: DataFrame,
    class_axioms: DataFrame,
    rules: DataFrame | None,
    this_year: int | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    functions: Mapping[str, RuleFunction] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The closure and its lineage.

    Returns ``(closure, lineage)``: the closure has the fact columns plus
    ``asserted``; the lineage has, for each inferred fact, the ``round``,
    ``rule`` and ``premises`` of its first derivation (the smallest rule
    label and premise list within that round).  Raises ``RuntimeError`` when
    ``max_rounds`` pass without reaching the fixpoint.  ``functions`` are the
    caller's own rule functions by name, beside the built-in ones.
    """
    if this_year is None:
        this_year = datetime.date.today().year
    asserted = cut_lineage(_tagged(distinct_facts(facts)))
    sup = subclass_closure(class_axioms)
    bases, conds = definitions(class_axioms)
    n_conds = conds.groupBy("cls").agg(F.count(F.lit(1)).alias("need"))
    rule_list = load_rules(rules) if rules is not None else []
    functions = builtin_functions(this_year) | dict(functions or {})
    check_calls(rule_list, functions)

    known = asserted
    delta = asserted
    pairs = None
    no_pairs = True
    lineage_parts: list[DataFrame] = []
    cond_preds = {r["predicate"] for r in conds.select("predicate").distinct().collect()}
    # Predicates present in the delta (a schema-sized set) decide which
    # derivation branches can produce anything in a round.
    preds = {r["predicate"] for r in delta.select("predicate").distinct().collect()}
    for rnd in range(1, max_rounds + 1):
        derived = []
        if RDF_TYPE in preds:
            d_types = delta.where(F.col("predicate") == RDF_TYPE)
            derived += [
                _derivations(
                    d_types.join(sup, F.col("object") == F.col("cls")).select(
                        "subject", "predicate", F.col("super_cls").alias("object"),
                        F.lit(NULL_TAG).alias("datatype"), F.lit(NULL_TAG).alias("lang"),
                        F.concat(F.lit("subclass "), F.col("cls"), F.lit(" "), F.col("super_cls")).alias("axiom"),
                        render_fact().alias("fact"),
                    ),
                    "subclass", F.array("fact", "axiom"),
                ),
                _derivations(
                    d_types.join(bases, F.col("object") == F.col("cls")).select(
                        "subject", "predicate", F.col("base").alias("object"),
                        F.lit(NULL_TAG).alias("datatype"), F.lit(NULL_TAG).alias("lang"),
                        render_fact().alias("fact"),
                    ),
                    "equivalent", F.array("fact"),
                ),
                _derivations(
                    d_types.join(conds.withColumnRenamed("predicate", "cpred"), F.col("object") == F.col("cls")).select(
                        "subject", F.col("cpred").alias("predicate"),
                        F.col("value").alias("object"), F.lit(NULL_TAG).alias("datatype"), F.lit(NULL_TAG).alias("lang"),
                        render_fact().alias("fact"),
                    ),
                    "equivalent", F.array("fact"),
                ),
            ]
        if preds & (cond_preds | {RDF_TYPE}):
            # Forward classification into defined classes, over all known facts.
            met = (
                known.join(conds.withColumnRenamed("value", "object"), ["predicate", "object"])
                .select("subject", "cls", "predicate", "object").distinct()
                .groupBy("subject", "cls").agg(F.count(F.lit(1)).alias("got"))
                .join(n_conds, "cls").where(F.col("got") == F.col("need"))
            )
            typed_base = known.where(F.col("predicate") == RDF_TYPE).join(
                bases.withColumnRenamed("base", "object"), "object"
            ).select("subject", "cls").distinct()
            derived.append(_derivations(
                met.join(typed_base, ["subject", "cls"]).select(
                    "subject", F.lit(RDF_TYPE).alias("predicate"), F.col("cls").alias("object"),
                    F.lit(NULL_TAG).alias("datatype"), F.lit(NULL_TAG).alias("lang"),
                    F.concat(F.lit("definition of "), F.col("cls")).alias("why"),
                ),
                "equivalent", F.array("why"),
            ))
        # sameAs: substitute the delta; when new sameAs facts join groups,
        # every known fact is substituted again under the new groups.
        regroup = pairs is None
        if not regroup and SAME_AS in preds:
            d_same = delta.where(F.col("predicate") == SAME_AS).select(
                F.col("subject").alias("x"), F.col("object").alias("y")
            )
            regroup = not d_same.join(pairs, ["x", "y"], "left_anti").isEmpty()
        if regroup:
            pairs = _same_as_pairs(_untagged(known))
            no_pairs = pairs.isEmpty()
        if not no_pairs:
            derived.append(_substitute(known if regroup else delta, pairs))
        # Rules: round one evaluates each body once over all facts; later
        # rounds give each atom whose predicate is in the delta a turn as
        # the delta side.
        for rule in rule_list:
            atoms = [a for a in rule.body if not is_call(a)]
            if rnd == 1:
                derived.append(_rule_heads(rule, _rule_bindings(rule, known, delta, -1, functions)))
                continue
            for pos, atom in enumerate(atoms):
                if atom.predicate in preds:
                    derived.append(_rule_heads(rule, _rule_bindings(rule, known, delta, pos, functions)))
        if not derived:
            closure = _flag_asserted(known, asserted)
            lineage = _empty_lineage(known) if not lineage_parts else _union_all(lineage_parts)
            return closure, lineage

        all_derived = derived[0]
        for d in derived[1:]:
            all_derived = all_derived.unionByName(d)
        first = all_derived.groupBy(*FACT_COLS).agg(F.min(F.struct("rule", "premises")).alias("why"))
        new = cut_lineage(first.join(known, list(FACT_COLS), "left_anti"))
        preds = {r["predicate"] for r in new.select("predicate").distinct().collect()}
        if not preds:
            closure = _flag_asserted(known, asserted)
            lineage = _empty_lineage(known) if not lineage_parts else _union_all(lineage_parts)
            return closure, lineage
        lineage_parts.append(new.select(*FACT_COLS, F.lit(rnd).alias("round"), "why.rule", "why.premises"))
        delta = new.select(*FACT_COLS)
        known = known.unionByName(delta)
        if rnd % CHECKPOINT_EVERY == 0:
            known = cut_lineage(known)
    raise RuntimeError(f"inference did not reach a fixpoint within {max_rounds} rounds")


def _flag_asserted(known: DataFrame, asserted: DataFrame) -> DataFrame:
    flagged = known.join(asserted.withColumn("asserted", F.lit(True)), list(FACT_COLS), "left")
    return _untagged(flagged.select(*FACT_COLS, F.coalesce("asserted", F.lit(False)).alias("asserted")))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _untagged(out)


def _empty_lineage(known: DataFrame) -> DataFrame:
    return _untagged(known.limit(0).select(
        *FACT_COLS, F.lit(0).alias("round"), F.lit("").alias("rule"), F.array().cast("array<string>").alias("premises")
    ))


# ---------------------------------------------------------------- closure queries

def instances_of(closure: DataFrame, classes: Sequence[str]) -> DataFrame:
    """(cls, individual, asserted) for members of the given classes."""
    return closure.where((F.col("predicate") == RDF_TYPE) & F.col("object").isin(list(classes))).select(
        F.col("object").alias("cls"), F.col("subject").alias("individual"), "asserted"
    ).groupBy("cls", "individual").agg(F.bool_or("asserted").alias("asserted"))


def property_values(closure: DataFrame, predicate: str) -> DataFrame:
    """(subject, object, datatype, lang, asserted) of one property."""
    return closure.where(F.col("predicate") == predicate).select("subject", "object", "datatype", "lang", "asserted")


def inverse_values(closure: DataFrame, predicate: str, objects: DataFrame) -> DataFrame:
    """(object, subject, asserted): who points at each of ``objects`` (column ``object``)."""
    links = closure.where(F.col("predicate") == predicate).join(objects.select("object").distinct(), "object", "left_semi")
    return links.groupBy("object", "subject").agg(F.bool_or("asserted").alias("asserted"))


def types_of(closure: DataFrame) -> DataFrame:
    """(subject, cls, asserted) for every class of every individual."""
    return closure.where(F.col("predicate") == RDF_TYPE).groupBy("subject", F.col("object").alias("cls")).agg(
        F.bool_or("asserted").alias("asserted")
    )


def describe_individuals(closure: DataFrame, cls: str) -> DataFrame:
    """All non-type facts of the members of ``cls``."""
    members = closure.where((F.col("predicate") == RDF_TYPE) & (F.col("object") == cls)).select("subject").distinct()
    return closure.where(F.col("predicate") != RDF_TYPE).join(members, "subject", "left_semi").select(*FACT_COLS, "asserted")


def entailed(closure: DataFrame, candidates: DataFrame) -> DataFrame:
    """(subject, predicate, object, entailed) for candidate statements."""
    hits = closure.select("subject", "predicate", "object").distinct().withColumn("hit", F.lit(True))
    return candidates.select("subject", "predicate", "object").distinct().join(
        hits, ["subject", "predicate", "object"], "left"
    ).select("subject", "predicate", "object", F.coalesce("hit", F.lit(False)).alias("entailed"))


def match_pattern(closure: DataFrame, pattern: Sequence[Atom]) -> DataFrame:
    """Distinct bindings of the variables in a pattern of linked facts, one column per variable.

    An atom ``Atom("kg:produces", ("?project", "?model"))`` matches the facts of
    its predicate; a name without ``?`` must be equal.  Each atom after the
    first shares a variable with an earlier one.
    """
    known = _tagged(closure)
    found = _rule_bindings(Rule(0, tuple(pattern), ()), known, known, -1, {})
    names = dict.fromkeys(a for atom in pattern for a in atom.args if is_variable(a))
    return found.select(*(F.col(_var_cols(n)[0]).alias(n[1:]) for n in names)).distinct()


def greatest_number(closure: DataFrame, predicate: str) -> DataFrame:
    """(subject, value): the greatest decimal number that each subject has under ``predicate``."""
    number = decimal_number(F.col("object"))
    return closure.where(F.col("predicate") == predicate).groupBy("subject").agg(F.max(number).alias("value"))


def declare_entities(facts: DataFrame, class_axioms: DataFrame) -> DataFrame:
    """(name, kind, classes) of everything that the facts and class axioms mention.

    Kinds are ``class``, ``individual``, ``object_property`` and
    ``data_property``; a name may have several.  ``classes`` lists an
    individual's stated classes in order and is null for other kinds.
    """
    def entry(kind: str, name: Column, wanted: Column, cls: Column | None = None) -> Column:
        cls = F.lit(None).cast("string") if cls is None else cls
        return F.struct(F.when(wanted, name).alias("name"), F.lit(kind).alias("kind"), cls.alias("cls"))

    always = F.lit(True)
    is_type = F.col("predicate") == RDF_TYPE
    own = ~F.col("predicate").rlike("^(rdf|rdfs|owl):")
    link = F.col("datatype").isNull()
    from_facts = F.array(
        entry("class", F.col("object"), is_type),
        entry("individual", F.col("subject"), always, F.when(is_type, F.col("object"))),
        entry("individual", F.col("object"), link & ~is_type),
        entry("object_property", F.col("predicate"), own & link),
        entry("data_property", F.col("predicate"), own & ~link),
    )
    from_axioms = F.array(
        entry("class", F.col("cls"), always), entry("class", F.col("super_cls"), always),
        entry("individual", F.col("value"), always), entry("object_property", F.col("predicate"), own),
    )
    entries = facts.select(F.explode(from_facts).alias("e")).unionByName(class_axioms.select(F.explode(from_axioms).alias("e")))
    classes = F.when(F.col("kind") == "individual", F.array_sort(F.collect_set("cls")))
    return entries.select("e.*").where(F.col("name").isNotNull()).groupBy("name", "kind").agg(classes.alias("classes"))


def localized_labels(facts: DataFrame, langs: Sequence[str], predicate: str = RDFS_LABEL) -> DataFrame:
    """(subject, label, lang_used): the label in the first preferred language, else untagged.

    Each label gets a priority (its language's place in ``langs``, untagged
    last, other languages none); the smallest (priority, label) wins.
    """
    prefs = F.array(*[F.lit(x.lower()) for x in langs])
    low = F.lower("lang")
    prio = F.when(F.col("lang").isNull(), F.lit(len(langs) + 1)).otherwise(
        F.when(F.array_position(prefs, low) > 0, F.array_position(prefs, low))
    )
    used = F.when(F.col("lang").isNotNull(), low)
    labels = facts.where(F.col("predicate") == predicate).select(
        "subject", F.col("object").alias("label"), prio.alias("prio"), used.alias("lang_used")
    )
    best = labels.groupBy("subject").agg(
        F.min(F.when(F.col("prio").isNotNull(), F.struct("prio", "label", "lang_used"))).alias("b")
    )
    return best.select("subject", F.col("b.label").alias("label"), F.col("b.lang_used").alias("lang_used"))


def list_rules(rules: DataFrame) -> DataFrame:
    """(rule_id, text): ``p(a, b) ^ q(b, c) -> r(a, c)``."""
    def side(col):
        return F.array_join(
            F.transform(col, lambda a: F.concat(a["predicate"], F.lit("("), F.array_join(a["args"], ", "), F.lit(")"))),
            " ^ ",
        )

    return rules.select("rule_id", F.concat(side(F.col("body")), F.lit(" -> "), side(F.col("head"))).alias("text"))


def iri_parts(facts: DataFrame, separator: str = ":") -> DataFrame:
    """(name, prefix, local) split at the first separator; names without one give no row."""
    names = facts.select(F.col("subject").alias("name")).unionByName(
        facts.where(F.col("datatype").isNull()).select(F.col("object").alias("name"))
    ).distinct()
    pos = F.instr("name", separator)
    return names.where(pos > 0).select(
        "name", F.substring("name", F.lit(1), pos - 1).alias("prefix"),
        F.expr(f"substring(name, instr(name, '{separator}') + {len(separator)})").alias("local"),
    )


def person_ages(facts: DataFrame, as_of: int, predicate: str = "kg:hasBirthYear") -> DataFrame:
    """(subject, birth_year, age) from integer birth years; others skipped."""
    y = F.trim("object")
    parsed = F.when(y.rlike(INTEGER_PATTERN), y).try_cast("int")
    return (
        facts.where(F.col("predicate") == predicate)
        .select("subject", parsed.alias("birth_year")).where(F.col("birth_year").isNotNull()).distinct()
        .select("subject", "birth_year", (F.lit(as_of) - F.col("birth_year")).cast("int").alias("age"))
    )


def expand_name(name: Column, prefixes: dict[str, str], base: str) -> Column:
    """Full IRI of a prefixed name; a bare name is placed under ``base``."""
    out = F.concat(F.lit(base), name)
    for p, ns in prefixes.items():
        out = F.when(name.startswith(p + ":"), F.concat(F.lit(ns), F.substr(name, F.lit(len(p) + 2)))).otherwise(out)
    return out


def build_ontology(
    kg: DataFrame, class_axioms: DataFrame, prefixes: dict[str, str] | None = None,
    base: str = "http://lexigraph.example.org/kg#",
) -> DataFrame:
    """(kind, subject, predicate, object, comment) statements of an ontology, as a set.

    From knowledge-graph rows (subject, predicate, object): individuals,
    object properties and object assertions; from the class axioms: classes
    and annotated subclass axioms.  Every name is expanded to a full IRI.
    """
    prefixes = prefixes or DEFAULT_PREFIXES

    def iri(c):
        return expand_name(F.col(c), prefixes, base)

    none = F.lit(None).cast("string")
    inds = kg.select(F.explode(F.array("subject", "object")).alias("n")).select(
        F.lit("individual").alias("kind"), iri("n").alias("subject"), none.alias("predicate"), none.alias("object"),
        none.alias("comment"),
    )
    props = kg.select(
        F.lit("object_property").alias("kind"), iri("predicate").alias("subject"), none.alias("predicate"),
        none.alias("object"), none.alias("comment"),
    )
    asserts = kg.select(
        F.lit("object_assertion").alias("kind"), iri("subject").alias("subject"), iri("predicate").alias("predicate"),
        iri("object").alias("object"), none.alias("comment"),
    )
    sub = class_axioms.where(F.col("kind") == "subclass")
    classes = sub.select(F.explode(F.array("cls", "super_cls")).alias("n")).select(
        F.lit("class").alias("kind"), iri("n").alias("subject"), none.alias("predicate"), none.alias("object"),
        none.alias("comment"),
    )
    axioms = sub.select(
        F.lit("subclass").alias("kind"), iri("cls").alias("subject"),
        F.lit(prefixes.get("rdfs", "") + "subClassOf").alias("predicate"), iri("super_cls").alias("object"),
        F.when(F.col("comment") != "", F.col("comment")).alias("comment"),
    )
    return inds.unionByName(props).unionByName(asserts).unionByName(classes).unionByName(axioms).distinct()
