"""Repairing the order of turns in damaged conversations with the fewest edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import written

# A row of a conversation as one sign: the initial of its role (o: another one), a capital if
# its text breaks off, or GONE if it must be deleted.
GONE = "x"
# Signs of grammar rules follow this one. Rules found in a round, and in all.
FIRST_RULE = 0xE000
RULES_PER_ROUND = 64
MAX_RULES = 512

# What the repaired turns end with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# From which states a turn of each role may follow, and the state after it.
_FOLLOWS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Edits in order, as a rope: a text, or two ropes after each other.
Rope = str | tuple["Rope", "Rope"]
# The cheapest edits that lead from one state to another, where there are any.
Transfer = dict[tuple[int, int], tuple[int, Rope]]


def audit_text(rope: Rope) -> str:
    """The edits of a rope as one text."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[::-1]
    return "".join(parts)


def _cheapest(ways: Iterator[tuple[tuple[int, int], int, Rope]]) -> Transfer:
    """The cheapest way between each pair of states; of equal ones that whose edits sort first."""
    best: Transfer = {}
    for states, cost, audit in ways:
        known = best.get(states)
        if known is None or cost < known[0] or cost == known[0] and audit_text(audit) < audit_text(known[1]):
            best[states] = cost, audit
    return best


def times(first: Transfer, second: Transfer) -> Transfer:
    """Min-plus product: what ``first`` and then ``second`` cost at least.

    Edits of equal cost over the same rows never begin with one another, as each ends with the
    edit of a row. So the first of the joined texts consists of first texts.
    """
    return _cheapest(((i, k), c + d, (a, b)) for (i, j), (c, a) in first.items() for (m, k), (d, b) in second.items() if j == m)


def _inserts() -> Transfer:
    """Turns without text put in between: none, one or two, since a third leads nowhere new."""
    none = {(i, i): (0, "") for i in range(4)}
    one = {(i, after): (INSERT, "I") for role in "ua" for befores, after in [_FOLLOWS[role]] for i in befores}
    return _cheapest((states, *way) for matrix in (none, one, times(one, one)) for states, way in matrix.items())


def _row(sign: str) -> Transfer:
    """One row kept, with another role or deleted, after any inserted turns."""
    edits = [((i, i), DELETE, "D") for i in range(4)]
    if sign != GONE:
        broken = TRUNCATED * sign.isupper()
        for role, (befores, after) in _FOLLOWS.items():
            if role == sign.lower():
                edits += [((i, after), broken, "K") for i in befores]
            elif role != "s":
                edits += [((i, after), REROLE + broken, "R") for i in befores]
    return times(_inserts(), _cheapest(iter(edits)))


class Repairs(dict):
    """Cost and edits of each sequence of signs, found once for each sequence.

    Every grammar rule has the transfer matrix of the signs that it stands for, made from those
    of its two parts, so conversations share the work on what they have in common.
    """

    def __init__(self, rules: list[str]) -> None:
        super().__init__()
        self.rules = {pair: chr(FIRST_RULE + i) for i, pair in enumerate(rules)}
        self.matrices = {sign: _row(sign) for sign in GONE + "suaoSUAO"}
        for pair, sign in self.rules.items():
            self.matrices[sign] = times(*map(self.matrices.__getitem__, pair))

    def __missing__(self, signs: str) -> tuple[int, str]:
        short = signs
        for pair, sign in self.rules.items():
            short = short.replace(pair, sign)
        matrices = [self.matrices[sign] for sign in short] or [{(START, START): (0, "")}]
        while len(matrices) > 1:  # neighbours first, so that ropes stay shallow
            matrices = [reduce(times, matrices[i:i + 2]) for i in range(0, len(matrices), 2)]
        ends = times(matrices[0], _inserts())
        cost, audit = min((ends[START, end][0], audit_text(ends[START, end][1])) for end in (START, ASSISTANT) if (START, end) in ends)
        if len(self) >= 100_000:
            self.clear()
        self[signs] = cost, audit
        return cost, audit


def learn_rules(signs: DataFrame) -> list[str]:
    """Pairs of signs that get a rule each, by how often they stand together in all rows of ``signs``.

    As in Re-Pair, pairs are replaced by new signs that can form pairs again. Many pairs are
    replaced in a round. It ends when no pair occurs twice or there are MAX_RULES; results do
    not depend on the rules, only the time does.
    """
    kinds = written(signs.groupBy("signs").agg(F.count("*").alias("n")), "sign-kinds")
    rules: list[str] = []
    while len(rules) < MAX_RULES:
        pairs = kinds.where(F.length("signs") > 1).select("n", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("signs") - 1), lambda i: F.substr("signs", i, F.lit(2)))).alias("pair"))
        found = (pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
                 .orderBy(F.desc("n"), "pair").limit(RULES_PER_ROUND).collect())
        if not found:
            break
        shorter = F.col("signs")
        for pair, _ in found:
            shorter = F.replace(shorter, F.lit(pair), F.lit(chr(FIRST_RULE + len(rules))))
            rules.append(pair)
        kinds = written(kinds.withColumn("signs", shorter), "sign-kinds")
    return rules


def _edited(signs: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each repaired turn the row it comes from and its new role, if it has one."""
    rows, roles, at, last = [], [], 0, START
    for edit in audit:
        if edit != "D":
            kept = signs[at].lower() if edit == "K" else "a" if last == USER else "u"
            last = _FOLLOWS[kept][1]
            rows.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else "assistant" if kept == "a" else "user")
        at += edit != "I"
    return rows, roles


def _count(fault: str) -> Column:
    return F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Bring each conversation to a system turn or none, then user and assistant in turn.

    Rows are taken by turn (nulls first), then role and text. The first fault of a row counts:
    ``blank`` (no text but white space), ``duplicate`` (role and text stood earlier in the
    conversation) or ``truncated`` (the last character but white space is none of ``.!?``). Keeping
    a row costs nothing, another role 3, deleting a row 4, an inserted turn without text 3, and
    a truncated row that stays 3. Blank and duplicate rows are always deleted.

    Returns for each conversation ``gaps`` (turn numbers missing between the lowest and the
    highest), the rows by fault, ``illegal`` (neighbouring rows whose roles may not follow each
    other), ``cost``, ``audit`` (K, R, D or I for each edit; of equally cheap ones the first in
    the alphabet) and ``repaired``, the turns with role and text. Null roles and texts count as one
    space. Rows with a null id form one conversation. Other columns are left out.

    A conversation is gathered into one row, as one training text; sequences of roles and
    faults, not texts, go to Python.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ends = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)  # the last character but white space
    fault = (F.when(ends == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~ends.isin(".", "!", "?"), "truncated").otherwise(""))
    # Equal rows of a conversation meet where the conversation is gathered, so texts move once.
    found = rows.repartition("conv_id").withColumn("nth", F.row_number().over(equal)).withColumn("fault", fault)
    gathered = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("placed"), "turn", "role", "text", "nth", "fault"))).alias("turns"))
    initial = lambda t: F.substring(t["role"], 1, 1)
    sign = lambda t: F.when(t["fault"].isin("blank", "duplicate"), GONE).otherwise(
        F.when(initial(t).isin("s", "u", "a"), initial(t)).otherwise("o"))
    signs = F.array_join(F.transform("turns", lambda t: F.when(t["fault"] == "truncated", F.upper(sign(t))).otherwise(sign(t))), "")
    talks = written(gathered.withColumn("signs", signs), "conversations")
    rules = learn_rules(talks.select("signs"))

    @F.pandas_udf("cost long, audit string, rows array<int>, roles array<string>")
    def repair(signs: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repairs = Repairs(rules)
        for batch in signs:
            yield pd.DataFrame([(*repairs[s], *_edited(s, repairs[s][1])) for s in batch], columns=["cost", "audit", "rows", "roles"])

    numbers = F.array_compact(F.transform("turns", lambda t: t["turn"]))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    next_to = F.zip_with(F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")),
                         lambda a, b: F.concat(initial(a), initial(b)))
    turn_of = lambda row, new_role: F.struct(
        F.coalesce(new_role, F.get("turns", row)["role"]).alias("role"), F.coalesce(F.get("turns", row)["text"], F.lit("")).alias("text"))
    return talks.withColumn("edits", repair("signs")).select(
        F.col("conv_id").alias(conv_id), gaps.cast("long").alias("gaps"),
        *[_count(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(next_to, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "edits.cost", "edits.audit", F.zip_with("edits.rows", "edits.roles", turn_of).alias("repaired"))
