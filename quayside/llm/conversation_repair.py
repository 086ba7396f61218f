"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system message followed by pairs of user and assistant
messages. Each message may be kept, given another role or deleted, and empty user or assistant
messages may be inserted. The edits form a lattice of (messages read, role written last), and the cheapest way through
is found by Dijkstra's search from both ends at once. When the two searches meet, all crossings of
the least cost are finished, and of these the one with the least audit (the edits' initials) wins.

Long conversations are cut into pieces. Each piece is solved for every role that may come before and
after it, and these few results are then chained, so no task holds a whole conversation.

Defined results: NULL roles and texts count as one space and NULL turns come first; messages of one turn are
ordered by role and text; rows that repeat a message are duplicates; a blank message can only be
deleted, and so can one whose role and text came earlier; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.llm.storage import numbered, stored

PIECE = 512
KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COST = {KEEP: 0, DELETE: 3, INSERT: 2, REROLE: 2}
TRUNCATED_COST = 1
# Role written last: none yet, system, user, assistant. NEXT is the role that an edit can write after it.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (NONE, ASSISTANT)
ROLE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = ("su", "ua", "au")
NOTHING = "[^\\x20\\x09-\\x0D]"

Node = tuple[int, int]


def _kept(last: int, initial: str) -> int | None:
    """The role written last once a message with that initial is kept, or None if it can't follow."""
    role = ROLE.get(initial)
    return role if role == NEXT[last] or (role == SYSTEM and last == NONE) else None


class Lattice:
    """Edits of one piece. ``roles`` holds the messages' initials, ``faults`` b, d, t or - for each.

    Messages are inserted before others; after the last one only where the conversation ends.
    """

    def __init__(self, roles: str, faults: str, at_end: bool):
        self.size, self.at_end = len(roles), at_end
        self.after: dict[Node, list[tuple[int, str, Node]]] = {}
        self.before: dict[Node, list[tuple[int, str, Node]]] = {}
        for place in range(self.size + 1):
            for last in range(4):
                if place < self.size or at_end:
                    self._add((place, last), INSERT, (place, NEXT[last]))
                if place == self.size:
                    continue
                self._add((place, last), DELETE, (place + 1, last))
                if faults[place] in "bd":
                    continue
                more = TRUNCATED_COST if faults[place] == "t" else 0
                self._add((place, last), REROLE, (place + 1, NEXT[last]), more)
                if (kept := _kept(last, roles[place])) is not None:
                    self._add((place, last), KEEP, (place + 1, kept), more)

    def _add(self, start: Node, edit: str, end: Node, more: int = 0) -> None:
        self.after.setdefault(start, []).append((COST[edit] + more, edit, end))
        self.before.setdefault(end, []).append((COST[edit] + more, edit, start))

    def cheapest(self, enter: int, leaves: Sequence[int]) -> tuple[int, str] | None:
        """Least cost and then least audit from the role ``enter`` to one of ``leaves``."""
        # Edits without cost read a message, so nodes of equal cost are settled in reading order.
        found = ({(0, enter): (0, "")}, {(self.size, leave): (0, "") for leave in leaves})
        heaps = tuple([(0, place if side == 0 else -place, last) for place, last in found[side]] for side in (0, 1))
        settled: tuple[set, set] = (set(), set())
        edges = (self.after, self.before)
        best = 0 if (0, enter) in found[1] else None
        while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
            side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
            cost, place, last = heapq.heappop(heaps[side])
            node = (abs(place), last)
            if node in settled[side]:
                continue
            settled[side].add(node)
            audit = found[side][node][1]
            for more, edit, other in edges[side].get(node, []):
                label = (cost + more, audit + edit if side == 0 else edit + audit)
                if other not in found[side] or label < found[side][other]:
                    found[side][other] = label
                    heapq.heappush(heaps[side], (label[0], other[0] if side == 0 else -other[0], other[1]))
                if other in found[1 - side]:
                    total = found[0][other][0] + found[1][other][0]
                    best = total if best is None else min(best, total)
        if best is None:
            return None
        crossings = (node for node in found[0] if node in found[1])
        return min((found[0][n][0] + found[1][n][0], found[0][n][1] + found[1][n][1]) for n in crossings)


@lru_cache(maxsize=20_000)
def routes(roles: str, faults: str, at_start: bool, at_end: bool) -> list[tuple[int, int, int, str]]:
    """(enter, leave, cost, audit) of a piece, for each role before it and after it. At an end, leave is NONE."""
    lattice = Lattice(roles, faults, at_end)
    found = []
    for enter in [NONE] if at_start else range(4):
        for leave in [NONE] if at_end else range(4):
            if way := lattice.cheapest(enter, ENDS if at_end else [leave]):
                found.append((enter, leave, *way))
    return found


def chain(pieces: Sequence[Sequence[tuple[int, int, int, int]]]) -> tuple[int, list[tuple[int, int]]]:
    """Cost, and (enter, leave) of each piece, of the cheapest way through all pieces, ties to the least audit.

    A piece is a list of (enter, leave, cost, rank of the audit in the piece). Two audits of a piece are equal
    or differ before either ends, as each ends with its last message. So ranks order whole audits too.
    """
    ahead = {NONE: (0, 0)}  # role before the rest: (cost of the rest, rank of its audit)
    steps: list[dict[int, int]] = []
    for piece in reversed(pieces):
        ways: dict[int, tuple[int, int, int, int]] = {}
        for enter, leave, cost, rank in piece:
            if leave in ahead:
                way = (cost + ahead[leave][0], rank, ahead[leave][1], leave)
                ways[enter] = min(ways.get(enter, way), way)
        order = {audit: place for place, audit in enumerate(sorted({way[1:3] for way in ways.values()}))}
        ahead = {enter: (way[0], order[way[1:3]]) for enter, way in ways.items()}
        steps.append({enter: way[3] for enter, way in ways.items()})
    path, last = [], NONE
    for step in reversed(steps):
        path.append((last, step[last]))
        last = step[last]
    return ahead[NONE][0], path


def written(audit: str, enter: int, roles: str) -> list[str]:
    """What stands for each message: letters u and a for empty messages, U and A for a new role, = for a kept one."""
    out, row, last = [""] * len(roles), 0, enter
    for edit in audit:
        if edit in (INSERT, REROLE):
            last = NEXT[last]
            letter = "ua"[last == ASSISTANT]
            out[min(row, len(roles) - 1)] += letter if edit == INSERT else letter.upper()
        elif edit == KEEP:
            last = ROLE[roles[row]]
            out[row] += "="
        row += edit != INSERT
    return out


def judged(messages: DataFrame) -> DataFrame:
    """Store the messages in order: conv_id, turn, role, text, place (in the order of all) and fault."""
    space = F.lit(" ")
    rows = messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = numbered(rows, ["conv_id", F.asc_nulls_first("turn"), "role", "text"], "place")
    said = F.sha2(F.concat_ws("\n", F.char_length("role"), "role", "text"), 256).alias("said")
    first = rows.groupBy("conv_id", said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    ending = F.regexp_extract("text", f"({NOTHING})[\\x20\\x09-\\x0D]*\\z", 1)
    fault = (
        F.when(ending == "", "b").when(F.col("is_first").isNull(), "d").when(~ending.isin(".", "!", "?"), "t").otherwise("-")
    )
    return stored(rows.join(first, "place", "left").select(*rows.columns, fault.alias("fault")), "judged-messages")


def _piece_routes(rows: DataFrame) -> DataFrame:
    """Store each piece's conv_id, piece, start (place), initials (roles) and ways through it (route)."""
    ends = rows.groupBy("conv_id").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    code = F.struct("place", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("role"), "fault")
    piece = F.floor(F.col("place") / PIECE)
    listed = rows.groupBy("conv_id", piece.alias("piece")).agg(F.sort_array(F.collect_list(code)).alias("m"))

    @pandas_udf("array<struct<enter:int,leave:int,cost:long,rank:int,audit:string>>")
    def solved(roles: pd.Series, faults: pd.Series, at_start: pd.Series, at_end: pd.Series) -> pd.Series:
        out = []
        for piece in zip(roles, faults, at_start, at_end):
            found = routes(*piece)
            rank = {audit: place for place, audit in enumerate(sorted({way[3] for way in found}))}
            out.append([(enter, leave, cost, rank[audit], audit) for enter, leave, cost, audit in found])
        return pd.Series(out, dtype=object)

    def joined(field: str):
        # An empty role counts as one space, so that each message has one letter.
        return F.array_join(F.transform("m", lambda x: F.when(x[field] == "", " ").otherwise(x[field])), "")

    start, end = F.col("m")[0]["place"], F.element_at("m", -1)["place"]
    pieces = listed.join(ends, "conv_id").select(
        "conv_id", "piece", start.alias("start"), joined("role").alias("roles"), joined("fault").alias("faults"),
        (start == F.col("low")).alias("at_start"), (end == F.col("high")).alias("at_end"),
    )
    return stored(pieces.withColumn("route", solved("roles", "faults", "at_start", "at_end")), "pieces")


def _chained(pieces: DataFrame) -> DataFrame:
    """Each conversation's cost, illegal role changes and steps (piece, enter, leave)."""
    way = F.transform("route", lambda r: F.struct(r["enter"], r["leave"], r["cost"], r["rank"]))
    inside = F.struct("piece", F.col("roles").substr(1, 1).alias("first"), F.col("roles").substr(-1, 1).alias("last"), way.alias("ways"))

    @pandas_udf("struct<cost:long,illegal:long,steps:array<struct<piece:long,enter:int,leave:int>>>")
    def through(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for pieces in conversations:
            cost, path = chain([[tuple(way.values()) for way in piece["ways"]] for piece in pieces])
            borders = (a["last"] + b["first"] for a, b in zip(pieces, pieces[1:]))
            illegal = sum(border not in LEGAL for border in borders)
            rows.append((cost, illegal, [(int(piece["piece"]), *step) for piece, step in zip(pieces, path)]))
        return pd.DataFrame(rows, columns=["cost", "illegal", "steps"])

    pair = F.transform(F.sequence(F.lit(1), F.length("roles") - 1), lambda at: F.substring("roles", at, F.lit(2)))
    within = F.when(F.length("roles") > 1, F.size(F.filter(pair, lambda x: ~x.isin(*LEGAL)))).otherwise(0)
    found = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(inside)).alias("pieces"), F.sum(within).alias("within"))
    found = found.select("conv_id", "within", through("pieces").alias("c"))
    return stored(
        found.select("conv_id", "c.cost", (F.col("c.illegal") + F.col("within")).alias("illegal"), "c.steps"), "chained"
    )


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report and the repaired messages of conversations (conv_id, turn, role, text).

    The report has one row for each conversation: gaps in its turn numbers, messages that are blank, duplicate or
    truncated (each by its first fault), illegal role changes, and the cost and audit of the repair. The repaired
    messages have the columns conv_id, position (which orders them), role and text.
    """
    rows = judged(messages)
    pieces = _piece_routes(rows)
    chained = _chained(pieces)
    taken = chained.select("conv_id", F.explode("steps").alias("s")).select("conv_id", "s.*")
    ways = pieces.select("conv_id", "piece", "start", "roles", F.explode("route").alias("r")).select(
        "conv_id", "piece", "start", "roles", "r.enter", "r.leave", "r.audit"
    )
    edits = stored(ways.join(taken, ["conv_id", "piece", "enter", "leave"]), "edits")
    audits = edits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "audit"))).alias("a"))
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    report = (
        faults.join(chained.drop("steps"), "conv_id")
        .join(audits, "conv_id")
        .select(*faults.columns, "illegal", "cost", F.array_join(F.col("a.audit"), "").alias("audit"))
    )

    @pandas_udf("array<string>")
    def letters(audit: pd.Series, enter: pd.Series, roles: pd.Series) -> pd.Series:
        return pd.Series([written(*piece) for piece in zip(audit, enter, roles)], dtype=object)

    out = edits.select("start", F.posexplode(letters("audit", "enter", "roles")).alias("at", "letters")).where("letters <> ''")
    out = out.select((F.col("start") + F.col("at")).alias("place"), F.posexplode(F.split("letters", "")).alias("nth", "letter"))
    letter = F.col("letter")
    role = F.when(letter == "=", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant")
    text = F.when(letter.isin("u", "a"), "").otherwise(F.col("text"))
    repaired = rows.join(out.where("letter <> ''"), "place").select(
        "conv_id", F.struct("place", "nth").alias("position"), role.alias("role"), text.alias("text")
    )
    return report, repaired
