"""Repair of conversations at the least cost.

Turns are ordered over the whole cluster and checked for faults. A conversation
may hold one system turn at its start, then a user and an assistant in turn. For
every place and role before it, a pass from the end finds the least cost of
getting the rest right; edits that keep to it are the optimal arcs of a graph.
Of all cheapest ways to repair a conversation, the one with the least audit (the
edits' letters in a row) counts. Arcs are ranked by the audits that begin with
them: first by one letter, then by two, four and so on, each time from the ranks
of the arc and of the one that many letters on. The pointers to those arcs then
lead through the whole path in as few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches, saved

PIECE_TURNS = 4096
STEP_TURNS = 1 << 16

EDITS = "DIKR"  # delete, insert, keep, give another role; in ASCII order
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
ROLES = "sua-"  # initials of system, user and assistant; any other role
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])  # the role due after each state
_ENDING = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])  # what a conversation that ends there still costs
_NEVER = 1 << 40
_END = 3 * len(ROLES)  # stands behind the last turn


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and following state for each kind of turn (3 * role + 0 sound, 1 truncated, 2 to be deleted), state and edit."""
    cost = np.full((_END + 1, 4, 4), _NEVER)
    state = np.zeros((_END + 1, 4, 4), np.int64)
    delete, insert, keep, role = range(4)
    for before in range(4):
        cost[:, before, insert], state[:, before, insert] = INSERT_COST, _NEXT[before]
        for kind in range(_END):
            initial, fault = divmod(kind, 3)
            cost[kind, before, delete], state[kind, before, delete] = DELETE_COST, before
            if fault == 2:
                continue
            extra = TRUNCATED_COST * fault
            cost[kind, before, role], state[kind, before, role] = ROLE_COST + extra, _NEXT[before]
            if initial + 1 == _NEXT[before] or (initial == 0 and before == _START):
                cost[kind, before, keep], state[kind, before, keep] = extra, initial + 1
    return cost, state


_COST, _STATE = _edit_tables()
_BY_TURN = [0, 2, 3]  # edits that go on to the next turn


def costs_to_go(kinds: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Least cost of repairing the rest of a conversation, for each turn and
    state before it. ``kinds`` has the turns of all conversations, each followed
    by _END; conversation i begins at ``first[i]`` and has ``sizes[i]`` turns."""
    cost = np.empty((len(kinds), 4), np.int64)
    cost[first + sizes] = _ENDING
    by_size = np.argsort(-sizes, kind="stable")
    begins, longest_first = first[by_size], -sizes[by_size]
    for turn in range(int(sizes.max(initial=0)) - 1, -1, -1):
        at = begins[: np.searchsorted(longest_first, -turn, "left")] + turn
        kind = kinds[at]
        ahead = cost[at + 1][np.arange(len(at))[:, None, None], _STATE[kind][:, :, _BY_TURN]]
        least = (_COST[kind][:, :, _BY_TURN] + ahead).min(axis=2)
        after_insert = np.minimum(least, least[:, _NEXT] + INSERT_COST)
        cost[at] = np.minimum(least, after_insert[:, _NEXT] + INSERT_COST)
    return cost


def least_paths(kinds: np.ndarray, cost: np.ndarray, begin: int, end: int, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The edits of the cheapest path with the least audit from each start, as
    far as turn ``end``.

    A node is 4 * turn + state. Returns, for every edit in order, the number of
    its start, its node and its letter's index, and the node where each path ends.
    """
    kind = kinds[begin:end]
    nodes = 4 * np.arange(begin, end)[:, None] + np.arange(4)
    onward = np.array([4, 0, 4, 4])
    target = nodes[:, :, None] // 4 * 4 + onward + _STATE[kind]
    known = np.append(cost.ravel(), np.full(4, _NEVER))
    optimal = _COST[kind] + known[np.minimum(target, len(known) - 1)] == cost[begin:end, :, None]
    row, state, letter = np.nonzero(optimal)  # by node, then by letter
    node, target = nodes[row, state], target[row, state, letter]

    stop = len(node)
    first_arc = np.full(4 * (end - begin) + 1, stop)
    # The arcs out of one node have different letters, so its least arc is known at once.
    first_arc[node[::-1] - 4 * begin] = np.arange(stop)[::-1]
    leaves = target >= 4 * end
    jump = np.append(first_arc[np.where(leaves, -1, target - 4 * begin)], stop)
    rank, jumps = np.append(letter + 1, 0), [jump]
    while (jumps[-1] != stop).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    ranked = np.lexsort((rank[:-1], node))
    best = np.full(4 * (end - begin), stop)
    best[node[ranked[::-1]] - 4 * begin] = ranked[::-1]

    path, place, arc = np.arange(len(starts)), np.zeros(len(starts), np.int64), best[starts - 4 * begin]
    for power in range(len(jumps) - 1, -1, -1):
        path, place, arc = np.tile(path, 2), np.append(place, place + (1 << power)), np.append(arc, jumps[power][arc])
        path, place, arc = path[arc != stop], place[arc != stop], arc[arc != stop]
    order = np.lexsort((place, path))
    path, arc = path[order], arc[order]
    ends = starts.copy()
    ends[path] = target[arc]  # the last edit of a path is written last
    return path, node[arc], letter[arc], ends


def cheapest_edits(kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(conversation, node, letter's index) of every edit, in order; the turns
    of a conversation longer than STEP_TURNS are walked through in steps."""
    first = np.cumsum(sizes + 1) - sizes - 1
    cost = costs_to_go(kinds, first, sizes)
    if len(sizes) > 1 or len(kinds) <= STEP_TURNS:
        return least_paths(kinds, cost, 0, len(kinds), 4 * first)[:3]
    at, parts = np.zeros(1, np.int64), []
    for begin in range(0, len(kinds), STEP_TURNS):
        *found, at = least_paths(kinds, cost, begin, min(begin + STEP_TURNS, len(kinds)), at)
        parts.append(found)
    return tuple(map(np.concatenate, zip(*parts)))


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of conversations with at most STEP_TURNS turns together, or of a single longer one."""
    ends, at = np.cumsum(sizes + 1), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + STEP_TURNS, "right")))
        yield at, to
        at = to


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column("pieces")
        every = pieces.flatten()
        kinds = every.field("letters")
        bounds = np.asarray(pieces.offsets) - pieces.offsets[0].as_py()
        lengths = np.append(0, np.cumsum(pc.binary_length(kinds)))
        sizes = np.diff(lengths[bounds])
        for a, b in _groups(sizes):
            own = slice(bounds[a], bounds[b])
            code = np.frombuffer("".join(kinds[own].to_pylist()).encode(), np.uint8) - ord("A")
            code = np.insert(code.astype(np.int64), np.cumsum(sizes[a:b]), _END)
            n = np.diff(lengths[bounds[a] : bounds[b] + 1])
            at = np.repeat(np.asarray(every.field("first"))[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            at = np.insert(at, np.cumsum(sizes[a:b]), -1)
            conversation, node, letter = cheapest_edits(code, sizes[a:b])
            turn, state = node // 4, node % 4
            inserted = letter == EDITS.index("I")
            given = np.where(inserted | (letter == EDITS.index("R")), _NEXT[state], 0)
            begins = np.searchsorted(conversation, np.arange(b - a))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id").take(pa.array(a + conversation)),
                    pa.array(np.arange(len(node)) - begins[conversation]),
                    pa.array(list(EDITS)).take(pa.array(letter)),
                    pa.array(_COST[code[turn], state, letter]),
                    pa.array(at[turn], mask=inserted),
                    pa.array([None, None, "user", "assistant"]).take(pa.array(given)),
                ],
                ["conv_id", "position", "edit", "cost", "at", "new_role"],
            )


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with ``at``, a number that grows in their order (a saved table).

    Turns are ordered by number, null first, then by role and by a hash of the
    text. A null role or text counts as one space. Turns without a conversation
    id are left out, other columns ignored.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    order = ["conv_id", "turn", "role", "tie"]
    known = known.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(known.withColumn("at", F.monotonically_increasing_id()).drop("tie"))


def turn_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, at, initial, fault) of every turn of :func:`ordered_turns`, saved.

    ``fault`` is the first that applies, else null: BLANK without a visible
    character, DUPLICATE where an earlier turn of the conversation has the same
    role and text, TRUNCATED where the text doesn't end a sentence.
    """
    key = ["conv_id", F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role", F.lit(1)).alias("g")]
    repeated = ordered.groupBy(*key).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    visible = r"[^\x20\x09-\x0D]"
    fault = (
        F.when(~F.col("text").rlike(visible), BLANK)
        .when(earlier, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES[:3]), initial).otherwise(F.lit(ROLES[3]))
    narrow = ordered.select(*key, "turn", "at", "role", "text").join(repeated, ["conv_id", "h", "g"], "left")
    return saved(narrow.select("conv_id", "turn", "at", initial.alias("initial"), fault.alias("fault")))


def _pieces(rows: DataFrame, order: str, letter: Column) -> DataFrame:
    """(conv_id, pieces): a letter for each row of a conversation in the order
    of a column, as an array of (first value of the order, letters). No group
    holds more than PIECE_TURNS rows, and the result one letter for each."""
    letters = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), letter.alias("letter"))))
    piece = rows.groupBy("conv_id", F.floor(F.col(order) / PIECE_TURNS).alias("piece")).agg(letters.alias("t"))
    found = F.struct(F.col("t")[0]["at"].alias("first"), F.array_join("t.letter", "").alias("letters"))
    return piece.groupBy("conv_id").agg(F.array_sort(F.collect_list(found)).alias("pieces"))


def _kind() -> Column:
    """The letter that stands for a turn's role and fault."""
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == TRUNCATED, 1).otherwise(2)
    return F.char(F.lit(ord("A")) + 3 * (F.instr(F.lit(ROLES), F.col("initial")) - 1) + fault)


def repaired_turns(ordered: DataFrame, faults: DataFrame) -> DataFrame:
    """The edits that repair each conversation: conv_id, position, edit, cost, turn, role, text.

    The conversation without the deleted turns (edit ``D``) begins with at most
    one system turn and goes on with pairs of a user and an assistant turn. Kept
    turns (``K``) stay as they are, ``R`` gives a turn another role, ``I``
    inserts an empty one with a null ``turn``. Blank and repeated turns are
    always deleted. The edits cost as little as possible; of equally cheap
    repairs the one whose letters come first in ASCII order is taken.
    """
    pieces = _pieces(faults, "at", _kind())
    kind = pieces.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, position long, edit string, cost long, at long, new_role string"
    edits = saved(map_batches(pieces, _edits, schema))
    texts = ordered.select("at", "turn", "role", "text")
    return edits.join(texts, "at", "left").select(
        "conv_id",
        "position",
        "edit",
        "cost",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conv_id != open_id:
                if digest is not None:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([open_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation's
    turns in the order of ``position``; a task hashes them as they pass by."""
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return map_batches(sorted_lines, _hashed_lines, f"conv_id {lines.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: the faults of its ``turns`` and their repair.

    Returns gaps (turn numbers missing between the least and the greatest),
    blank, duplicate and truncated turns, illegal (neighbours other than system
    and user, user and assistant, assistant and user), cost, audit (the edits'
    letters) and repaired_sha256 (see :func:`conversation_digests`). A
    conversation without turns has zeros, an empty audit and the hash of nothing.
    """
    ordered = ordered_turns(turns)
    faults = turn_faults(ordered)
    repaired = saved(repaired_turns(ordered, faults))
    numbers = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
    )
    letters = F.array_join("pieces.letters", "")
    legal = F.regexp_count(letters, F.lit("(?=su|ua|au)"))
    illegal = _pieces(faults, "at", F.col("initial")).select("conv_id", (F.length(letters) - 1 - legal).alias("illegal"))
    costs = repaired.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    audits = _pieces(repaired, "position", F.col("edit")).select("conv_id", letters.alias("audit"))
    digests = conversation_digests(repaired.where("edit != 'D'"))
    report = conversations.select("conv_id").distinct()
    for part in (numbers, illegal, costs, audits, digests):
        report = report.join(part, "conv_id", "left")
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    return report.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
