"""Reference implementation of conversation repair using uniform-cost search over edit sequences."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def find_faults(turns):
    faults = []
    for i, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [turn[1:] for turn in turns[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(turns, faults):
    """Return the cost, audit string and (role, text) lines of the minimum-cost repair, breaking ties by audit."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, lines = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in lines)
        if (position, role_codes) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((position, role_codes))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, lines
        candidates = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            (_, role, text), penalty = turns[position], 3 * (
                faults[position] == "truncated"
            )
            candidates.append((4, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", 1, [(role, text)]))
                candidates += [
                    (3 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, new_lines in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + n_consumed,
                    (*lines, *new_lines),
                ),
            )


def group_by_conversation(rows):
    """Group (conv_id, turn, role, text) rows into a sorted list of (turn, role, text) per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn, " " if role is None else role, " " if text is None else text)
        )
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return conversations


def report_on(turns):
    faults = find_faults(turns)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit, lines = find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest(),
    )
