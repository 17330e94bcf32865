"""Pure-Python reference implementation of the conversation repair report, independent of the library code."""

import hashlib
import re
from itertools import pairwise

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_turn_defects(turns) -> list:
    seen, defects = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        defects.append(next(defect for defect, applies in checks.items() if applies))
        seen.add((role, text))
    return defects


def find_min_cost_repair(
    turns, rerole=3, delete=4, insert=3, truncated=3
) -> tuple[int, str, list]:
    """Return the cheapest repair as (cost, audit, rows), keeping only the best candidate per last role at each step."""

    def get_role_initials(rows) -> str:
        return "".join(role[:1] or "?" for role, _ in rows)

    def prune_repairs(repairs) -> list:
        viable = sorted(
            repair
            for repair in repairs
            if re.fullmatch("s?(ua)*u?", get_role_initials(repair[2]))
        )
        return list(
            {
                get_role_initials(repair[2][-1:]): repair for repair in reversed(viable)
            }.values()
        )

    def extend_repairs(repairs, edits) -> list:
        return [
            (cost + edit_cost, audit + edit, rows + new_rows)
            for cost, audit, rows in repairs
            for edit_cost, edit, new_rows in edits
        ]

    def expand_with_inserts(repairs) -> list:
        for _ in range(3):
            inserts = [(insert, "I", [(role, "")]) for role in ("user", "assistant")]
            repairs = prune_repairs(repairs + extend_repairs(repairs, inserts))
        return repairs

    repairs = expand_with_inserts([(0, "", [])])
    for (_, role, text), defect in zip(turns, find_turn_defects(turns)):
        edits, penalty = [(delete, "D", [])], truncated * (defect == "truncated")
        if defect in ("truncated", None):
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (rerole + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        repairs = expand_with_inserts(prune_repairs(extend_repairs(repairs, edits)))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", get_role_initials(repair[2]))
    )


def get_sorted_turns(rows, conv_id) -> list[tuple]:
    turns = [
        (turn, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    ]
    return sorted(
        turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    )


def build_conversation_report(rows, conv_id) -> tuple:
    turns = get_sorted_turns(rows, conv_id)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_defects(turns).count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
