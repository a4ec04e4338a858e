"""Conversation repair stated as plainly as possible, to compare the operator with."""

import hashlib
import heapq
import re
from itertools import pairwise


def build_reference_report(rows: list[tuple[int | None, str, str]]) -> tuple:
    """The counts, the audit and the digest for one conversation's rows of turn, role and text."""
    rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0], row[1].encode(), row[2].encode()),
    )
    said = [row[1:] for row in rows]
    turns = {row[0] for row in rows} - {None}
    faults = [
        _detect_fault(message, said[:place]) for place, message in enumerate(said)
    ]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(
        one[0][:1] + other[0][:1] not in ("su", "ua", "au")
        for one, other in pairwise(said)
    )
    cost, audit, repaired = _find_min_cost_edits(said, faults)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
        digest,
    )


def _detect_fault(
    message: tuple[str, str], earlier: list[tuple[str, str]]
) -> str | None:
    visible = re.sub(r"[\x20\x09-\x0d]", "", message[1])
    if not visible:
        return "blank"
    return (
        "duplicate"
        if message in earlier
        else "truncated" if visible[-1] not in ".!?" else None
    )


def _find_min_cost_edits(
    said: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Try all edit scripts in the order of cost and letters, until one gives well-formed roles."""
    scripts, tried = [(0, "", 0, ())], set()
    while True:
        cost, audit, done, repaired = heapq.heappop(scripts)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (done, initials) in tried or not re.fullmatch("s?(ua)*u?", initials):
            continue
        tried.add((done, initials))
        if done == len(said) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(2, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if done < len(said):
            edits.append((3, "D", 1, ()))
        if done < len(said) and faults[done] not in ("blank", "duplicate"):
            extra = faults[done] == "truncated"
            edits.append((extra, "K", 1, (said[done],)))
            edits += [
                (2 + extra, "R", 1, ((role, said[done][1]),))
                for role in ("user", "assistant")
            ]
        for price, letter, taken, added in edits:
            heapq.heappush(
                scripts, (cost + price, audit + letter, done + taken, repaired + added)
            )
