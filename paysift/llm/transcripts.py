"""Chat transcripts into turns with roles.

A hidden Markov model reads a transcript line by line. Its states are the roles, each at the first
line of a turn or further on; it sees each line's speaker marker, length, last sign and whether a
blank line stands before it. The likeliest path by Viterbi gives the turns, also where markers are
missing, and they are rendered in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: First lines of each role, then further lines.
STATES = 2 * len(ROLES)

#: Names that speakers are marked with, by the role they usually have.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|prompt|q|me",
    "assistant": "assistant|ai|bot|agent|answer|response|a",
}
MARKER = re.compile(
    r"\s*(?:\*\*|#+ |[\[<|]*)(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items()) + r")(?:[\]>|]+:?|\*\*:?|:\**)\s*",
    re.IGNORECASE,
)
SIGNS = 4 * 2 * 3 * 2

#: What marks a rendered turn's begin and end.
TURN_MARK = re.compile(r"<\|(" + "|".join(ROLES) + r"|end)\|>")

PARSED = "n_turns int, roles array<string>, rendered string"


def marker(line: str) -> tuple[int, str]:
    """The role that a line's marker names, from 1, or 0; and the line without it."""
    if found := MARKER.match(line):
        return 1 + ROLES.index(found.lastgroup), line[found.end() :]
    return 0, line


def signs(lines: list[str]) -> np.ndarray:
    """What the model sees of each line, as one number."""
    out = []
    for before, line in zip([None, *lines], lines):
        length = (len(line) > 0) + (len(line) > 80)
        blank = before is not None and not before.strip()
        out.append(((marker(line)[0] * 2 + blank) * 3 + length) * 2 + line.rstrip().endswith("?"))
    return np.array(out, np.int64)


class RoleModel:
    """Log chances of first states, of states after each other, and of signs in states."""

    def __init__(self, steps: np.ndarray, seen: np.ndarray):
        """`steps` counts states after states, the last row those that begin; `seen` signs in states.

        Signs that weren't counted get a little, and more in the role that their marker names.
        """
        steps = steps + 0.1
        steps[-1, len(ROLES) :] = 1e-9
        for role in range(len(ROLES)):
            others = [len(ROLES) + k for k in range(len(ROLES)) if k != role]
            steps[np.ix_([role, len(ROLES) + role], others)] = 1e-9
        seen = seen + 0.1
        for role in range(len(ROLES)):
            seen[role, SIGNS // 4 * (role + 1) : SIGNS // 4 * (role + 2)] += 1
        self.steps = np.log(steps / steps.sum(axis=1, keepdims=True))
        self.seen = np.log(seen / seen.sum(axis=1, keepdims=True))

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest path; ties go to the state named first."""
        seen = self.seen[:, signs(lines)].T
        chance, back = self.steps[-1] + seen[0], []
        for row in seen[1:]:
            ways = chance[:, None] + self.steps[:-1]
            back.append(ways.argmax(axis=0))
            chance = ways.max(axis=0) + row
        path = [int(chance.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """Role and text of each turn, without markers; none for null or blank transcripts."""
        if not (text or "").strip():
            return []
        lines, turns = text.split("\n"), []
        for state, line in zip(self.states(lines), lines):
            if state < len(ROLES):
                turns.append((ROLES[state], [marker(line)[1]]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(part).strip()) for role, part in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns between marks. Marks inside a text lose their bars, so that no text can forge a turn."""
    plain = [(role, TURN_MARK.sub(r"<\1>", text)) for role, text in turns]
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in plain)


def fit_roles(transcripts: DataFrame) -> RoleModel:
    """Count states and signs over all transcripts with `text` and `states`, one for each line.

    Transcripts whose states are missing or don't match their lines teach nothing, nor do lines with a null state.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, seen = np.zeros((STATES + 1, STATES), np.int64), np.zeros((STATES, SIGNS), np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                if states and len(states) == len(lines):
                    after = np.array([-1 if state is None else state for state in states])
                    before, known = np.array([STATES, *after[:-1]]), after >= 0
                    both = known & (before >= 0)
                    np.add.at(steps, (before[both], after[both]), 1)
                    np.add.at(seen, (after[known], signs(lines)[known]), 1)
        for kind, table in (("step", steps), ("sign", seen)):
            a, b = np.nonzero(table)
            yield pa.RecordBatch.from_pydict({"kind": [kind] * len(a), "a": a, "b": b, "n": table[a, b]})

    steps, seen = np.zeros((STATES + 1, STATES)), np.zeros((STATES, SIGNS))
    rows = transcripts.select(F.col("text").cast("string"), F.col("states").cast("array<int>"))
    counts = rows.mapInArrow(counted, "kind string, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n"))
    for kind, a, b, n in counts.collect():
        (steps if kind == "step" else seen)[a, b] = n
    return RoleModel(steps, seen)


def parse_transcripts(transcripts: DataFrame, model: RoleModel, id_column: str = "conv_id") -> DataFrame:
    """Per row: `id`, `n_turns`, their `roles`, and all turns `rendered` in one form.

    Null and blank transcripts have no turns. Repeated rows each get a result; other columns are
    ignored.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.turns(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, found), pa.int32()),
                    pa.array([[role for role, _ in turns] for turns in found], pa.list_(pa.string())),
                    pa.array(map(render, found), pa.string()),
                ],
                ["id", "n_turns", "roles", "rendered"],
            )

    rows = transcripts.select(F.col(id_column).alias("id"), F.col("text").cast("string"))
    return rows.mapInArrow(parsed, f"id {rows.schema['id'].dataType.simpleString()}, {PARSED}")
