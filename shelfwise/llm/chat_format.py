"""Format conversations for training, with a flag on each segment that counts for the loss.

A ``ChatTemplate`` declares everything: the marks around each role's text, the
roles that are learned and the order of turns as a finite-state machine.  The
operator orders each conversation's rows, runs the machine over its roles and
emits segments; the formatted string is their concatenation.

Marks are made of control strings.  Where a text holds one itself, a backslash
is set after its first character, and backslashes of the text are doubled, so
that marks are found again without doubt and texts come back unchanged
(``read_turns``).

Conversations that break the turn order are formatted too and have
``in_order`` false.  Rows are ordered by turn, then role, then text, null
first; repeated rows are turns of their own.  A null text is an empty text and
a null role an empty role.  A conversation becomes one value of a table, so it
must fit into one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoleMarks:
    """What stands before and after a role's text, and whether the text is learned."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, control strings and the machine that checks the order of turns.

    ``others`` marks every role without marks of its own; ``{role}`` stands for
    its name.  ``moves`` maps (state, role) to the next state; a conversation
    begins in ``start`` and is in order if it ends in one of ``accepts``.
    """

    roles: dict[str, RoleMarks]
    others: RoleMarks
    controls: tuple[str, ...]
    moves: dict[tuple[str, str], str]
    start: str
    accepts: tuple[str, ...]

    def __post_init__(self) -> None:
        firsts = {control[0] for control in self.controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("the first character of a control string must stand in no other place of one")
        opening = [marks.before for marks in (*self.roles.values(), self.others)]
        if any(not mark.startswith(self.controls) for mark in opening):
            raise ValueError("each role's first mark must begin with a control string")


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleMarks("[SYS] ", " [/SYS]"),
        "user": RoleMarks("[INST] ", " [/INST]"),
        "assistant": RoleMarks("[OUT] ", "</s>", learned=True),
    },
    others=RoleMarks("[ROLE]{role}[/ROLE] ", " [/TURN]"),
    controls=("[SYS]", "[/SYS]", "[INST]", "[/INST]", "[OUT]", "</s>", "[ROLE]", "[/ROLE]", "[/TURN]"),
    moves={
        ("begin", "system"): "instructed",
        ("begin", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    start="begin",
    accepts=("answered",),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """The text with every control string in it broken up, reversibly."""
    starts = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(starts), F.lit("\\\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"(?s)\\(.)"), F.lit("$1"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    """Mark, text and mark of one turn."""
    name = escape(turn["role"], template)
    pieces = template.others.before.split("{role}")
    before = F.concat(F.lit(pieces[0]), *[c for p in pieces[1:] for c in (name, F.lit(p))])
    after, learned = F.lit(template.others.after), F.lit(template.others.learned)
    for role, marks in template.roles.items():
        is_role = turn["role"] == role
        before = F.when(is_role, F.lit(marks.before)).otherwise(before)
        after = F.when(is_role, F.lit(marks.after)).otherwise(after)
        learned = F.when(is_role, F.lit(marks.learned)).otherwise(learned)
    return F.array(_segment(before, F.lit(False)), _segment(escape(turn["text"], template), learned),
                   _segment(after, F.lit(False)))


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's machine over the roles; an unknown move ends in no state."""
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items()
                           for x in (f"{state}\n{role}", to)])
    end = F.aggregate(roles, F.lit(template.start),
                      lambda state, role: F.coalesce(F.element_at(moves, F.concat(state, F.lit("\n"), role)), F.lit("")))
    return end.isin(*template.accepts)


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, in_order, segments (text, loss) and formatted.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    formatted = ordered.select(
        "conv_id",
        _in_order(F.col("turns.role"), template).alias("in_order"),
        F.flatten(F.transform("turns", lambda turn: _turn_segments(turn, template))).alias("segments"),
    )
    return formatted.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column | str, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted string was made from."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    name_from, name_to = template.others.before.split("{role}")
    marks = [*(m.before for m in template.roles.values()), name_from]
    opening = "|".join(re.escape(mark) for mark in marks)

    def inner(turn: Column, before: Column | int, after: str) -> Column:
        return F.substring(turn, F.lit(1) + before, F.length(turn) - before - len(after))

    def read(turn: Column) -> Column:
        name = F.substring_index(F.substring(turn, len(name_from) + 1, 2**31 - 1), name_to, 1)
        role = unescape(name)
        text = inner(turn, F.length(name) + len(name_from) + len(name_to), template.others.after)
        for own, own_marks in template.roles.items():
            is_role = turn.startswith(own_marks.before)
            role = F.when(is_role, F.lit(own)).otherwise(role)
            text = F.when(is_role, inner(turn, F.lit(len(own_marks.before)), own_marks.after)).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.split(formatted, f"(?<!^)(?={opening})"), read)


def conversation_report(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Digests of turns and learned text, read back from the formatted conversations."""
    read = format_conversations(turns, template).select(
        "conv_id", "in_order", "formatted",
        read_turns("formatted", template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
