r"""Conversations as training texts, from a declarative template.

A template names the roles, the marks around their turns, which turns are learned,
and which role may follow which. Marks inside a text get a backslash after their
first letter (`[\INST]`), and those with backslashes there get one more, so that
texts can't be taken for turns and come back unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation that are put together in one step; long conversations take several.
BLOCK = 64


@dataclass(frozen=True)
class Role:
    name: str
    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Roles with their marks, and the roles that may come next after each (`""`: at the start).

    Turns of any other role are kept: their name stands between `naming`, their text is closed by `closing`.
    Every mark starts with one of `starts`, which no mark holds elsewhere.
    """

    roles: tuple[Role, ...]
    moves: dict[str, tuple[str, ...]]
    naming: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    closing: str = "[/TURN]"
    starts: str = "[<"

    def __post_init__(self):
        bad = [m for m in self.marks if m[0] not in self.starts or set(m[1:]) & {*self.starts, "\\"}]
        if bad:
            raise ValueError(f"marks must start with one of {self.starts!r} and hold neither these nor a backslash elsewhere: {bad}")

    @property
    def marks(self) -> list[str]:
        return [*(m for r in self.roles for m in (r.opening, r.closing)), *self.naming, self.closing]

    @property
    def _inner(self) -> tuple[str, str]:
        """Patterns of what comes before and after the backslashes of a mark."""
        return f"(?<=[{re.escape(self.starts)}])", rf"(?=\\*(?:{'|'.join(re.escape(m[1:]) for m in self.marks)}))"

    def escape(self, text: Column) -> Column:
        before, after = self._inner
        return F.regexp_replace(text, before + after, r"\\")

    def unescape(self, text: Column) -> Column:
        before, after = self._inner
        return F.regexp_replace(text, before + r"\\" + after, "")


INSTRUCTIONS = Template(
    (Role("system", "[SYS]", "[/SYS]"), Role("user", "[INST]", "[/INST]"), Role("assistant", "<s>", "</s>", learned=True)),
    {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _segments(template: Template, turn: Column) -> Column:
    """A turn's pieces of text, each with whether it is learned."""
    segment = lambda text, learned: F.struct(text.alias("text"), F.lit(learned).alias("learned"))
    text = template.escape(turn["text"])
    pieces = F.array(segment(F.concat(F.lit(template.naming[0]), template.escape(turn["role"]), F.lit(template.naming[1]), text, F.lit(template.closing)), False))
    for role in template.roles:
        opening, closing = F.lit(role.opening), F.lit(role.closing)
        own = F.array(segment(opening, False), segment(text, True), segment(closing, False)) if role.learned else F.array(segment(F.concat(opening, text, closing), False))
        pieces = F.when(turn["role"] == role.name, own).otherwise(pieces)
    return pieces


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its id, `segments` (text and whether it is learned) and `misplaced`.

    Turns come by number, equal ones by role and text; those that repeat a row are kept. The segments' texts
    make up the whole formatted text. `misplaced` counts the turns that may not follow the one before; they are
    formatted like the others. A null text is empty, and a null role is one without a name. A null id is a
    conversation of its own, and other columns are ignored.
    """
    name = F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(F.col(conversation).alias("id"), F.floor(F.col(turn) / BLOCK).alias("block"),
                        F.struct(F.col(turn).alias("turn"), name.alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    # Long conversations are put together from blocks, so that no task reads all their rows.
    blocks = rows.groupBy("id", "block").agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
        "id", "block", F.transform("rows", lambda r: r["role"]).alias("roles"), F.flatten(F.transform("rows", lambda r: _segments(template, r))).alias("segments"))
    whole = blocks.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("block", "roles", "segments"))).alias("blocks"))

    allowed = [F.lit(f"{state}>{role}") for state, after in template.moves.items() for role in after]

    def move(state: Column, role: Column) -> Column:
        wrong = ~F.array_contains(F.array(*allowed), F.concat(state["role"], F.lit(">"), role))
        return F.struct(role.alias("role"), (state["misplaced"] + wrong.cast("int")).alias("misplaced"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("misplaced"))
    return whole.select(
        F.col("id").alias(conversation), F.flatten(F.transform("blocks", lambda b: b["segments"])).alias("segments"),
        F.aggregate(F.flatten(F.transform("blocks", lambda b: b["roles"])), start, move, lambda state: state["misplaced"]).alias("misplaced"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(template: Template = INSTRUCTIONS, segments: str = "segments") -> Column:
    """All learned texts as they were, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    any_of = lambda marks: "|".join(map(re.escape, marks))
    naming = "{}(?s:.*?){}".format(*map(re.escape, template.naming))
    turn = f"({any_of(r.opening for r in template.roles)}|{naming})((?s:.*?))(?:{any_of([*(r.closing for r in template.roles), template.closing])})"
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(turn), F.lit(1)).alias("opening"), F.regexp_extract_all(formatted, F.lit(turn), F.lit(2)).alias("text"))

    def read(each: Column) -> Column:
        first, last = map(len, template.naming)
        role = template.unescape(F.substring(each["opening"], F.lit(first + 1), F.length(each["opening"]) - first - last))
        for known in template.roles:
            role = F.when(each["opening"] == known.opening, known.name).otherwise(role)
        return F.struct(role.alias("role"), template.unescape(each["text"]).alias("text"))

    return F.transform(found, read)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: number of turns and digests of all turns and of what is learned."""
    formatted = format_conversations(conversations).select("conv_id", "misplaced", formatted_text().alias("formatted"), learned_text().alias("learned"))
    turns = formatted.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    length = lambda column: F.char_length(column).cast("long")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        length("learned").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        length("formatted").alias("formatted_chars"), "misplaced")
