"""Chat records of many layouts to canonical turns, and turns to one training text with a loss mask.

Each known layout is a declaration of where its turns are; nothing else depends
on the source.  A layout is recognised by its fingerprint, a hash of those of its
own nested field paths that a record has, so further fields do not matter.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Role whose texts are trained on.
LEARNED = "assistant"


def said(content: Column) -> Column:
    """The text of a message's content: a plain value, or a list of parts whose texts follow each other."""
    plain = lambda value: F.try_variant_get(value, "$", "string")
    part = lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"), F.when(F.schema_of_variant(p) == "STRING", plain(p)), F.lit(""))
    parts = F.try_variant_get(content, "$", "array<variant>")
    return F.coalesce(F.array_join(F.transform(parts, part), ""), plain(content), F.lit(""))


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or one field for each turn."""

    name: str
    #: Field of the message list, and the names of role and text in a message.
    messages: tuple[str, str, str] | None = None
    #: (role, field) in order; fields of one role in a row are joined by an empty line.
    fields: tuple[tuple[str, str], ...] = ()
    #: Canonical names of the layout's own role names.
    roles: dict[str, str] = field(default_factory=dict)

    #: Fields that a record may lack.
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """The field paths that hold the turns; [] stands for any element of a list."""
        if self.messages:
            outer, *inner = self.messages
            return [f"{outer}[]", *(f"{outer}[].{name}" for name in inner)]
        return [name for _, name in self.fields]

    def fingerprints(self) -> list[str]:
        """The hashes of all sets of these paths that a record of the layout can have; a message list may be empty."""
        paths = self.paths()
        lacking = [paths[1:]] if self.messages else [c for n in range(1, len(self.optional) + 1) for c in combinations(self.optional, n)]
        return [hashlib.sha256(",".join(p for p in paths if p not in without).encode()).hexdigest() for without in [(), *lacking]]

    def matches(self, record: Column) -> Column:
        """Whether a variant has the paths of this layout."""
        has = lambda value, name: F.try_variant_get(value, f"$.{name}", "variant").isNotNull()
        if self.messages:
            outer, *inner = self.messages
            listed = F.try_variant_get(record, f"$.{outer}", "array<variant>")
            in_one = lambda name: F.exists(listed, lambda m: has(m, name))
            present = [listed.isNotNull(), *map(in_one, inner)]
        else:
            present = [has(record, name) for _, name in self.fields]
        found = F.concat_ws(",", *(F.when(p, F.lit(path)) for p, path in zip(present, self.paths())))
        return F.sha2(found, 256).isin(self.fingerprints())

    def turns(self, record: Column) -> Column:
        if self.messages:
            outer, role, text = self.messages
            name = lambda m: F.coalesce(F.try_variant_get(m, f"$.{role}", "string"), F.lit(""))
            known = F.create_map(*(F.lit(x) for pair in self.roles.items() for x in pair))
            canonical = lambda n: F.coalesce(F.try_element_at(known, n), n) if self.roles else n
            turn = lambda m: F.struct(canonical(name(m)).alias("role"), said(F.try_variant_get(m, f"$.{text}", "variant")).alias("text"))
            return F.transform(F.try_variant_get(record, f"$.{outer}", "array<variant>"), turn)
        order = list(dict.fromkeys(role for role, _ in self.fields))
        value = lambda name: F.try_variant_get(record, f"$.{name}", "string")
        filled = lambda name: F.when(value(name) != "", value(name))
        single = lambda names: F.coalesce(value(names[0]), F.lit("")) if len(names) == 1 else F.concat_ws("\n\n", *(filled(n) for n in names))
        return F.array(*(F.struct(F.lit(r).alias("role"), single([n for role, n in self.fields if role == r]).alias("text")) for r in order))


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value"), roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)

#: Bytes from which a record is too long to be parsed.
LONGEST = 128 << 20


def paths_of(record: Column) -> Column:
    """The nested field paths of a variant, in one order whatever the record's, without the types of values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z]+(\(\d+,\d+\))?", "")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON text in column record by layout and turns (role, text).

    The first layout whose fields a record has counts; other fields are ignored.
    Any other record keeps its row with null layout and turns, and problem says
    why: 'null', 'too long', 'no JSON' or 'unknown layout'.  The fingerprint of
    all its field paths then tells which layout to add.  Missing and null texts
    are empty; of a content in parts, parts without a text are left out.
    """
    parsed = records.withColumn("_record", F.try_parse_json("record"))
    parsed = parsed.withColumn("fingerprint", F.sha2(paths_of(F.col("_record")), 256))
    name = F.coalesce(*(F.when(layout.matches(F.col("_record")), F.lit(layout.name)) for layout in layouts))
    parsed = parsed.withColumn("layout", name)
    turns = F.coalesce(*(F.when(F.col("layout") == layout.name, layout.turns(F.col("_record")).cast(TURNS)) for layout in layouts))
    problem = F.when(F.col("record").isNull(), "null").when(F.col("_record").isNull() & (F.octet_length("record") >= LONGEST), "too long") \
        .when(F.col("_record").isNull(), "no JSON").when(F.col("layout").isNull(), "unknown layout")
    return parsed.withColumn("turns", turns).withColumn("problem", problem).drop("_record", "record")


def escaped(text: Column) -> Column:
    """Text in which no control mark can be read: every '<|' gets a backslash between, existing ones one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(turns: DataFrame, learned: str = LEARNED) -> DataFrame:
    """Add formatted, the turns as one text, and loss_spans, the parts (start from 0, length) to learn.

    Null turns give nulls; no turns give an empty text.
    """
    head = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE))
    tail = END + "\n"
    text = F.array_join(F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(tail))), "")

    def add(acc: Column, t: Column) -> Column:
        start, length = acc["at"] + F.length(head(t)), F.length(escaped(t["text"]))
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(t["role"] == learned, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct((start + length + len(tail)).alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return turns.withColumn("formatted", text).withColumn("loss_spans", F.aggregate("turns", begin, add)["spans"])


def read_back(texts: DataFrame) -> DataFrame:
    """Add what a formatted text says: read_turns, and learned, the unescaped texts under the loss mask in order."""
    pattern = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n"
    part = lambda group: F.regexp_extract_all("formatted", F.lit(pattern), F.lit(group))
    turns = F.zip_with(part(1), part(2), lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return texts.withColumn("read_turns", turns).withColumn("learned", learned)


def digests(texts: DataFrame) -> DataFrame:
    """Counts and checksums of every conversation as read back from its formatted text."""
    said = F.array_join(F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(texts).select(
        "conv_id",
        F.size("read_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
