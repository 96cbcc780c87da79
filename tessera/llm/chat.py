"""Conversations in many layouts turned into one marked-up training text with a loss mask."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """How one layout of records maps to turns.

    Either ``turns`` names a list of messages with the fields ``role`` and ``text`` (with
    other names for roles in ``roles``), or ``fields`` lists pairs of a role and the field
    that holds its text, in order. Fields in ``optional`` may be absent.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[Turn, ...] = ()
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[str]:
        """Fingerprints of the records that this layout describes."""
        if self.turns:
            yield fingerprint({self.turns: [{self.role: None, self.text: None}]})
            yield fingerprint({self.turns: []})
            return
        needed = [name for _, name in self.fields if name not in self.optional]
        for some in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            yield fingerprint(dict.fromkeys([*needed, *some]))

    def read(self, record: dict) -> list[Turn]:
        """The canonical turns of a record."""
        if self.turns:
            named = [(m.get(self.role) or "", m.get(self.text) or "") for m in record[self.turns]]
            return [(self.roles.get(role, role), text) for role, text in named]
        return [(role, record[name] or "") for role, name in self.fields if name in record]


LAYOUTS = (
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
)


def _paths(value: object, at: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _paths(inner, f"{at}.{name}")
    elif isinstance(value, list):
        yield f"{at}[]"
        for inner in value:
            yield from _paths(inner, f"{at}[]")
    else:
        yield at


def fingerprint(record: object) -> str:
    """Hash of the set of nested field paths of a record; list items share one path."""
    return hashlib.blake2b("\n".join(sorted(set(_paths(record)))).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


# Control strings of the template, and others that models treat as such. Inside texts a
# backslash after the first character disarms them; text that already looks like a disarmed
# one gets a further backslash, so that taking one away restores every text.
_CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]",
             "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_RESTS = {first: "|".join(re.escape(c[1:]) for c in _CONTROLS if c[0] == first) for first in "<["}
_LIVE = re.compile("|".join(f"(?<={re.escape(first)})(?=\\\\*(?:{rest}))" for first, rest in _RESTS.items()))
_DISARMED = re.compile("|".join(f"(?<={re.escape(first)})\\\\(?=\\\\*(?:{rest}))" for first, rest in _RESTS.items()))
# What stands before and after the text of a turn.
_MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"), "assistant": (" ", " </s>")}


def escape(text: str) -> str:
    return _LIVE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _DISARMED.sub("", text)


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text of a conversation and the spans (in code points) that are learned.

    Only the texts of the assistant are learned, without their marks.
    """
    parts, spans, at = ["<s>"], [], 3
    for role, text in turns:
        before, after = _MARKS.get(role) or (f"[ROLE] {escape(role)} [TEXT] ", " [/ROLE]")
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(body)))
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns that ``render`` marked up."""
    turns, at = [], 3
    while at < len(formatted):
        role = next((r for r in ("user", "system") if formatted.startswith(_MARKS[r][0], at)), "assistant")
        before, after = _MARKS[role]
        if formatted.startswith("[ROLE] ", at):
            end = formatted.index(" [TEXT] ", at)
            role, before, after = unescape(formatted[at + 7:end]), formatted[at:end + 8], " [/ROLE]"
        end = formatted.index(after, at + len(before))
        turns.append((role, unescape(formatted[at + len(before):end])))
        at = end + len(after)
    return turns


def format_conversations(records: DataFrame, key: str, record: str = "record",
                         layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Mark up conversations given as JSON objects of differing layouts.

    Returns ``key``, ``fingerprint`` (of the record's field paths), ``formatted`` and
    ``spans`` (start and end of each learned text in code points). The fingerprint selects
    the layout. Records that are null, not JSON objects or of no known layout have null
    ``formatted`` and ``spans``, to be looked up by their fingerprint. A null role or text is
    an empty one; a conversation without turns is the opening mark alone.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {print_: layout for layout in layouts for print_ in layout.fingerprints()}
        for batch in batches:
            prints, texts, spans = [], [], []
            for value in batch.column("record"):
                try:
                    parsed = json.loads(value.as_py() or "null")
                except ValueError:
                    parsed = None
                prints.append(fingerprint(parsed) if isinstance(parsed, dict) else None)
                layout = known.get(prints[-1])
                text, learned = render(layout.read(parsed)) if layout else (None, None)
                texts.append(text)
                spans.append(learned and [{"start": a, "end": b} for a, b in learned])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(prints, pa.string()), pa.array(texts, pa.string()), pa.array(spans, span)],
                ["key", "fingerprint", "formatted", "spans"])

    rows = records.select(F.col(key).cast("string").alias("key"), F.col(record).alias("record"))
    kind = records.schema[key].dataType
    return rows.mapInArrow(formatted, "key string, fingerprint string, formatted string, spans array<struct<start: long, end: long>>").select(
        F.col("key").cast(kind).alias(key), "fingerprint", "formatted", "spans")


def read_back(conversations: DataFrame, key: str) -> DataFrame:
    """Digests of what formatted conversations say when parsed again.

    Returns ``key``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (of all learned texts, unescaped) and
    ``formatted_chars``. Conversations that were not formatted are left out.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for name, value, spans in zip(*(batch.column(c) for c in ("key", "formatted", "spans"))):
                text = value.as_py()
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
                rows.append((name.as_py(), len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), sha(loss), len(text)))
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = conversations.schema[key].dataType
    rows = conversations.where("formatted is not null").select(F.col(key).cast("string").alias("key"), "formatted", "spans")
    read = rows.mapInArrow(digests, "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return read.select(F.col("key").cast(kind).alias(key), *read.columns[1:])
