r"""Render conversations as training text that parses back to the same turns.

A turn is written as ``### role:``, its text and ``</turn>``, each on a line of its
own.  A parser reads those marks; a backslash before a mark makes it ordinary text.
Every rendered turn is parsed at once.  If role or text come back changed, the marks
in them are escaped with one more backslash each, until the turn comes back as it was.
So ordinary texts stay as they are.

Turns are separate rows, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAD, TAIL = "### ", "</turn>"
MARK = re.compile(r"(\\*)(### |</turn>)")
TURNS = ("conv_id long, turn long, formatted string, loss_start long, loss_length long")


def escape(text: str) -> str:
    """Put one more backslash before every mark."""
    return MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Take one backslash from every mark that has any."""
    return MARK.sub(lambda m: m[1][1:] + m[2], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered text: role, text, and where the text stands as written.

    Marks without a backslash are read in order: a head up to the colon that ends its
    line, then a tail.  Anything else raises ValueError.
    """
    turns, head = [], None
    for mark in MARK.finditer(formatted):
        if mark[1]:
            continue
        if mark[2] == HEAD and head is None:
            head = mark.end()
        elif mark[2] == TAIL and head is not None:
            line = formatted.find(":\n", head, mark.start())
            if line < 0 or formatted[mark.start() - 1] != "\n" or mark.start() - 1 < line + 2:
                raise ValueError("a turn without its lines")
            start, end = line + 2, mark.start() - 1
            turns.append((unescape(formatted[head:line]), unescape(formatted[start:end]), start, end - start))
            head = None
        else:
            raise ValueError("marks out of order")
    if head is not None:
        raise ValueError("a turn without an end")
    return turns


def render(role: str, text: str) -> str:
    """One turn that ``parse`` reads back as it was.  A role may not hold a line break
    after a colon, which would end its line."""
    if ":\n" in role:
        raise ValueError(f"not a role: {role!r}")
    written_role, written = role, text
    for _ in range(2):
        formatted = f"{HEAD}{written_role}:\n{written}\n{TAIL}\n"
        try:
            turns = parse(formatted)
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return formatted
        written_role, written = escape(role), escape(text)
    raise ValueError("a turn does not parse back")


def write_conversations(conversations: DataFrame, path: str, trained_role: str = "assistant") -> None:
    """Render ``conversations`` (conv_id, turn, role, text) into the new folder ``path``.

    One row for each turn, with the span of its text that counts for the loss: the
    texts of ``trained_role``.  A null role or text is an empty one.  Repeated rows are
    turns of their own; turns with the same number follow each other by role and
    text, those without a number come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, lengths = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                formatted.append(render(role, text))
                _, _, start, length = parse(formatted[-1])[0]
                starts.append(start)
                lengths.append(length if role == trained_role else 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(formatted, pa.string()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], [c.split()[0] for c in TURNS.split(", ")])

    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
     .mapInArrow(run, TURNS).write.parquet(path))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Parse what ``write_conversations`` wrote and digest it.

    For each conversation: its turns, a digest of their roles and texts, the number of
    characters and a digest of all text that counts for the loss, unescaped, and the
    length of the rendered text.  A conversation is read turn by turn in order, so its
    length does not matter for memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv_id, formatted, start, length in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if now is None or now[0] != conv_id:
                    if now:
                        rows.append(now)
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(formatted):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                trained = unescape(formatted[start:start + length])
                now[3] += len(trained)
                now[4].update(trained.encode())
                now[5] += len(formatted)
            if rows:
                yield _digests(rows)
                rows = []
        if now:
            yield _digests([now])

    turns = spark.read.schema(TURNS).parquet(path)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(run, DIGESTS))


def _digests(rows: list[list]) -> pa.RecordBatch:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    return pa.RecordBatch.from_pylist(
        [dict(zip(names, (r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]))) for r in rows],
        schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
