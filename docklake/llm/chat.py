"""Render conversations with a chat template, and verify that the text parses back to the original turns.

The template is a grammar::

    conversation = begin turn*
    turn         = opener content closer              for a role that has its own markers
                 | role_opener content role_closer content turn_closer       for any other role
    content      = any text without a marker

Each turn is first rendered unescaped and parsed back. If the round trip fails, the escape level is raised
until it succeeds. Escaping inserts a backslash after the first character of a marker, as in ``<\\/s>``, so that
a tokenizer never finds a marker inside the content. Content without conflicts is left unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]

TURNS_PER_SECTION = 4_096
PART_CHARS = 2**20

_ROWS_PER_BATCH = 64
_DEFAULT_ROLES = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class ChatSyntaxError(ValueError):
    """The text does not follow the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a template, and the roles whose texts a model is trained to produce."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_DEFAULT_ROLES.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        openers = [
            self.begin,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers) or any(
            len(marker) < 2 or "\\" in marker for marker in self._markers
        ):
            raise ValueError(
                "markers need two characters and no backslash, and each opener its own"
            )

    @property
    def _markers(self) -> list[str]:
        markers = {
            self.begin,
            *self.other_role,
            *(marker for pair in self.roles.values() for marker in pair),
        }
        return sorted(markers, key=lambda marker: (-len(marker), marker))

    @cached_property
    def _lexer(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self._markers)) + ")")

    @cached_property
    def _initial(self) -> str:
        return (
            "["
            + "".join(sorted({re.escape(marker[0]) for marker in self._markers}))
            + "]"
        )

    @cached_property
    def _escape_levels(self) -> list[re.Pattern]:
        """Characters to escape per level: none, those that start a marker or would be unescaped, then all marker initials."""
        patterns = [
            "(?!)",
            rf"(?={self._lexer.pattern}|{self._initial}\\){self._initial}",
            self._initial,
        ]
        return [re.compile(pattern) for pattern in patterns]

    def unescape(self, content: str) -> str:
        return (
            re.sub(rf"({self._initial})\\", r"\1", content)
            if "\\" in content
            else content
        )

    def parse(self, text: str, opening: bool = True) -> list[Turn]:
        """Parse a rendered conversation into (role, text) turns. If ``opening`` is false, expect no begin marker."""
        prefix, *rest = self._lexer.split(text)
        tokens = iter(zip(rest[::2], rest[1::2]))

        def expect(expected: str, require_empty: bool = True) -> str:
            marker, content = next(tokens, (None, ""))
            if marker != expected or require_empty and content:
                raise ChatSyntaxError(
                    f"expected {expected} but found {marker} {content[:40]!r}"
                )
            return content

        if prefix:
            raise ChatSyntaxError(f"text outside a turn: {prefix[:40]!r}")
        if opening:
            expect(self.begin)
        turns = []
        roles_by_opener = {
            opener: (role, closer) for role, (opener, closer) in self.roles.items()
        }
        for marker, content in tokens:
            if marker in roles_by_opener:
                role, closer = roles_by_opener[marker]
            elif marker == self.other_role[0]:
                role, content, closer = (
                    self.unescape(content),
                    expect(self.other_role[1], False),
                    self.other_role[2],
                )
            else:
                raise ChatSyntaxError(f"{marker} opens no turn")
            expect(closer)
            turns.append((role, self.unescape(content)))
        return turns

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss mask: the (start, end) code point span of each trained turn's content."""
        chunks = [self.begin]
        spans = []
        offset = len(self.begin)
        for role, text in turns:
            prefix, content, suffix = self._render_turn(role, text)
            if role in self.trained_roles:
                spans.append(
                    (offset + len(prefix), offset + len(prefix) + len(content))
                )
            chunks += [prefix, content, suffix]
            offset += len(prefix) + len(content) + len(suffix)
        rendered = "".join(chunks)
        if self.parse(rendered) != turns:
            raise ChatSyntaxError(
                "the template's markers run into each other between turns"
            )
        return rendered, spans

    def _render_turn(self, role: str, text: str) -> tuple[str, str, str]:
        for pattern in self._escape_levels:
            escaped_role = pattern.sub(r"\g<0>\\", role)
            content = pattern.sub(r"\g<0>\\", text)
            prefix, suffix = self.roles.get(
                role,
                (
                    self.other_role[0] + escaped_role + self.other_role[1],
                    self.other_role[2],
                ),
            )
            try:
                if self.parse(prefix + content + suffix, opening=False) == [
                    (role, text)
                ]:
                    return prefix, content, suffix
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            f"no escaping makes this template hold a turn of {role!r}"
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``section``, ``part``, the ``formatted`` text and its ``loss_spans``. A typical
    conversation is one row. To bound task memory, turn numbers are bucketed into sections, and each section is split
    into parts of whole turns that end once they reach ``part_chars``. Each part is valid under the grammar on its own.

    Turns are ordered by number, with ties broken by role and text. Unnumbered turns come last, in a null
    section. Every row is a turn, and none is deduplicated or truncated. A null role or text is treated as empty,
    and rows with a null ``conv_id`` form one conversation.
    """
    normalized = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_section).cast("long").alias("section"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, section in groupby(rows, itemgetter("conv_id", "section")):
            for part, chunk in enumerate(
                _chunk_turns(map(itemgetter("role", "text"), section), part_chars)
            ):
                yield *key, part, *template.render(chunk)

    sorted_turns = normalized.repartition("conv_id", "section").sortWithinPartitions(
        *normalized.columns
    )
    output_ddl = "section long, part int, formatted string, loss_spans array<struct<start: long, end: long>>"
    return _map_partitions(sorted_turns, render_partition, output_ddl)


def digest_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Hash each conversation using only its formatted text and loss mask, to audit them against the source.

    ``turns_sha256`` covers the role and text of all ``n_turns``, each followed by a newline. ``loss_sha256`` covers
    the ``loss_chars`` code points under the mask, unescaped. Hashing is sequential, so all parts of a conversation
    stream through one task, which holds only one batch in memory at a time.
    """

    def hash_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for text, spans in map(itemgetter("formatted", "loss_spans"), parts):
                parsed = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in parsed).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(parsed)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts = formatted.select(
        "conv_id", "section", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    output_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partitions(
        parts.sortWithinPartitions("conv_id", asc_nulls_last("section"), "part"),
        hash_partition,
        output_ddl,
    )


def _chunk_turns(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    chunk, chunk_chars = [], 0
    for role, text in turns:
        if chunk_chars >= part_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((role, text))
        chunk_chars += len(role) + len(text) + 1
    yield chunk


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields ``conv_id`` followed by the ``output_ddl`` columns."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    arrow_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            func(row for batch in batches for row in batch.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(map_batches, schema)
